WITH yearly AS (
    UNPIVOT (
        SELECT regexp_extract(source_url, '://([^/]*)', 1) AS site, financial_year, count(*) AS record_count,
            count(*) - count(COLUMNS('_(?:budget|spend)$'))
        FROM spend_ledger
        WHERE contains(source_url, '://') AND financial_year IS NOT NULL
        GROUP BY site, financial_year
    ) ON COLUMNS('_(?:budget|spend)$') INTO NAME field_name VALUE missing
),
compared AS (
    SELECT *, lag(yearly) OVER (PARTITION BY site, field_name ORDER BY financial_year) AS previous FROM yearly
)
SELECT site, financial_year, field_name, previous.financial_year AS previous_year, record_count,
    missing / record_count * 100 AS missing_pct, previous.missing / previous.record_count * 100 AS previous_missing_pct
FROM compared
WHERE 5 * (missing * previous.record_count - previous.missing * record_count) >= record_count * previous.record_count
