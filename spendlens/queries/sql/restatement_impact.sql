WITH records AS (
    SELECT *, false AS corrected FROM spend_ledger
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM {{merge_restatements}}
)
SELECT financial_year,
    count(*) FILTER (NOT corrected) AS records_before, count(*) FILTER (corrected) AS records_after,
    count(change_id) AS records_restated,
    coalesce(sum(total_spend) FILTER (NOT corrected), 0)::DECIMAL(28, 2) AS spend_before,
    coalesce(sum(total_spend) FILTER (corrected), 0)::DECIMAL(28, 2) AS spend_after,
    (spend_after - spend_before)::DECIMAL(28, 2) AS spend_change
FROM {{with_totals}}
GROUP BY financial_year
