WITH layouts AS (
    SELECT regexp_extract(source_url, '://([^/]*)', 1) AS site,
        regexp_extract(source_url, 'year=([0-9]{2}_[0-9]{2})', 1) AS financial_year, list(DISTINCT field_name) AS fields
    FROM {{canonical_headers}} JOIN fetched_files USING (file_id)
    WHERE contains(source_url, '://') AND financial_year <> ''
    GROUP BY ALL
),
compared AS (SELECT *, lag(layouts) OVER (PARTITION BY site ORDER BY financial_year) AS previous FROM layouts)
SELECT site, financial_year, field_name, previous.financial_year AS previous_year,
    if(list_contains(fields, field_name), 'added', 'dropped') AS change
FROM (SELECT *, unnest(list_distinct(fields || previous.fields)) AS field_name FROM compared)
WHERE list_contains(fields, field_name) <> list_contains(previous.fields, field_name)
