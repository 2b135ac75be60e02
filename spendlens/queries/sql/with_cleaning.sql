-- The rows of `fields`, cleaned and with features.
WITH dated AS (
    SELECT *, nullif(regexp_extract(source_url, 'year=([0-9]{2}_[0-9]{2})', 1), '') AS url_year,
        nullif(regexp_extract(source_file, '[0-9]{2}_[0-9]{2}'), '') AS file_year,
        CASE WHEN financial_year IS NOT NULL THEN 'column' WHEN url_year IS NOT NULL THEN 'url'
            WHEN file_year IS NOT NULL THEN 'file' END AS year_source
    FROM {{with_amounts}}
),
records AS (
    SELECT * REPLACE (
        regexp_replace(mp_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS mp_name,
        regexp_replace(constituency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS constituency,
        coalesce(financial_year, url_year, file_year) AS financial_year
    )
    FROM dated
)
SELECT *, coalesce(financial_year, 'unknown') || '::' || coalesce(mp_name, 'unknown') AS record_id
FROM {{with_features}}
