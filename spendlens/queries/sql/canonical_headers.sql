WITH texts AS (
    SELECT file_id, generate_subscripts(headers, 1) AS column_no, unnest(headers) AS text
    FROM {{parsed_files}}
    WHERE status = 'loaded'
),
keyed AS (
    SELECT file_id, column_no,
        concat_ws('.', text, nullif(row_number() OVER (PARTITION BY file_id, text ORDER BY column_no) - 1, 0))
            AS header,
        trim(regexp_replace(lower(replace(header, chr(65279), '')), '[^a-z0-9]+', '_', 'g'), '_') AS header_key
    FROM texts
)
SELECT keyed.*, coalesce(known.field_name, header_key) AS field_name, known.field_name IS NOT NULL AS is_known
FROM keyed LEFT JOIN header_aliases AS known USING (header_key)
