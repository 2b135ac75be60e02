-- The cleaned records of every loaded file.
WITH fields AS (
    SELECT layouts.*, source_url, NULL::VARCHAR AS source_file
    FROM {{union_layouts}} AS layouts JOIN fetched_files USING (file_id)
)
SELECT * FROM {{with_cleaning}}
