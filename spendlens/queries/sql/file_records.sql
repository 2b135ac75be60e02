-- The records of every loaded file, padded to the length of its header.
SELECT file_id, generate_subscripts(records, 1) AS record_no, list_resize(unnest(records), len(headers)) AS cells
FROM {{parsed_files}}
WHERE status = 'loaded'
