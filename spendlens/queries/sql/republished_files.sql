WITH pairs AS (
    SELECT file_id, source_url, lag(file_id) OVER versions AS previous_file_id,
        headers <> lag(headers) OVER versions AS header_changed,
        len(records) AS size, lag(len(records)) OVER versions AS previous_size
    FROM {{parsed_files}}
    WHERE status = 'loaded'
    WINDOW versions AS (PARTITION BY source_url ORDER BY fetched_at, file_id)
    QUALIFY previous_file_id IS NOT NULL
),
copies AS (SELECT file_id, cells, row_number() OVER (PARTITION BY file_id, cells) AS copy_no FROM {{file_records}}),
compared AS (
    SELECT *, (
        SELECT count(*) FROM copies AS later JOIN copies AS earlier USING (cells, copy_no)
        WHERE later.file_id = pairs.file_id AND earlier.file_id = pairs.previous_file_id
    ) AS records_kept
    FROM pairs
)
SELECT * EXCLUDE (size, previous_size), size - records_kept AS records_added,
    previous_size - records_kept AS records_removed
FROM compared
