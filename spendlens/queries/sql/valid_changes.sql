-- Each valid change once, numbered within its record.
SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY issued_at, change_id) AS version_no,
    count(*) OVER (PARTITION BY row_id) AS change_count
FROM (SELECT DISTINCT * FROM restatements)
WHERE row_id IS NOT NULL AND issued_at IS NOT NULL AND change_type IN ('upsert', 'withdraw')
