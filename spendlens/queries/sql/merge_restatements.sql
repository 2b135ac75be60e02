WITH winners AS (SELECT * FROM {{valid_changes}} WHERE version_no = change_count)
SELECT row_id, NULL::BIGINT AS change_id, * EXCLUDE (row_id, published_at)
FROM spend_ledger ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, issued_at, version_no, change_count) FROM winners WHERE change_type = 'upsert'
