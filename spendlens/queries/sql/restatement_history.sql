WITH records AS (
    SELECT *, 0 AS version_no, 'original' AS change_type FROM spend_ledger
    UNION ALL BY NAME
    SELECT * FROM {{valid_changes}}
)
SELECT row_id, version_no, change_id, change_type, issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
    lead(version_no) OVER versions IS NULL AND change_type <> 'withdraw' AS is_current,
    if(change_type = 'withdraw', NULL, COLUMNS(['mp_name', 'financial_year', 'total_spend']))
FROM {{with_totals}}
WINDOW versions AS (PARTITION BY row_id ORDER BY version_no)
