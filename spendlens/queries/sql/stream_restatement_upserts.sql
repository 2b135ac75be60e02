WITH records AS {{valid_changes}}
SELECT row_id, change_id, change_type, issued_at,
    if(change_type = 'withdraw', NULL, COLUMNS(['mp_name', 'financial_year', 'total_spend'])), change_count
FROM {{with_totals}}
WHERE version_no = change_count
