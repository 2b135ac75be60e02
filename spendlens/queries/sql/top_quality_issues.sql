SELECT row_number() OVER (ORDER BY issue_pct DESC, issue_count DESC, check_name) AS place,
    check_type, check_name, column_name, issue_count, issue_pct
FROM {{quality_report}}
WHERE status = 'review'
QUALIFY place <= 3
