SELECT *, row_number() OVER (PARTITION BY option_type, review_window ORDER BY option_value) AS option_no
FROM (
    SELECT 'year' AS option_type, 'ALL' AS review_window, financial_year AS option_value FROM spend_ledger
    UNION
    SELECT 'member', review_window, mp_name FROM {{windowed_ledger}}
)
WHERE option_value IS NOT NULL
