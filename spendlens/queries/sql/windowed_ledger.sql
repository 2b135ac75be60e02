-- Every scored record once per review window that it belongs to.
WITH scored AS {{scored_ledger}}
SELECT 'ALL' AS review_window, * FROM scored
UNION ALL
SELECT financial_year, * FROM scored WHERE financial_year NOT IN ('', 'ALL')
