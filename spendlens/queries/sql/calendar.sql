SELECT financial_year, row_number() OVER years AS year_no, lead(financial_year) OVER years AS next_year
FROM (SELECT DISTINCT financial_year FROM spend_ledger WHERE financial_year IS NOT NULL)
WINDOW years AS (ORDER BY financial_year)
