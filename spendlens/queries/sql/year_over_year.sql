SELECT mp_name, financial_year, row_id, total_spend,
    lag(financial_year) OVER history AS previous_year,
    lag(total_spend) OVER history AS previous_spend,
    (total_spend - previous_spend)::DECIMAL(18, 2) AS spend_change,
    if(previous_spend > 0, spend_change::DOUBLE / previous_spend::DOUBLE * 100, NULL) AS change_pct,
    (sum(coalesce(total_spend, 0)) OVER history)::DECIMAL(28, 2) AS cumulative_spend
FROM {{tested_ledger}}
WHERE mp_name IS NOT NULL AND financial_year IS NOT NULL AND NOT surplus_duplicate
WINDOW history AS (PARTITION BY mp_name ORDER BY financial_year)
