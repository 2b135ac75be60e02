-- Each member's highest priority in every year in which they have a record.
SELECT mp_name, financial_year, year_no, arg_max(risk_priority, risk_priority_rank) AS state
FROM {{scored_ledger}} JOIN {{calendar}} USING (financial_year)
WHERE mp_name IS NOT NULL
GROUP BY ALL
