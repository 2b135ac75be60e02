SELECT review_window, risk_priority, count(mp_name) AS record_count, count(*) - count(mp_name) AS unnamed_count
FROM {{windowed_ledger}}
GROUP BY ALL
