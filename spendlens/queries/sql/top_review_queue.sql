SELECT
    review_window, review_rank, row_id, mp_name, constituency, financial_year, risk_priority, risk_flag_count,
    total_spend, overall_utilisation_pct, risk_explanations
FROM {{windowed_ledger}}
QUALIFY row_number() OVER (PARTITION BY review_window ORDER BY review_rank) <= 25
