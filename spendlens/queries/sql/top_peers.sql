SELECT
    review_window, peer_group, place, row_id, mp_name, financial_year, risk_priority, risk_flag_count,
    total_spend, overall_utilisation_pct, travel_spend, uncapped_spend_total
FROM {{peer_places}}
WHERE place <= 15
