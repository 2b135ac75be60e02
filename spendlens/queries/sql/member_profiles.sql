SELECT
    review_window, mp_name, row_id, financial_year, constituency, peer_group, risk_priority, total_spend,
    overall_utilisation_pct, travel_spend, uncapped_spend_total, risk_explanations,
    min(place) OVER (PARTITION BY review_window, mp_name, peer_group) AS peer_rank, peer_count
FROM {{peer_places}}
WHERE mp_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_window, mp_name ORDER BY financial_year DESC NULLS LAST, row_id) = 1
