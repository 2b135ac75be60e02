WITH placed AS (SELECT * FROM {{peer_places}} WHERE review_window = 'ALL'),
marked AS (
    SELECT *, (mp_name = (SELECT mp_name FROM placed WHERE mp_name IS NOT NULL ORDER BY review_rank LIMIT 1)) IS TRUE
        AS is_selected
    FROM placed
)
SELECT
    row_id, place, is_selected, peer_group, mp_name, financial_year, risk_priority, risk_flag_count,
    total_spend, overall_utilisation_pct, travel_spend, uncapped_spend_total
FROM marked
WHERE peer_group = (
    SELECT peer_group FROM marked WHERE is_selected ORDER BY financial_year DESC NULLS LAST, row_id LIMIT 1
)
