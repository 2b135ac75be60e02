WITH featured AS (SELECT *, (peer_group, financial_year) AS peers FROM {{featured_ledger}}),
pooled AS (SELECT row_id, risk_priority AS pooled_priority FROM {{scored_ledger}})
SELECT
    row_id, financial_year, peer_group, total_spend_peer_percentile, travel_spend_peer_percentile,
    uncapped_spend_peer_percentile, high_overall_utilisation_flag, low_staffing_utilisation_flag,
    high_travel_spend_flag, high_uncapped_spend_flag, accommodation_outlier_flag, high_total_spend_flag,
    risk_flag_count, risk_priority, pooled_priority
FROM {{with_scores}} JOIN pooled USING (row_id)
