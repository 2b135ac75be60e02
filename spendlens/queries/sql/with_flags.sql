-- The rows of `compared`, which carry their thresholds, with flags and priority.
SELECT *,
    (overall_utilisation_pct >= high_utilisation_pct) IS TRUE AS high_overall_utilisation_flag,
    (staffing_utilisation_pct <= low_staffing_utilisation_pct AND NOT isnan(low_staffing_utilisation_pct)
        AND staffing_budget > 0) IS TRUE AS low_staffing_utilisation_flag,
    (travel_spend_peer_percentile >= high_travel_spend_percentile
        OR travel_spend_zscore >= z_score_cutoff - 1e-9) IS TRUE AS high_travel_spend_flag,
    (uncapped_spend_peer_percentile >= high_uncapped_spend_percentile
        OR uncapped_spend_total_zscore >= z_score_cutoff - 1e-9) IS TRUE AS high_uncapped_spend_flag,
    (accommodation_budget > 0 AND accommodation_spend_zscore >= z_score_cutoff - 1e-9) IS TRUE
        AS accommodation_outlier_flag,
    (total_spend_peer_percentile >= 0.95 AND total_spend >= material_spend_threshold_gbp) IS TRUE
        AS high_total_spend_flag,
    list_sum([
        high_overall_utilisation_flag, low_staffing_utilisation_flag, high_travel_spend_flag,
        high_uncapped_spend_flag, accommodation_outlier_flag, high_total_spend_flag
    ]::INT[])::BIGINT AS risk_flag_count,
    CASE WHEN risk_flag_count >= high_risk_flag_count THEN 3 WHEN risk_flag_count >= 2 THEN 2 ELSE 1 END::BIGINT
        AS risk_priority_rank,
    ['Low', 'Medium', 'High'][risk_priority_rank] AS risk_priority
FROM compared
