SELECT
    row_id, mp_name, financial_year, peer_group, total_spend, total_budget, total_remaining_budget,
    uncapped_spend_total, office_utilisation_pct, staffing_utilisation_pct, winding_up_utilisation_pct,
    accommodation_utilisation_pct, startup_utilisation_pct, overall_utilisation_pct, travel_spend_share_pct,
    uncapped_spend_share_pct, total_spend_peer_percentile, travel_spend_peer_percentile,
    uncapped_spend_peer_percentile, total_spend_zscore, overall_utilisation_pct_zscore, travel_spend_zscore,
    uncapped_spend_total_zscore, accommodation_spend_zscore, high_overall_utilisation_flag,
    low_staffing_utilisation_flag, high_travel_spend_flag, high_uncapped_spend_flag, accommodation_outlier_flag,
    high_total_spend_flag, risk_flag_count, risk_explanations, risk_priority, risk_priority_rank
FROM {{scored_ledger}}
