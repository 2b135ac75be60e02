SELECT
    row_id, high_overall_utilisation_flag, low_staffing_utilisation_flag, high_travel_spend_flag,
    high_uncapped_spend_flag, accommodation_outlier_flag, high_total_spend_flag, risk_flag_count, risk_priority,
    risk_priority_rank
FROM {{scored_ledger}}
