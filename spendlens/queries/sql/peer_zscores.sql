SELECT
    row_id, peer_group, total_spend_zscore, overall_utilisation_pct_zscore, travel_spend_zscore,
    uncapped_spend_total_zscore, accommodation_spend_zscore
FROM {{scored_ledger}}
