SELECT
    row_id, peer_group, total_spend_peer_percentile, travel_spend_peer_percentile,
    uncapped_spend_peer_percentile
FROM {{scored_ledger}}
