WITH baseline AS {{featured_ledger}},
records AS (SELECT * FROM {{valid_changes}} WHERE change_type = 'upsert'),
changes AS {{with_features}},
statistics AS (
    SELECT own.change_id,
        if(own.total_spend IS NULL, NULL,
            (count(*) FILTER (peer.total_spend < own.total_spend)
                + count(*) FILTER (peer.total_spend = own.total_spend) / 2 + 1)
            / (count(peer.total_spend) + 1)) AS total_spend_peer_percentile,
        if(own.travel_spend IS NULL, NULL,
            (count(*) FILTER (peer.travel_spend < own.travel_spend)
                + count(*) FILTER (peer.travel_spend = own.travel_spend) / 2 + 1)
            / (count(peer.travel_spend) + 1)) AS travel_spend_peer_percentile,
        if(own.uncapped_spend_total IS NULL, NULL,
            (count(*) FILTER (peer.uncapped_spend_total < own.uncapped_spend_total)
                + count(*) FILTER (peer.uncapped_spend_total = own.uncapped_spend_total) / 2 + 1)
            / (count(peer.uncapped_spend_total) + 1)) AS uncapped_spend_peer_percentile,
        if(min(peer.travel_spend) < max(peer.travel_spend),
            (own.travel_spend::DOUBLE - avg(peer.travel_spend))
            / stddev_pop(peer.travel_spend), 0) AS travel_spend_zscore,
        if(min(peer.uncapped_spend_total) < max(peer.uncapped_spend_total),
            (own.uncapped_spend_total::DOUBLE - avg(peer.uncapped_spend_total))
            / stddev_pop(peer.uncapped_spend_total), 0) AS uncapped_spend_total_zscore,
        if(min(peer.accommodation_spend) < max(peer.accommodation_spend),
            (own.accommodation_spend::DOUBLE - avg(peer.accommodation_spend))
            / stddev_pop(peer.accommodation_spend), 0) AS accommodation_spend_zscore
    FROM changes AS own LEFT JOIN baseline AS peer USING (peer_group)
    GROUP BY own.change_id, own.total_spend, own.travel_spend, own.uncapped_spend_total, own.accommodation_spend
),
measured AS (SELECT * FROM changes JOIN statistics USING (change_id))
SELECT change_id, row_id, peer_group, COLUMNS('_flag$'), risk_flag_count
FROM {{with_default_flags}}
WHERE risk_priority = 'High'
