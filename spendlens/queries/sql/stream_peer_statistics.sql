SELECT peer_group, metric, count(value) AS value_count, avg(value) AS mean_value, stddev_pop(value) AS stddev_value,
    min(value) AS min_value, max(value) AS max_value
FROM {{featured_ledger}}
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (total_spend, uncapped_spend_total, overall_utilisation_pct, travel_spend, accommodation_spend)
)
GROUP BY ALL
