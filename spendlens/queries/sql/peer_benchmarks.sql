SELECT peer_group, metric, count(*) AS value_count, avg(amount) AS mean_value, stddev_pop(amount) AS stddev_value,
    min(amount) AS min_value,
    quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
    quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.95) AS p95,
    max(amount) AS max_value
FROM {{peer_amounts}}
GROUP BY ALL
