WITH RECURSIVE kept AS (
    SELECT 0 AS pass, peer_group, metric, amount::DOUBLE AS amount FROM {{peer_amounts}} WHERE metric <> 'total_spend'
    UNION ALL
    SELECT pass + 1, peer_group, metric, amount
    FROM kept
    WHERE pass < 10
    WINDOW peers AS (PARTITION BY peer_group, metric)
    QUALIFY min(amount) OVER peers = max(amount) OVER peers
        OR abs(amount - avg(amount) OVER peers) <= (3 + 1e-9) * stddev_pop(amount) OVER peers
)
SELECT peer_group, metric, max(size) AS value_count, min(size) AS kept_count, count(DISTINCT size) - 1 AS round_count,
    arg_max(mean, pass) AS mean_value, arg_max(spread, pass) AS stddev_value
FROM (
    SELECT peer_group, metric, pass, count(*) AS size, avg(amount) AS mean, stddev_pop(amount) AS spread
    FROM kept GROUP BY ALL
)
GROUP BY ALL
