WITH windowed AS {{windowed_ledger}},
top_groups AS (
    SELECT review_window, peer_group AS top_peer_group, sum(risk_flag_count) / count(*) AS top_mean_flag_count
    FROM windowed
    GROUP BY review_window, peer_group
    QUALIFY row_number() OVER (PARTITION BY review_window ORDER BY top_mean_flag_count DESC, peer_group) = 1
)
SELECT review_window, count(*) AS record_count,
    count(*) FILTER (risk_priority = 'High') AS high_count,
    count(*) FILTER (risk_priority = 'Medium') AS medium_count,
    sum(coalesce(total_spend, 0))::DECIMAL(28, 2) AS total_spend,
    avg(coalesce(overall_utilisation_pct, 0)) AS average_utilisation_pct,
    top_peer_group, top_mean_flag_count
FROM windowed JOIN top_groups USING (review_window)
GROUP BY ALL
