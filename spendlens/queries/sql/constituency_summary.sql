SELECT constituency, count(*) AS record_count, count(*) FILTER (risk_priority = 'High') AS high_count,
    count(DISTINCT mp_name) AS member_count,
    count(DISTINCT mp_name) FILTER (high_travel_spend_flag) AS travel_flagged_members,
    sum(coalesce(total_spend, 0))::DECIMAL(28, 2) AS total_spend,
    avg(travel_spend_peer_percentile) AS mean_travel_percentile
FROM {{scored_ledger}}
WHERE constituency IS NOT NULL
GROUP BY ALL
