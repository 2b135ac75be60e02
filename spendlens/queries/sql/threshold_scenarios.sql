WITH featured AS (SELECT *, peer_group AS peers FROM {{featured_ledger}}),
usual AS (SELECT row_id, risk_priority_rank AS usual_rank FROM {{scored_ledger}}),
compared AS (
    SELECT *, unnest(sets, recursive := true)
    FROM (SELECT *, (SELECT list(limits) FROM threshold_sets AS limits) AS sets FROM {{with_peer_statistics}})
    JOIN usual USING (row_id)
)
SELECT set_name,
    count(*) FILTER (high_overall_utilisation_flag) AS high_overall_utilisation_flag_count,
    count(*) FILTER (low_staffing_utilisation_flag) AS low_staffing_utilisation_flag_count,
    count(*) FILTER (high_travel_spend_flag) AS high_travel_spend_flag_count,
    count(*) FILTER (high_uncapped_spend_flag) AS high_uncapped_spend_flag_count,
    count(*) FILTER (accommodation_outlier_flag) AS accommodation_outlier_flag_count,
    count(*) FILTER (high_total_spend_flag) AS high_total_spend_flag_count,
    count(*) FILTER (risk_priority = 'High') AS high_count,
    count(*) FILTER (risk_priority = 'Medium') AS medium_count,
    count(*) FILTER (risk_priority = 'Low') AS low_count,
    count(*) FILTER (risk_priority_rank > usual_rank) AS raised_count,
    count(*) FILTER (risk_priority_rank < usual_rank) AS lowered_count
FROM threshold_sets LEFT JOIN {{with_flags}} USING (set_name)
GROUP BY set_name
