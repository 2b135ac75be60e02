WITH records AS {{merge_restatements}},
featured AS (SELECT *, peer_group AS peers FROM {{with_features}})
SELECT row_id,
    CASE WHEN earlier.risk_priority IS NULL THEN 'added' WHEN later.risk_priority IS NULL THEN 'withdrawn'
        WHEN change_id IS NOT NULL THEN 'restated' ELSE 'peers_moved' END AS cause,
    earlier.risk_priority AS old_priority, later.risk_priority AS new_priority,
    earlier.risk_flag_count AS old_flag_count, later.risk_flag_count AS new_flag_count
FROM {{scored_ledger}} AS earlier FULL JOIN {{with_scores}} AS later USING (row_id)
WHERE earlier.risk_priority IS DISTINCT FROM later.risk_priority
