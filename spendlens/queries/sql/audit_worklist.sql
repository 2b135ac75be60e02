WITH records AS {{merge_restatements}},
featured AS (SELECT *, peer_group AS peers FROM {{with_features}}),
queue AS (
    SELECT *, row_number() OVER (
        ORDER BY risk_priority_rank DESC, risk_flag_count DESC, total_spend DESC NULLS LAST, row_id
    ) AS review_rank
    FROM {{with_scores}}
),
decisions AS (
    SELECT * FROM review_outcomes WHERE follow_up IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
),
work AS (
    SELECT *,
        CASE WHEN review_id IS NOT NULL AND change_id IS NOT NULL AND coalesce(reviewed_at < issued_at, true)
                THEN 'reopened'
            WHEN follow_up THEN 'follow_up'
            WHEN NOT follow_up THEN 'cleared'
            WHEN row_id IN (SELECT row_id FROM review_outcomes) THEN 'in_review'
            WHEN risk_priority IN ('High', 'Medium') THEN 'unreviewed' END AS state
    FROM queue
    LEFT JOIN decisions USING (row_id)
    LEFT JOIN (SELECT DISTINCT change_id, issued_at FROM restatements) USING (change_id)
)
SELECT row_id, row_number() OVER (ORDER BY review_rank) AS place, state, review_rank, mp_name, financial_year,
    risk_priority, total_spend, risk_explanations, review_id, change_id
FROM work
WHERE state <> 'cleared'
