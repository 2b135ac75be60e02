WITH featured AS (SELECT *, peer_group AS peers FROM {{featured_ledger}})
SELECT *,
    row_number() OVER (ORDER BY risk_priority_rank DESC, risk_flag_count DESC, total_spend DESC NULLS LAST, row_id)
        AS review_rank
FROM {{with_scores}}
