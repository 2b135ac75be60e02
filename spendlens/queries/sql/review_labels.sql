SELECT row_id, follow_up AS label
FROM review_outcomes
WHERE follow_up IS NOT NULL AND row_id IN (SELECT row_id FROM spend_ledger)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
