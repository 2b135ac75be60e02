SELECT
    row_id, total_spend, total_budget, total_remaining_budget, uncapped_spend_total
FROM {{featured_ledger}}
