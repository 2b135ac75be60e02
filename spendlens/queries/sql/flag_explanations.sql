SELECT
    row_id, risk_explanations
FROM {{scored_ledger}}
