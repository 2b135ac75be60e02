WITH records AS (SELECT * FROM spend_ledger)
SELECT * FROM {{with_features}}
