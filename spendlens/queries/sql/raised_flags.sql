-- One row per record and flag, saying whether it is raised.
UNPIVOT (SELECT row_id, risk_priority, COLUMNS('_flag$') FROM {{scored_ledger}})
ON COLUMNS('_flag$') INTO NAME flag VALUE raised
