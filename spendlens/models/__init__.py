"""Models fitted on the full ledger. Records are aggregated in Spark; only model parameters reach the driver."""
