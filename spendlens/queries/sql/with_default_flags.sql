-- The rows of `measured` with flags and priority under the default thresholds.
WITH compared AS (
    SELECT *, 95e0 AS high_utilisation_pct, 40e0 AS low_staffing_utilisation_pct,
        10000e0 AS material_spend_threshold_gbp, 2e0 AS z_score_cutoff,
        0.95e0 AS high_travel_spend_percentile, 0.95e0 AS high_uncapped_spend_percentile, 3 AS high_risk_flag_count
    FROM measured
)
SELECT * FROM {{with_flags}}
