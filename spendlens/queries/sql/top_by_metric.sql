SELECT review_window, metric,
    row_number() OVER (PARTITION BY review_window, metric ORDER BY metric_value DESC NULLS LAST, row_id) AS place,
    row_id, mp_name, financial_year, risk_priority, metric_value
FROM (
    SELECT *, unnest(['travel_spend', 'uncapped_spend_total', 'overall_utilisation_pct']) AS metric,
        unnest([travel_spend::DOUBLE, uncapped_spend_total::DOUBLE, overall_utilisation_pct]) AS metric_value
    FROM {{windowed_ledger}}
)
QUALIFY place <= 10
