WITH measures AS (
    SELECT *, unnest(['total_spend', 'uncapped_spend_total', 'overall_utilisation_pct', 'travel_spend']) AS metric,
        unnest([total_spend::DOUBLE, uncapped_spend_total::DOUBLE, overall_utilisation_pct, travel_spend::DOUBLE])
            AS member_value
    FROM {{windowed_ledger}}
)
SELECT review_window, mp_name, metric, row_id, peer_group, member_value,
    avg(member_value) OVER (PARTITION BY review_window, peer_group, metric) AS peer_average
FROM measures
WINDOW latest_first AS (PARTITION BY review_window, mp_name, metric ORDER BY financial_year DESC NULLS LAST, row_id)
QUALIFY mp_name IS NOT NULL AND row_number() OVER latest_first = 1
