-- Every record with the results of the four exception tests.
SELECT *,
    mp_name IS NULL OR financial_year IS NULL OR total_spend IS NULL OR overall_utilisation_pct IS NULL
        OR source_url IS NULL OR source_file IS NULL AS missing_critical,
    (office_spend < 0 OR staffing_spend < 0 OR winding_up_spend < 0 OR accommodation_spend < 0 OR travel_spend < 0
        OR other_costs_spend < 0 OR uncapped_spend_total < 0 OR total_remaining_budget < 0) IS TRUE AS has_negative,
    (least(*COLUMNS('_utilisation_pct$')) < 0 OR greatest(*COLUMNS('_utilisation_pct$')) > 150) IS TRUE AS out_of_range,
    row_number() OVER (PARTITION BY mp_name, financial_year ORDER BY row_id) > 1 AS surplus_duplicate
FROM {{featured_ledger}}
