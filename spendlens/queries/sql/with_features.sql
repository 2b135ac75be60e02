-- The rows of `records` with totals, indicators, peer group and ratios.
SELECT *,
    coalesce(accommodation_budget, 0) > 0 AS has_accommodation_budget,
    coalesce(startup_budget, 0) > 0 OR coalesce(startup_spend, 0) > 0 AS has_startup_budget,
    contains(lower(concat_ws(' ', *COLUMNS('_budget_reason$'))), 'london') AS is_london_group,
    if(has_startup_budget, 'new_mp', 'returning_mp') AS mp_status_group,
    if(is_london_group, 'london', 'non_london') AS location_group,
    if(has_accommodation_budget, 'with_accommodation', 'without_accommodation') AS accommodation_group,
    mp_status_group || '|' || location_group || '|' || accommodation_group AS peer_group,
    if(office_budget > 0, office_spend::DOUBLE / office_budget::DOUBLE * 100, NULL)
        AS office_utilisation_pct,
    if(staffing_budget > 0, staffing_spend::DOUBLE / staffing_budget::DOUBLE * 100, NULL)
        AS staffing_utilisation_pct,
    if(winding_up_budget > 0, winding_up_spend::DOUBLE / winding_up_budget::DOUBLE * 100, NULL)
        AS winding_up_utilisation_pct,
    if(accommodation_budget > 0, accommodation_spend::DOUBLE / accommodation_budget::DOUBLE * 100, NULL)
        AS accommodation_utilisation_pct,
    if(startup_budget > 0, startup_spend::DOUBLE / startup_budget::DOUBLE * 100, NULL)
        AS startup_utilisation_pct,
    if(total_budget > 0, total_spend::DOUBLE / total_budget::DOUBLE * 100, NULL)
        AS overall_utilisation_pct,
    if(total_spend > 0, travel_spend::DOUBLE / total_spend::DOUBLE * 100, NULL)
        AS travel_spend_share_pct,
    if(total_spend > 0, uncapped_spend_total::DOUBLE / total_spend::DOUBLE * 100, NULL)
        AS uncapped_spend_share_pct
FROM {{with_totals}}
