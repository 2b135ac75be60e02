SELECT
    row_id, office_utilisation_pct, staffing_utilisation_pct, winding_up_utilisation_pct,
    accommodation_utilisation_pct, startup_utilisation_pct, overall_utilisation_pct, travel_spend_share_pct,
    uncapped_spend_share_pct
FROM {{featured_ledger}}
