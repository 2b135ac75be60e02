WITH fields AS {{return_fields}}
SELECT
    return_id, record_id, mp_id, mp_name, constituency, previous_constituency, financial_year, office_budget,
    office_spend, remaining_office_budget, staffing_budget, staffing_spend, remaining_staffing_budget,
    winding_up_budget, winding_up_spend, remaining_winding_up_budget, accommodation_budget, accommodation_spend,
    remaining_accommodation_budget, startup_budget, startup_spend, remaining_startup_budget, travel_budget,
    travel_spend, other_costs_budget, other_costs_spend, other_parliamentary_costs_spend, overall_total_spend,
    office_budget_reason, total_spend, total_budget, total_remaining_budget, uncapped_spend_total,
    has_accommodation_budget, has_startup_budget, is_london_group, source_url, source_file
FROM {{with_cleaning}}
