-- The raw rows under their standard field names, still as text.
SELECT return_id,
    pid AS mp_id,
    mp_s_name AS mp_name,
    coalesce(constituency_since_5_july_2024, constituency, previous_constituency) AS constituency,
    previous_constituency,
    financial_year,
    reason_for_budget_set AS office_budget_reason,
    coalesce(office_budget, office_maximum_budget_available) AS office_budget,
    coalesce(office_spend, subtotal_of_office_running_costs) AS office_spend,
    remaining_office_budget,
    coalesce(staffing_budget, staffing_maximum_budget_available) AS staffing_budget,
    staffing_spend,
    remaining_staffing_budget,
    coalesce(winding_up_budget, wind_up_maximum_budget_available) AS winding_up_budget,
    coalesce(winding_up_spend, wind_up_spend) AS winding_up_spend,
    coalesce(remaining_winding_up_budget, remaining_wind_up_budget) AS remaining_winding_up_budget,
    coalesce(accommodation_budget, accommodation_maximum_budget_available) AS accommodation_budget,
    accommodation_spend,
    remaining_accommodation_budget,
    start_up_maximum_budget_available AS startup_budget,
    start_up_spend AS startup_spend,
    remaining_start_up_budget AS remaining_startup_budget,
    travel_and_subsistence_maximum_budget_available AS travel_budget,
    coalesce(travel_and_subsistence_uncapped, travel_and_subsistence_spend) AS travel_spend,
    other_costs_maximum_budget_available AS other_costs_budget,
    coalesce(other_costs_uncapped, other_costs_spend) AS other_costs_spend,
    subtotal_of_other_parliamentary_costs AS other_parliamentary_costs_spend,
    overall_total_spend_for_this_financial_year AS overall_total_spend,
    source_url,
    source_file
FROM raw_returns
