-- The rows of `records` with their four totals.
SELECT *,
    coalesce(overall_total_spend, list_sum([
        office_spend, staffing_spend, winding_up_spend, accommodation_spend, startup_spend, travel_spend,
        other_costs_spend
    ]))::DECIMAL(18, 2) AS total_spend,
    list_sum([
        office_budget, staffing_budget, winding_up_budget, accommodation_budget, startup_budget, travel_budget,
        other_costs_budget
    ])::DECIMAL(18, 2) AS total_budget,
    list_sum([
        remaining_office_budget, remaining_staffing_budget, remaining_winding_up_budget,
        remaining_accommodation_budget, remaining_startup_budget
    ])::DECIMAL(18, 2) AS total_remaining_budget,
    list_sum([travel_spend, other_costs_spend])::DECIMAL(18, 2) AS uncapped_spend_total
FROM records
