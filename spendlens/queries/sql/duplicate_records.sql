SELECT mp_name, financial_year, min(row_id) AS first_row_id, count(*) AS record_count,
    count(DISTINCT [
        office_budget, office_spend, remaining_office_budget, staffing_budget, staffing_spend,
        remaining_staffing_budget, winding_up_budget, winding_up_spend, remaining_winding_up_budget,
        accommodation_budget, accommodation_spend, remaining_accommodation_budget, startup_budget,
        startup_spend, remaining_startup_budget, travel_budget, travel_spend, other_costs_budget,
        other_costs_spend, other_parliamentary_costs_spend, overall_total_spend
    ]) AS version_count,
    sum(if(surplus_duplicate, coalesce(total_spend, 0), 0))::DECIMAL(28, 2) AS surplus_spend
FROM {{tested_ledger}}
GROUP BY mp_name, financial_year
HAVING count(*) > 1
