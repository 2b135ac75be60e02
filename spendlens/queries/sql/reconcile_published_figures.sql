WITH figures (row_id, field_name, published, computed) AS (
    SELECT row_id, 'overall_total_spend', overall_total_spend, list_sum([
        office_spend, staffing_spend, winding_up_spend, accommodation_spend, startup_spend, travel_spend,
        other_costs_spend
    ]) FROM spend_ledger
    UNION ALL SELECT row_id, 'remaining_office_budget', remaining_office_budget,
        office_budget - office_spend FROM spend_ledger
    UNION ALL SELECT row_id, 'remaining_staffing_budget', remaining_staffing_budget,
        staffing_budget - staffing_spend FROM spend_ledger
    UNION ALL SELECT row_id, 'remaining_winding_up_budget', remaining_winding_up_budget,
        winding_up_budget - winding_up_spend FROM spend_ledger
    UNION ALL SELECT row_id, 'remaining_accommodation_budget', remaining_accommodation_budget,
        accommodation_budget - accommodation_spend FROM spend_ledger
    UNION ALL SELECT row_id, 'remaining_startup_budget', remaining_startup_budget,
        startup_budget - startup_spend FROM spend_ledger
)
SELECT row_id, field_name, published::DECIMAL(18, 2) AS published, computed::DECIMAL(18, 2) AS computed,
    (published - computed)::DECIMAL(18, 2) AS difference
FROM figures
WHERE published <> computed
