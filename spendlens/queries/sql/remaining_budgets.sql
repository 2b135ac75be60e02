WITH filled AS (
    SELECT row_id,
        list_count([*COLUMNS('^remaining_')]) AS published_count,
        coalesce(remaining_office_budget, office_budget - office_spend)::DECIMAL(18, 2)
            AS remaining_office_budget,
        coalesce(remaining_staffing_budget, staffing_budget - staffing_spend)::DECIMAL(18, 2)
            AS remaining_staffing_budget,
        coalesce(remaining_winding_up_budget, winding_up_budget - winding_up_spend)::DECIMAL(18, 2)
            AS remaining_winding_up_budget,
        coalesce(remaining_accommodation_budget, accommodation_budget - accommodation_spend)::DECIMAL(18, 2)
            AS remaining_accommodation_budget,
        coalesce(remaining_startup_budget, startup_budget - startup_spend)::DECIMAL(18, 2)
            AS remaining_startup_budget
    FROM spend_ledger
)
SELECT * EXCLUDE (published_count),
    list_count([*COLUMNS('^remaining_')]) - published_count AS derived_count,
    list_sum([*COLUMNS('^remaining_')])::DECIMAL(18, 2) AS total_remaining_budget
FROM filled
