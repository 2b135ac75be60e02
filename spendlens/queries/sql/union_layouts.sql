WITH cells AS (
    SELECT file_id, record_no, field_name, arg_min(cells[column_no], column_no) AS cell
    FROM {{file_records}} JOIN {{canonical_headers}} USING (file_id)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(constituency, previous_constituency) AS constituency)
FROM (
    PIVOT cells ON field_name IN (
        'mp_id', 'mp_name', 'constituency', 'previous_constituency', 'financial_year', 'office_budget_reason',
        'office_budget', 'office_spend', 'remaining_office_budget', 'staffing_budget', 'staffing_spend',
        'remaining_staffing_budget', 'winding_up_budget', 'winding_up_spend', 'remaining_winding_up_budget',
        'accommodation_budget', 'accommodation_spend', 'remaining_accommodation_budget', 'startup_budget',
        'startup_spend', 'remaining_startup_budget', 'travel_budget', 'travel_spend', 'other_costs_budget',
        'other_costs_spend', 'other_parliamentary_costs_spend', 'overall_total_spend'
    ) USING max(cell) GROUP BY file_id, record_no
)
