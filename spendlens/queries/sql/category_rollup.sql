WITH amounts AS (
    SELECT review_window, peer_group, unnest([
        {category: 'office', spend: office_spend, budget: office_budget},
        {category: 'staffing', spend: staffing_spend, budget: staffing_budget},
        {category: 'winding_up', spend: winding_up_spend, budget: winding_up_budget},
        {category: 'accommodation', spend: accommodation_spend, budget: accommodation_budget},
        {category: 'startup', spend: startup_spend, budget: startup_budget},
        {category: 'travel', spend: travel_spend, budget: travel_budget},
        {category: 'other_costs', spend: other_costs_spend, budget: other_costs_budget}
    ], recursive := true)
    FROM {{windowed_ledger}}
)
SELECT review_window, coalesce(peer_group, 'ALL') AS peer_group, category, count(*) AS record_count,
    sum(spend)::DECIMAL(28, 2) AS spend_sum, sum(budget)::DECIMAL(28, 2) AS budget_sum,
    count(*) FILTER (budget > 0 AND spend > budget) AS overspent_count,
    sum(if(budget > 0 AND spend > budget, spend - budget, 0))::DECIMAL(28, 2) AS overspend_sum
FROM amounts
GROUP BY review_window, category, ROLLUP (peer_group)
