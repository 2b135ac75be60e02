WITH fields AS {{return_fields}}
SELECT coalesce(financial_year, 'unknown') AS financial_year, peer_group, count(*) AS record_count,
    sum(coalesce(total_spend, 0))::DECIMAL(28, 2) AS total_spend,
    sum(coalesce(total_budget, 0))::DECIMAL(28, 2) AS total_budget,
    sum(coalesce(uncapped_spend_total, 0))::DECIMAL(28, 2) AS uncapped_spend_total
FROM {{with_cleaning}}
GROUP BY 1, 2
