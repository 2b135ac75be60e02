WITH fields AS {{return_fields}},
featured AS (SELECT *, peer_group AS peers FROM {{with_cleaning}})
SELECT return_id,
    row_number() OVER (ORDER BY risk_priority_rank DESC, risk_flag_count DESC, total_spend DESC NULLS LAST, return_id)
        AS review_rank,
    mp_name, constituency, financial_year, peer_group, risk_priority, risk_flag_count, overall_utilisation_pct,
    total_spend, uncapped_spend_total, travel_spend, risk_explanations, review_summary
FROM {{with_scores}}
