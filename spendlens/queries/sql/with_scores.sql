-- The rows of `featured` scored under the default thresholds.
WITH measured AS {{with_peer_statistics}}
SELECT *,
    if(risk_flag_count = 0, 'No notable variance flags were triggered for this record.', concat_ws(' ',
        CASE WHEN high_overall_utilisation_flag
            THEN printf('Overall utilisation of %.1f%% is above the audit threshold.', overall_utilisation_pct) END,
        CASE WHEN low_staffing_utilisation_flag
            THEN printf('Staffing utilisation of %.1f%% is materially below the peer benchmark threshold.',
                staffing_utilisation_pct) END,
        CASE WHEN high_travel_spend_flag
            THEN 'Travel spend is in the highest peer-group range and may be worthy of further review.' END,
        CASE WHEN high_uncapped_spend_flag THEN 'Uncapped spend is elevated relative to the peer group.' END,
        CASE WHEN accommodation_outlier_flag
            THEN 'Accommodation spend is a notable variance within the peer group.' END,
        CASE WHEN high_total_spend_flag THEN 'Overall spend is at the upper end of the peer-group distribution.' END
    )) AS risk_explanations,
    risk_priority || ' priority | ' || risk_flag_count || ' flags' AS review_summary
FROM {{with_default_flags}}
