SELECT unnest([
    'high_overall_utilisation_flag', 'low_staffing_utilisation_flag', 'high_travel_spend_flag',
    'high_uncapped_spend_flag', 'accommodation_outlier_flag', 'high_total_spend_flag'
]) AS flag
