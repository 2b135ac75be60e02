SELECT date_trunc('week', published_at)::DATE AS week_start, count(*) AS record_count,
    count(*) FILTER (missing_critical) AS missing_critical_count,
    count(*) FILTER (has_negative) AS negative_count,
    count(*) FILTER (out_of_range) AS out_of_range_count
FROM {{tested_ledger}}
GROUP BY ALL
