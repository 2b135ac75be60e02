SELECT source_url, count(*) AS record_count,
    count(*) FILTER (missing_critical) AS missing_critical_count,
    count(*) FILTER (has_negative) AS negative_count,
    count(*) FILTER (out_of_range) AS out_of_range_count,
    count(*) FILTER (surplus_duplicate) AS duplicate_count,
    count(*) FILTER (missing_critical OR has_negative OR out_of_range OR surplus_duplicate) AS exception_count,
    exception_count / record_count * 100 AS exception_pct
FROM {{tested_ledger}}
GROUP BY source_url
