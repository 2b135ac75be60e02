SELECT if(grouping(financial_year) = 1, 'ALL', financial_year) AS review_window,
    (SELECT count(*) FROM {{quality_report}} WHERE status = 'review') AS review_check_count,
    count(*) FILTER (missing_critical) AS missing_critical_count,
    count(*) FILTER (has_negative) AS negative_count,
    count(*) FILTER (surplus_duplicate) + count(*) FILTER (out_of_range) AS logic_exception_count
FROM {{tested_ledger}}
GROUP BY ROLLUP (financial_year)
HAVING count(*) > 0 AND (grouping(financial_year) = 1 OR financial_year NOT IN ('', 'ALL'))
