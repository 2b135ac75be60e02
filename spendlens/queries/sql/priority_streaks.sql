SELECT mp_name, min(financial_year) AS first_year, max(financial_year) AS last_year, count(*) AS year_count,
    count(*) FILTER (state = 'High') AS high_year_count
FROM (
    SELECT *, year_no - row_number() OVER (PARTITION BY mp_name ORDER BY year_no) AS run
    FROM {{member_years}}
    WHERE state <> 'Low'
)
GROUP BY mp_name, run
HAVING count(*) >= 2
