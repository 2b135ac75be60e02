WITH states AS {{member_years}},
moves AS (
    SELECT coalesce(earlier.year_no, later.year_no - 1) AS year_no,
        coalesce(earlier.state, 'Absent') AS from_state, coalesce(later.state, 'Absent') AS to_state
    FROM states AS earlier
    FULL JOIN states AS later ON later.mp_name = earlier.mp_name AND later.year_no = earlier.year_no + 1
)
SELECT financial_year AS from_year, next_year AS to_year, from_state, to_state, count(*) AS member_count,
    count(*) / sum(count(*)) OVER (PARTITION BY financial_year, from_state) AS member_share
FROM moves JOIN {{calendar}} USING (year_no)
WHERE next_year IS NOT NULL
GROUP BY financial_year, next_year, from_state, to_state
