WITH names AS {{flag_names}}, flags AS {{raised_flags}}
SELECT first.flag AS flag_a, second.flag AS flag_b,
    count(*) FILTER (a.raised) AS count_a,
    count(*) FILTER (b.raised) AS count_b,
    count(*) FILTER (a.raised AND b.raised) AS both_count,
    count(*) FILTER (a.raised AND b.raised AND a.risk_priority = 'High') AS high_both_count,
    both_count / nullif(count(*) FILTER (a.raised OR b.raised), 0) AS jaccard
FROM names AS first
JOIN names AS second ON first.flag < second.flag
LEFT JOIN flags AS a ON a.flag = first.flag
LEFT JOIN flags AS b ON b.flag = second.flag AND b.row_id = a.row_id
GROUP BY first.flag, second.flag
