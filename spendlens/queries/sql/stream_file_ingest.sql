SELECT file_id, status, count(record_no) AS record_count, sum(coalesce(total_spend, 0))::DECIMAL(28, 2) AS total_spend
FROM {{parsed_files}} LEFT JOIN {{cleaned_fetches}} USING (file_id)
GROUP BY ALL
