WITH labels AS {{review_labels}},
flags AS {{raised_flags}},
names AS (SELECT flag AS signal_name FROM {{flag_names}} UNION ALL SELECT unnest(['High', 'Medium', 'Low'])),
signals AS (SELECT row_id, flag AS signal_name FROM flags WHERE raised UNION SELECT row_id, risk_priority FROM flags)
SELECT signal_name, count(row_id) AS record_count, count(label) AS labelled_count,
    count(*) FILTER (label) AS follow_up_count,
    follow_up_count / nullif(labelled_count, 0) AS hit_rate,
    follow_up_count / nullif((SELECT count(*) FROM labels WHERE label), 0) AS recall
FROM names LEFT JOIN signals USING (signal_name) LEFT JOIN labels USING (row_id)
GROUP BY signal_name
