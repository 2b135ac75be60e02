WITH mentions AS (
    SELECT return_id, reason_for_budget_set AS office_budget_reason,
        contains(lower(coalesce(reason_for_budget_set, '')), 'london') AS is_london_group,
        lower(concat_ws(';', *COLUMNS('^reason_for_budget_set'))) AS reasons
    FROM raw_returns
)
SELECT * EXCLUDE (reasons),
    CASE WHEN NOT is_london_group THEN 'only_in_later_reason'
        WHEN regexp_matches(lower(office_budget_reason), '\blondon\b') THEN 'only_denied'
        ELSE 'only_within_a_word' END AS doubt
FROM mentions
WHERE is_london_group <> regexp_matches(
    regexp_replace(reasons, '\b(no|non|not|never|outside|outwith|beyond|except|excluding)\b[^.,;:()\n]*', '', 'g'),
    '\blondon\b'
)
