WITH fields AS {{return_fields}},
featured AS {{with_cleaning}},
checked AS (
    SELECT cleaned.* EXCLUDE (return_id), COLUMNS('^(?:notes|reason_for_budget_set_[0-9]+)$')
    FROM {{clean_returns}} AS cleaned JOIN raw_returns USING (return_id)
)
SELECT * FROM {{quality_checks}}
