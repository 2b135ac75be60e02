WITH fields AS {{return_fields}},
texts AS (UNPIVOT fields ON COLUMNS('_(?:budget|spend)$') INTO NAME field_name VALUE raw_text),
amounts AS (UNPIVOT {{with_amounts}} ON COLUMNS('_(?:budget|spend)$') INTO NAME field_name VALUE amount)
SELECT return_id, field_name, raw_text, amount
FROM texts LEFT JOIN amounts USING (return_id, field_name)
