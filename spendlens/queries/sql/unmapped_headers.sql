SELECT header_key, count(DISTINCT file_id) AS file_count, count(cells[column_no]) AS filled_cells,
    (
        SELECT arg_min(known.field_name, known.header_key) FROM header_aliases AS known
        WHERE levenshtein(known.header_key, seen.header_key) = 1
    ) AS suggested_field
FROM {{canonical_headers}} AS seen LEFT JOIN {{file_records}} USING (file_id)
WHERE NOT is_known
GROUP BY header_key
