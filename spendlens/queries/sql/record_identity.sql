WITH fields AS {{return_fields}}
SELECT
    return_id, mp_name, constituency, financial_year, year_source, record_id
FROM {{with_cleaning}}
