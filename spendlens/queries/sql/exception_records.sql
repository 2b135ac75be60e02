SELECT row_id, mp_name, financial_year, source_file, missing_critical, has_negative, out_of_range, surplus_duplicate
FROM {{tested_ledger}}
WHERE missing_critical OR has_negative OR out_of_range OR surplus_duplicate
