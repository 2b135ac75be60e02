SELECT
    source_url, record_no, file_id, mp_name, constituency, financial_year, total_spend, total_budget,
    total_remaining_budget, uncapped_spend_total
FROM {{cleaned_fetches}}
WHERE file_id IN (
    SELECT file_id FROM {{parsed_files}} WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, file_id DESC) = 1
)
