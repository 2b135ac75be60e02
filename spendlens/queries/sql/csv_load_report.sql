SELECT file_id, status, if(status = 'loaded', len(headers), NULL) AS column_count,
    if(status = 'loaded', len(records), NULL) AS record_count
FROM {{parsed_files}}
