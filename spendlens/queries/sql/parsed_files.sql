-- Every fetch with its load status, its `headers` and the cells of its `records`.
WITH texts AS (
    SELECT *, regexp_replace(body, '^\x{FEFF}+', '') AS text,
        '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?' AS field,
        field || '(?:,' || field || ')*' AS line
    FROM fetched_files
),
tables AS (
    SELECT *, [
        [
            replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"', '')
            FOR cell IN regexp_extract_all(',' || record, ',(' || field || ')', 1)
        ]
        FOR record IN regexp_extract_all(text || chr(10), '(' || line || ')[\r\n]', 1)
        IF NOT regexp_full_match(record, '[ \t]*')
    ] AS grid
    FROM texts
)
SELECT file_id, source_url, fetched_at, grid[1] AS headers,
    [
        [
            if(cell IN ('', 'N/A', 'n/a', 'NA', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cell)
            FOR cell IN cells
        ]
        FOR cells IN grid[2:]
    ] AS records,
    CASE
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'not_fetched'
        WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT regexp_full_match(text, line || '(?:[\r\n]' || line || ')*') THEN 'open_quote'
        WHEN list_max([len(cells) FOR cells IN grid]) > len(grid[1]) THEN 'long_row'
        ELSE 'loaded'
    END AS status
FROM tables
