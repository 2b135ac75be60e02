-- The rows of `fields` with their money text read as amounts.
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(budget|spend)$')),
    list_transform([COLUMNS('_(?:budget|spend)$')], lambda text:
        TRY_CAST(replace(regexp_extract(text, '[0-9,]+(\.[0-9]{1,3})?'), ',', '') AS DECIMAL(17, 2))
        * if(regexp_matches(text, '(?s)^[\t-\r\x{85}\p{Z}]*(-|\(.*\)[\t-\r\x{85}\p{Z}]*$)'), -1, 1)
    )[1]::DECIMAL(18, 2)
FROM fields
