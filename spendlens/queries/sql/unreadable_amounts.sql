SELECT *,
    CASE
        WHEN amount IS NULL
            AND lower(regexp_replace(raw_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
                NOT IN ('', 'n/a', 'uncapped') THEN 'unreadable'
        WHEN amount > 0 AND regexp_matches(regexp_extract(raw_text, '^[^0-9]*'), '[-(\x{2212}]') THEN 'sign_lost'
        WHEN amount IS NOT NULL AND regexp_matches(regexp_replace(raw_text, '[0-9,]+(\.[0-9]+)?', ''), '[0-9]')
            THEN 'extra_number'
    END AS problem
FROM {{parse_money}}
WHERE problem IS NOT NULL
