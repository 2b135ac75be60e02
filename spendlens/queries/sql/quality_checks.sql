-- The quality report on the columns of `checked`, with the utilisations of `featured`.
WITH missing AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM checked) ON COLUMNS(*)),
negative AS (
    UNPIVOT (SELECT count(if(COLUMNS('(?:_budget|_spend|^uncapped_spend_total)$')::DOUBLE < 0, 1, NULL)) FROM checked)
    ON COLUMNS(*)
),
implausible AS (
    UNPIVOT (SELECT count(if(COLUMNS('(.*)_utilisation_pct$') NOT BETWEEN 0 AND 150, 1, NULL)) AS '\1' FROM featured)
    ON COLUMNS(* EXCLUDE (overall))
),
checks (check_type, check_name, column_name, issue_count, details) AS (
    SELECT 'required_column', 'required_' || name, name, 0, 'The table must have this column' FROM missing
    WHERE name IN ('mp_name', 'constituency', 'financial_year', 'source_url', 'source_file', 'total_spend')
    UNION ALL
    SELECT 'missing_values', 'missing_' || name, name, value, 'Records without a value in this column' FROM missing
    UNION ALL
    SELECT 'negative_values', 'negative_' || name, name, value, 'Records with an amount below zero' FROM negative
    UNION ALL
    SELECT 'duplicates', 'duplicate_mp_year_records', 'mp_name,financial_year',
        count(*) - count(DISTINCT (mp_name, financial_year)), 'Repeats of a name and year'
    FROM checked
    UNION ALL
    SELECT 'range_logic', 'utilisation_bounds_' || name, name, value,
        'Records that spend below 0% or above 150% of this budget'
    FROM implausible
)
SELECT check_type, check_name, column_name, issue_count,
    printf('%.2f', issue_count / (SELECT greatest(count(*), 1) FROM checked) * 100)::DOUBLE AS issue_pct,
    if(issue_count = 0, 'pass', 'review') AS status, details
FROM checks
