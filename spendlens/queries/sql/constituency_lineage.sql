WITH RECURSIVE steps AS (
    SELECT DISTINCT constituency AS seat, previous_constituency AS predecessor
    FROM spend_ledger
    WHERE constituency <> '' AND previous_constituency <> '' AND constituency <> previous_constituency
),
reached (constituency, ancestor, step_count) USING KEY (constituency, ancestor) AS (
    SELECT seat, predecessor, 1::BIGINT FROM steps
    UNION ALL
    SELECT DISTINCT reached.constituency, predecessor, reached.step_count + 1
    FROM reached
    JOIN steps ON seat = reached.ancestor
    ANTI JOIN recurring.reached AS known ON known.constituency = reached.constituency AND known.ancestor = predecessor
)
SELECT *, ancestor NOT IN (SELECT seat FROM steps) AS is_origin
FROM reached
WHERE ancestor <> constituency
