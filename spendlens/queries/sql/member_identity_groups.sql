WITH RECURSIVE keyed AS (
    SELECT row_id, 'name:' || nullif(mp_name, '') AS name, 'number:' || mp_id AS number FROM spend_ledger
),
links AS (SELECT name AS node, number AS neighbour FROM keyed UNION SELECT number, name FROM keyed),
reach AS (
    SELECT DISTINCT node, node AS reached FROM links WHERE node IS NOT NULL
    UNION
    SELECT reach.node, neighbour FROM reach JOIN links ON links.node = reached WHERE neighbour IS NOT NULL
),
grouped AS (
    SELECT keyed.*, coalesce(component, 'record:' || row_id) AS component
    FROM keyed
    LEFT JOIN (SELECT node, min(reached) AS component FROM reach GROUP BY node) ON node = coalesce(name, number)
)
SELECT row_id, identity_id, record_count, name_count, id_count
FROM grouped JOIN (
    SELECT component, min(row_id) AS identity_id, count(*) AS record_count,
        count(DISTINCT name) AS name_count, count(DISTINCT number) AS id_count
    FROM grouped GROUP BY component
) USING (component)
