-- Every record of every review window with its place by spend among that window's peers.
SELECT *, row_number() OVER (among ORDER BY total_spend DESC NULLS LAST, row_id) AS place,
    count(*) OVER among AS peer_count
FROM {{windowed_ledger}}
WINDOW among AS (PARTITION BY review_window, peer_group)
