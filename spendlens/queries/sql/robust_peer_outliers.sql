WITH centred AS (
    SELECT *, median(amount::DOUBLE) OVER (PARTITION BY peer_group, metric) AS peer_median FROM {{peer_amounts}}
),
spread AS (
    SELECT *, median(abs(amount::DOUBLE - peer_median)) OVER (PARTITION BY peer_group, metric) AS peer_mad FROM centred
)
SELECT row_id, metric, peer_group, amount, peer_median, peer_mad,
    0.6745 * (amount::DOUBLE - peer_median) / nullif(peer_mad, 0) AS robust_score
FROM spread
WHERE robust_score >= 3.5 - 1e-9
