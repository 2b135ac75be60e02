WITH placed AS (
    SELECT *, count(*) OVER stratum AS stratum_size,
        row_number() OVER (stratum ORDER BY sha256('audit:' || row_id)) AS place
    FROM {{scored_ledger}}
    WINDOW stratum AS (PARTITION BY financial_year, peer_group, risk_priority)
)
SELECT row_id, financial_year, peer_group, risk_priority, stratum_size,
    ceil(stratum_size / CASE risk_priority WHEN 'High' THEN 1 WHEN 'Medium' THEN 10 ELSE 50 END)::BIGINT AS sample_size,
    stratum_size / sample_size AS sample_weight
FROM placed
WHERE place <= sample_size
