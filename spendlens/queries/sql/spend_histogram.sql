WITH spends AS (
    SELECT review_window, risk_priority, (total_spend::DECIMAL(28, 2) * 100)::HUGEINT AS pence,
        min(pence) OVER everything AS low, max(pence) OVER everything - min(pence) OVER everything AS span
    FROM {{windowed_ledger}}
    WHERE total_spend IS NOT NULL
    WINDOW everything AS (PARTITION BY review_window)
),
binned AS (SELECT *, if(span = 0, 1, least((pence - low) * 30 // span + 1, 30))::BIGINT AS bin_no FROM spends)
SELECT review_window, bin_no, risk_priority,
    (low + span * (bin_no - 1) / 30) / 100 AS bin_low, (low + span * bin_no / 30) / 100 AS bin_high,
    count(*) AS record_count
FROM binned
GROUP BY ALL
