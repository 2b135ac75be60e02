WITH requests AS (
    SELECT DISTINCT request_id, mp_name, if(review_window <> '', review_window, 'ALL') AS review_window
    FROM profile_requests
)
SELECT
    request_id, review_window, mp_name, row_id, financial_year, peer_group, risk_priority, total_spend,
    peer_rank, peer_count
FROM requests JOIN {{member_profiles}} USING (review_window, mp_name)
