SELECT * EXCLUDE (review_window) FROM {{member_vs_peers_by_window}} WHERE review_window = 'ALL'
