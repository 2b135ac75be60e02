-- One row per record and spend measure that has a value.
UNPIVOT (
    SELECT row_id, peer_group, total_spend, uncapped_spend_total, travel_spend, accommodation_spend
    FROM {{featured_ledger}}
) ON COLUMNS(* EXCLUDE (row_id, peer_group)) INTO NAME metric VALUE amount
