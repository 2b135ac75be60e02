-- The rows of `featured` with percentiles and z-scores among the rows that have the same `peers`.
SELECT *,
    if(total_spend IS NULL, NULL,
        (rank() OVER (among ORDER BY total_spend NULLS LAST)
            + (count(*) OVER (PARTITION BY peers, total_spend) - 1) / 2)
        / count(total_spend) OVER among) AS total_spend_peer_percentile,
    if(travel_spend IS NULL, NULL,
        (rank() OVER (among ORDER BY travel_spend NULLS LAST)
            + (count(*) OVER (PARTITION BY peers, travel_spend) - 1) / 2)
        / count(travel_spend) OVER among) AS travel_spend_peer_percentile,
    if(uncapped_spend_total IS NULL, NULL,
        (rank() OVER (among ORDER BY uncapped_spend_total NULLS LAST)
            + (count(*) OVER (PARTITION BY peers, uncapped_spend_total) - 1) / 2)
        / count(uncapped_spend_total) OVER among) AS uncapped_spend_peer_percentile,
    if(min(total_spend) OVER among < max(total_spend) OVER among,
        (total_spend::DOUBLE - avg(total_spend) OVER among)
        / stddev_pop(total_spend) OVER among, 0) AS total_spend_zscore,
    if(min(overall_utilisation_pct) OVER among < max(overall_utilisation_pct) OVER among,
        (overall_utilisation_pct::DOUBLE - avg(overall_utilisation_pct) OVER among)
        / stddev_pop(overall_utilisation_pct) OVER among, 0) AS overall_utilisation_pct_zscore,
    if(min(travel_spend) OVER among < max(travel_spend) OVER among,
        (travel_spend::DOUBLE - avg(travel_spend) OVER among)
        / stddev_pop(travel_spend) OVER among, 0) AS travel_spend_zscore,
    if(min(uncapped_spend_total) OVER among < max(uncapped_spend_total) OVER among,
        (uncapped_spend_total::DOUBLE - avg(uncapped_spend_total) OVER among)
        / stddev_pop(uncapped_spend_total) OVER among, 0) AS uncapped_spend_total_zscore,
    if(min(accommodation_spend) OVER among < max(accommodation_spend) OVER among,
        (accommodation_spend::DOUBLE - avg(accommodation_spend) OVER among)
        / stddev_pop(accommodation_spend) OVER among, 0) AS accommodation_spend_zscore
FROM featured
WINDOW among AS (PARTITION BY peers)
