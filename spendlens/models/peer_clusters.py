"""Derive peer groups by k-means clustering on budgets.

MLlib's k-means does not accept initial centroids, and its random initialisation depends on the partitioning. This
module initialises Lloyd's algorithm from the rule-based groups and sums exact decimals, so the result is deterministic
and never fits worse than those groups. Each iteration is one aggregation over the distinct budget combinations.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from spendlens.distributed.checkpoints import checkpoint
from spendlens.operators.features import PEER_GROUPS
from spendlens.schema import CAPPED_CATEGORIES, budget_of

NUM_CLUSTERS = len(PEER_GROUPS)
_FEATURE_COLUMNS = tuple(map(budget_of, CAPPED_CATEGORIES))

# Maps each cluster id to its centroid, in pounds.
_Centroids = Mapping[int, Sequence[float]]


def _squared_distance_sql(centroid: Sequence[float], scales: Sequence[float]) -> str:
    terms = (
        f"pow(({feature} - {mean!r}d) * {scale!r}d, 2)"
        for feature, mean, scale in zip(_FEATURE_COLUMNS, centroid, scales)
    )
    return " + ".join(terms)


def _nearest_centroid_sql(centroids: _Centroids, scales: Sequence[float]) -> str:
    """Return SQL for a struct of the `squared` distance to the nearest centroid and that centroid's `cluster`."""
    distance_structs = (
        f"struct({_squared_distance_sql(centroid, scales)} as squared, {cluster}L as cluster)"
        for cluster, centroid in centroids.items()
    )
    return f"array_min(array({', '.join(distance_structs)}))"


def _collect_cluster_stats(
    points: DataFrame, keys: Sequence[str], *extra_aggregates: str
) -> list[Row]:
    """Collect the total `weight` and feature `sums` per key, where a key is a cluster or a pair of clusters."""
    sums = ", ".join(f"sum(count * {feature})" for feature in _FEATURE_COLUMNS)
    aggregates = ("sum(count) as weight", f"array({sums}) as sums", *extra_aggregates)
    return points.groupBy(*keys).agg(*map(expr, aggregates)).collect()


def _weighted_mean(stats: Sequence[Row], sums_field: str = "sums") -> list[Fraction]:
    total_weight = sum(row.weight for row in stats)
    return [
        sum(map(Fraction, feature_sums)) / total_weight
        for feature_sums in zip(*(row[sums_field] for row in stats))
    ]


def _compute_centroids(stats: Sequence[Row]) -> _Centroids:
    stats_by_cluster = defaultdict(list)
    for row in stats:
        stats_by_cluster[row.cluster].append(row)
    return {
        cluster: [float(mean) for mean in _weighted_mean(stats_by_cluster[cluster])]
        for cluster in sorted(stats_by_cluster)
    }


def _fit_kmeans(
    points: DataFrame, tolerance: float
) -> tuple[str, _Centroids, list[float]]:
    """Fit k-means and return the cluster assignment SQL, the cluster means and each feature's scale factor."""
    squares = ", ".join(
        f"sum(count * ({feature} * {feature}))" for feature in _FEATURE_COLUMNS
    )
    stats = _collect_cluster_stats(
        points.withColumnRenamed("peer_group_no", "cluster"),
        ["cluster"],
        f"array({squares}) as squares",
    )
    variances = (
        mean_square - mean**2
        for mean, mean_square in zip(
            _weighted_mean(stats), _weighted_mean(stats, "squares")
        )
    )
    scales = [1 / math.sqrt(variance) if variance else 0.0 for variance in variances]

    assignment = "-1L"
    centroids = _compute_centroids(stats)
    means = None
    while True:
        nearest = _nearest_centroid_sql(centroids, scales)
        assigned = points.selectExpr(
            "*", f"{assignment} as before", f"{nearest} as nearest"
        ).selectExpr("*", "nearest.*")
        stats = _collect_cluster_stats(
            assigned,
            ["before", "cluster"],
            f"max(struct(squared, {', '.join(_FEATURE_COLUMNS)})) as farthest",
        )
        num_reassigned = sum(row.weight for row in stats if row.before != row.cluster)
        if centroids == means and num_reassigned <= tolerance * sum(
            row.weight for row in stats
        ):
            return assignment, means, scales
        assignment, means = f"{nearest}.cluster", _compute_centroids(stats)
        # Reseed empty clusters from the points farthest from their centroids.
        farthest_points = sorted(
            {row.farthest for row in stats if row.farthest.squared > 0}, reverse=True
        )
        empty_clusters = (
            cluster for cluster in range(NUM_CLUSTERS) if cluster not in means
        )
        centroids = {
            **means,
            **{
                cluster: [float(x) for x in point[1:]]
                for cluster, point in zip(empty_clusters, farthest_points)
            },
        }


def cluster_by_budget(records: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cluster records on their five standardised capped budgets, returning `cluster_id` and `distance` to the centroid.

    Fitting stops once another iteration would reassign no more than the fraction `tolerance` of the records.
    """
    imputed = records.withColumns(
        {feature: expr(f"coalesce({feature}, 0)") for feature in _FEATURE_COLUMNS}
    )
    points = checkpoint(imputed.groupBy("peer_group_no", *_FEATURE_COLUMNS).count())
    if points.isEmpty():
        return imputed.selectExpr(
            "row_id", "peer_group", "0L as cluster_id", "0d as distance"
        )
    assignment, means, scales = _fit_kmeans(points, tolerance)
    distance_cases = " ".join(
        f"when {cluster} then {_squared_distance_sql(mean, scales)}"
        for cluster, mean in means.items()
    )
    return imputed.selectExpr("*", f"{assignment} as cluster").selectExpr(
        "row_id",
        "peer_group",
        f"array_position(array({', '.join(map(str, means))}), cluster) - 1 as cluster_id",
        f"sqrt(case cluster {distance_cases} end) as distance",
    )
