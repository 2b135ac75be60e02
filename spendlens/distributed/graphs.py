"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from spendlens.distributed.checkpoints import checkpoint
from spendlens.distributed.joins import lookup_join

_MAX_EXTENSIONS_PER_PATH = 16


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given a two-column edge list.

    The minimum node itself is omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", SoCC 2014. Neighbours are aggregated rather than collected
    into lists, so the cost of a high-degree node is linear in its edge count.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
    )
    edges = checkpoint(edges.distinct())
    while True:
        # Large-star: repoint each edge to the minimum neighbour of its lower endpoint.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star_edges = lookup_join(
            edges, min_neighbours, ["low"], "left"
        ).selectExpr(
            "high", "coalesce(least, low) as low", "least is not null as moved"
        )
        # Small-star: connect each node and its other lower neighbours to the node's minimum neighbour.
        edges = checkpoint(
            lookup_join(large_star_edges, _min_neighbours(large_star_edges), ["high"])
            .selectExpr(
                "if(low = least, high, low) as high",
                "least as low",
                "moved or low != least as moved",
            )
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high as node", "low as component")


def _choose_step_size(paths: DataFrame, depth: int) -> int:
    """Return how many hops to extend paths by: 0 if none can grow, `depth` if doubling is cheap, otherwise 1.

    Around a high-degree node on a cycle, doubling would rediscover each new path through many intermediate nodes.
    """
    endpoints = paths.selectExpr(
        f"stack(2, target, 1, 0, source, 0, int(length = {depth})) as (node, arriving, leaving)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("arriving").alias("arriving"), F.sum("leaving").alias("leaving")
    )
    totals = degrees.selectExpr(
        "sum(arriving)", "sum(leaving)", "sum(double(arriving) * leaving)"
    )
    path_count, frontier_count, extension_count = totals.first()
    if not frontier_count:
        return 0
    return depth if extension_count <= _MAX_EXTENSIONS_PER_PATH * path_count else 1


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path `length` from each `source` to every other reachable `target`.

    `edges` has two columns (from, to) and may contain cycles. Uses path doubling: once all paths up to length
    `depth` are known, appending those of exactly that length doubles the depth.
    """
    paths = (
        edges.toDF("source", "target")
        .filter("source != target")
        .distinct()
        .selectExpr("*", "1L as length")
    )
    paths, depth = checkpoint(paths), 1
    while step_size := _choose_step_size(paths, depth):
        suffixes = paths.filter(col("length") == step_size).selectExpr(
            "source as target", "target as beyond"
        )
        extended = lookup_join(
            paths.filter(col("length") > depth - step_size),
            suffixes,
            ["target"],
            many_to_many=True,
        )
        candidates = paths.union(
            extended.filter("source != beyond").selectExpr(
                "source", "beyond", f"length + {step_size}"
            )
        )
        paths = checkpoint(
            candidates.groupBy("source", "target").agg(F.min("length").alias("length"))
        )
        depth += step_size
    return paths
