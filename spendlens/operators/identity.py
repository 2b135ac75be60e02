"""Entity resolution for members and constituencies across name changes, misspellings and reissued IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lower

from spendlens.distributed.checkpoints import checkpoint
from spendlens.distributed.graphs import connected_components, shortest_paths
from spendlens.distributed.joins import lookup_join
from spendlens.distributed.similarity import close_pairs


def name_variants(records: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return pairs of distinct names in a constituency with a case-insensitive edit distance of at most `max_distance`."""
    name_counts = (
        records.filter("constituency != '' and mp_name != ''")
        .groupBy("constituency", "mp_name")
        .count()
    )
    pairs = close_pairs(
        checkpoint(name_counts.withColumn("text", lower("mp_name"))),
        max_distance,
        ["constituency"],
    )
    return pairs.selectExpr(
        "first.constituency",
        "first.mp_name as name_a",
        "second.mp_name as name_b",
        "bigint(distance) as distance",
        "first.count as records_a",
        "second.count as records_b",
    )


def resolve_member_identities(records: DataFrame) -> DataFrame:
    """Group records that are transitively linked by a shared name or member ID.

    Each record gets its group's minimum `row_id` as `identity_id`, plus the group's record, name and ID counts.
    Connected components run on a graph with one node per name, identified by its minimum `row_id`. Edges exist
    only where two names share a member ID, so most members are excluded from the graph.
    """
    record_keys = records.selectExpr(
        "row_id", "nullif(mp_name, '') as name", "mp_id as number"
    )
    name_id_pairs = checkpoint(
        record_keys.dropna(how="all", subset=["name", "number"])
        .groupBy("name", "number")
        .agg(expr("count(*) as count"), expr("min(row_id) as first_row"))
    )
    names = (
        name_id_pairs.dropna(subset="name")
        .groupBy("name")
        .agg(expr("min(first_row) as name_row"))
    )
    name_id_pairs = checkpoint(lookup_join(name_id_pairs, names, ["name"], "left"))
    member_ids = (
        name_id_pairs.dropna(subset="number")
        .groupBy("number")
        .agg(
            expr("min(first_row) as number_row"),
            expr("min(name_row) as first_name_row"),
        )
    )
    node_id = coalesce("name_row", "first_name_row", "number_row")
    name_id_pairs = checkpoint(
        lookup_join(name_id_pairs, member_ids, ["number"], "left").withColumn(
            "node", node_id
        )
    )

    components = connected_components(
        name_id_pairs.select("name_row", "first_name_row")
    )
    joined = lookup_join(name_id_pairs, components, ["node"], "left")
    name_id_pairs = checkpoint(joined.withColumn("node", coalesce("component", "node")))
    component_stats = name_id_pairs.groupBy("node").agg(
        expr("min(first_row) as identity_id"),
        expr("sum(count) as record_count"),
        expr("count_if(first_row = name_row) as name_count"),
        expr("count_if(first_row = number_row) as id_count"),
    )
    identities = lookup_join(
        name_id_pairs.select("name", "number", "node"), component_stats, ["node"]
    ).drop("node")
    return lookup_join(record_keys, identities, ["number", "name"], "left").selectExpr(
        "row_id",
        "coalesce(identity_id, row_id) as identity_id",
        "coalesce(record_count, 1) as record_count",
        "coalesce(name_count, 0) as name_count",
        "coalesce(id_count, 0) as id_count",
    )


def find_constituency_ancestors(records: DataFrame) -> DataFrame:
    """Return each constituency's ancestors, with the shortest path length and whether the ancestor has no predecessor."""
    renamed = records.filter("constituency != '' and previous_constituency != ''")
    paths = shortest_paths(renamed.select("constituency", "previous_constituency"))
    non_root_nodes = (
        paths.filter("length = 1")
        .selectExpr("source as target", "true as has_predecessor")
        .distinct()
    )
    return lookup_join(paths, non_root_nodes, ["target"], "left").selectExpr(
        "source as constituency",
        "target as ancestor",
        "length as step_count",
        "has_predecessor is null as is_origin",
    )
