"""Compare the distributed primitives with brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, lag, lead, row_number

from spendlens.distributed import similarity
from spendlens.distributed.checkpoints import checkpoint_with_stats
from spendlens.distributed.distributions import exact_quantiles
from spendlens.distributed.graphs import connected_components, shortest_paths
from spendlens.distributed.joins import (
    HOT_KEY_ROWS,
    fits_broadcast,
    lookup_join,
    null_safe_join,
    salted_join,
)
from spendlens.distributed.ordering import (
    top_n_by_value,
    with_row_number,
    with_row_number_and_offsets,
    top_n_per_group,
)
from tests.brute_force import bfs_distances, edit_distance
from tests.helpers import as_if_huge, assert_same_rows, frame, largest_partition_share


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot", None, str(rng.randrange(300))]),
            rng.choice([0, None, rng.randrange(-50, 900)]),
        )
        for row_id in range(4_000)
    ]
    return frame(spark, "row_id long, key string, amount long", rows)


def window_by_amount(*keys):
    return Window.partitionBy(*keys).orderBy(desc("amount"), "row_id")


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_range_partitioned_row_number_matches_window(skewed, groups):
    expected = skewed.withColumns(
        {
            "size": count("*").over(Window.partitionBy(*groups)),
            "place": row_number().over(window_by_amount(*groups)),
        }
    )
    numbered_df = with_row_number(
        skewed, groups, [desc("amount"), "row_id"], "place", "size"
    )
    assert_same_rows(numbered_df.select(*expected.columns), expected)


def test_row_number_spreads_single_group_of_ties_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "'only' as key", "0 as amount")
    assert (
        largest_partition_share(with_row_number(df, ["key"], ["amount", "id"], "place"))
        < 0.4
    )


@pytest.mark.parametrize("limit", [1, 7, 1_200])
def test_top_n_matches_window(skewed, limit):
    expected = skewed.withColumn(
        "place", row_number().over(window_by_amount("key"))
    ).filter(col("place") <= limit)
    assert_same_rows(
        top_n_per_group(skewed, ["key"], [desc("amount"), "row_id"], limit), expected
    )
    assert_same_rows(
        top_n_by_value(skewed, ["key"], "amount", "row_id", limit), expected
    )


@pytest.mark.usefixtures("at_scale")
def test_row_number_lag_and_lead_match_window_on_skewed_keys(skewed):
    columns = {"n": row_number(), "before": lag("row_id"), "after": lead("amount")}
    expected = skewed.withColumns(
        {name: column.over(window_by_amount("key")) for name, column in columns.items()}
    )
    offsets = {"before": ("row_id", -1), "after": ("amount", 1)}
    assert_same_rows(
        with_row_number_and_offsets(
            skewed, ["key"], [desc("amount"), "row_id"], "n", offsets
        ),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("absent", 5)],
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        null_safe_join(skewed, lookup_df, ["key"], how),
    )


@pytest.mark.usefixtures("at_scale")
def test_many_to_many_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = frame(
        spark, "key string, label int", product(["hot", "7", "absent"], range(10))
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], many_to_many=True),
        null_safe_join(skewed, lookup_df, ["key"]),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(400_000).selectExpr("id", "if(id % 10 < 8, -1, id) as key")
    lookup_df = spark.range(-1, 400_000).toDF("key")
    with as_if_huge(spark, HOT_KEY_ROWS):
        assert (
            largest_partition_share(null_safe_join(skewed_df, lookup_df, ["key"])) > 0.8
        )
        assert largest_partition_share(salted_join(skewed_df, lookup_df, ["key"])) < 0.5


def test_fits_broadcast_uses_measured_bytes_not_row_count(spark):
    assert fits_broadcast(
        checkpoint_with_stats(spark.range(1_000).selectExpr("repeat('x', 100) as text"))
    )
    assert not fits_broadcast(
        checkpoint_with_stats(
            spark.range(1_000).selectExpr("repeat('x', 20000) as text")
        )
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [3.33],
        "constant": [0.1] * 9,
        "one band": [rng.randrange(100_000, 100_100) / 100 for _ in range(500)],
        "extreme": [-9e12, -0.01, 0, 0.01, 1, 9e12],
        "tied": [
            rng.choice([0, rng.randrange(-999, 10**7) / 100]) for _ in range(1_001)
        ],
    }
    amounts_df = frame(
        spark,
        "key string, value decimal(18,2)",
        [(key, x) for key in groups for x in groups[key]],
    )
    quantiles = {"q0": 0, "q37": 0.37, "q50": 0.5, "q999": 0.999, "q1": 1}
    expected = [
        {"key": key, "stddev": float(np.std(values))}
        | {name: float(np.quantile(values, q)) for name, q in quantiles.items()}
        for key, values in groups.items()
    ]
    result_df = exact_quantiles(amounts_df, ["key"], quantiles)
    assert_same_rows(
        result_df.selectExpr(
            "key", "stddev", *(f"double({name}) as {name}" for name in quantiles)
        ),
        expected,
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1_050, leaf) for leaf in range(1_000, 1_100)),
        (5_000, 5_000),
        (5_001, None),
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(150)
    ]
    adjacency = defaultdict(set)
    for a, b in edges:
        if b is not None:
            adjacency[a].add(b)
            adjacency[b].add(a)
    root_by_node = {node: min(bfs_distances(node, adjacency)) for node in adjacency}
    expected = [
        {"node": node, "component": root}
        for node, root in root_by_node.items()
        if node != root
    ]
    assert_same_rows(
        connected_components(frame(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize(
    "steps",
    [
        [*pairwise(range(100)), (30, 3), (5, 20), (7, 7), (60, 58)],
        [
            *pairwise(range(-4, 1)),
            *(edge for spoke in range(1, 150) for edge in ((0, spoke), (spoke, 0))),
        ],
    ],
    ids=["long chain with cycles", "hub on many cycles"],
)
def test_shortest_paths_match_breadth_first_search(spark, steps):
    adjacency = defaultdict(set)
    for source, target in steps:
        adjacency[source].add(target)
    expected = [
        {"source": source, "target": target, "length": length}
        for source in adjacency
        for target, length in bfs_distances(source, adjacency).items()
        if length
    ]
    assert_same_rows(shortest_paths(frame(spark, "a long, b long", steps)), expected)


@pytest.mark.parametrize("block_pairs", [similarity.MAX_BLOCK_PAIRS, 20])
def test_close_pairs_finds_all_pairs_regardless_of_block_size(
    spark, monkeypatch, block_pairs
):
    monkeypatch.setattr(similarity, "MAX_BLOCK_PAIRS", block_pairs)
    rng = random.Random(5)
    texts = sorted(
        {
            rng.choice(["", "anna "]) + "".join(rng.choices("ab𝒜", k=rng.randrange(8)))
            for _ in range(300)
        }
    )
    expected = [
        {"a": a, "b": b, "distance": distance}
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    pairs_df = similarity.close_pairs(frame(spark, "text string", zip(texts)), 2)
    assert_same_rows(
        pairs_df.selectExpr("first.text as a", "second.text as b", "distance"), expected
    )


def test_close_pairs_compares_full_strings_with_long_common_prefix(spark):
    prefix = "".join(random.Random(6).choices("abcdef", k=400))
    texts = [f"{prefix}{i:02}" for i in range(70)] + [f"{prefix}xyz"]
    assert (
        similarity.close_pairs(frame(spark, "text string", zip(texts)), 2).count()
        == 70 * 69 // 2
    )


def test_edit_distance_join_matches_brute_force(spark):
    texts = [
        "".join(letters) for size in range(5) for letters in product("abc", repeat=size)
    ]
    left_texts, right_texts = texts[::3], texts[::2]
    expected = [
        {"a": a, "b": b}
        for a in left_texts
        for b in right_texts
        if edit_distance(a, b) <= 1
    ]
    matches_df = similarity.edit_distance_join(
        *(frame(spark, "text string", zip(side)) for side in (left_texts, right_texts)),
        1,
    )
    assert_same_rows(
        matches_df.selectExpr("first.text as a", "second.text as b"), expected
    )
