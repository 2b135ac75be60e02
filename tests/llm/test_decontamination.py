"""Tests for greedy string tiling against a brute-force reference. Benchmark items defined here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import decontamination, queries
from spendlens.llm.bloom import BloomFilter
from spendlens.llm.decontamination import greedy_string_tiling, with_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
PARAMETRIZE_BROADCAST = pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_greedy_tiling(item, document, min_match):
    item = [*item, "item ends"]
    document = [*document, "document ends"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while item[item_start + length] == document[doc_start + length]:
                    length += 1
                longest_match = (
                    (item_start, doc_start, length)
                    if length > longest_match[2]
                    else longest_match
                )
        item_start, doc_start, length = longest_match
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = ["item tile"] * length
        document[doc_start : doc_start + length] = ["document tile"] * length
        tiles.append(longest_match)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(item, document, min_match):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 3, np.uint64)
    assert greedy_string_tiling(
        hashes[item], hashes[document], min_match
    ) == reference_greedy_tiling(item, document, min_match)


@PARAMETRIZE_BROADCAST
def test_measures_coverage_of_reordered_and_partial_items(
    spark, at_scale, broadcast_bytes
):
    rng, items = random.Random(0), [
        (item_id, generate_text(item_id, 20 + 5 * item_id)) for item_id in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"“{items[0][1].upper().replace(' ', '’ — ')}”",
        items[1][1],
        items[1][1],
        "la " * 40,
    ]
    for seed in range(40):
        words = items[seed % 6][1].split()
        chunks = [
            words[start : start + 4 + seed % 4]
            for start in range(0, len(words), 4 + seed % 4)
        ]
        sampled_chunks = rng.sample(chunks, rng.randint(1, len(chunks)))
        texts.append(
            " filler. ".join(
                [generate_text(100 + seed, 10), *map(" ".join, sampled_chunks)]
            )
        )
    items += [(6, None), (7, ""), (8, "one"), (9, "la " * 12), (10, items[1][1])]

    docs_df = documents(spark, texts, leaks="clash", owner="kept", row="kept")
    rows = collect_by_id(
        with_leaks(
            docs_df,
            spark.createDataFrame(items + items[:2], ITEMS_SCHEMA),
            broadcast_bytes=broadcast_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        tilings = [
            (
                item_id,
                split_words(item),
                reference_greedy_tiling(split_words(item), split_words(text), 5),
            )
            for item_id, item in items
        ]
        overlaps = [
            (item_id, sum(tile[2] for tile in tiles) / len(item), tiles)
            for item_id, item, tiles in tilings
            if tiles
        ]
        assert rows[doc_id].leaks == [leak for leak in overlaps if leak[1] >= 0.5]
        assert (rows[doc_id].text, rows[doc_id].owner, rows[doc_id].row) == (
            text,
            "kept",
            "kept",
        )
    assert 15 < sum(bool(row.leaks) for row in rows.values()) < 35


def test_boilerplate_counts_toward_coverage_without_inflating_candidate_pairs(spark):
    boilerplate = generate_text(99, 14)
    items = [
        (item_id, f"{boilerplate} {generate_text(item_id, 26)}")
        for item_id in range(20)
    ] + [(20, f"{boilerplate} {generate_text(20, 14)}")]
    texts = [
        boilerplate,
        f"{generate_text(3, 6)} and {boilerplate}",
        f"{generate_text(3, 5)} and {boilerplate}",
        generate_text(3, 6),
        generate_text(4, 20),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    join_rows, broadcast_rows = (
        collect_by_id(with_leaks(docs_df, benchmark_df, broadcast_bytes=threshold))
        for threshold in (-1, 1 << 20)
    )
    assert join_rows == broadcast_rows
    assert [
        [leak.item_id for leak in join_rows[doc_id].leaks] for doc_id in range(5)
    ] == [[20], [3, 20], [20], [], [4]]

    keyed_dfs = (
        df.toDF("id", "text").selectExpr("binary(string(id)) as owner", "text")
        for df in (docs_df, benchmark_df)
    )
    pairs = sorted(
        tuple(map(int, pair))
        for pair in decontamination._find_candidate_pairs(*keyed_dfs, 5, 0.5).collect()
    )
    assert pairs == [(0, 20), (1, 3), (1, 20), (2, 20), (3, 3), (4, 4)]


@pytest.mark.parametrize(("sized_for", "strangers"), [(5_000, 0.005), (0, 1)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, sized_for, strangers
):
    keys, absent_keys = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 5_000), np.uint64
    )
    bloom_filter = BloomFilter.of(
        spark.createDataFrame(pa.table({"seed": keys.view(np.int64)})),
        "seed",
        sized_for,
    )
    assert (
        bloom_filter.may_hold(keys).all()
        and bloom_filter.may_hold(absent_keys).mean() <= strangers
    )


def test_finds_item_at_end_of_long_document(spark):
    item = generate_text(1, 30)
    docs_df = documents(spark, [f"{generate_text(0, 300_000)} {item}"])
    (leak,) = (
        with_leaks(docs_df, spark.createDataFrame([(None, item)], ITEMS_SCHEMA))
        .first()
        .leaks
    )
    assert leak == (None, 1.0, [(0, 300_000, 30)])


@PARAMETRIZE_BROADCAST
def test_handles_empty_input(spark, broadcast_bytes):
    items_df = spark.createDataFrame([(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert (
        with_leaks(
            documents(spark, []), items_df, broadcast_bytes=broadcast_bytes
        ).collect()
        == []
    )
    docs_df = documents(spark, [generate_text(1, 30)])
    assert (
        with_leaks(docs_df, items_df.limit(0), broadcast_bytes=broadcast_bytes)
        .first()
        .leaks
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    rows = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    items = {
        item["item_id"]: " ".join(split_words(item["text"]))
        for item in read_sample_rows(sample_dir, "benchmark")
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        text = " ".join(split_words(doc["text"]))
        assert rows[doc["doc_id"]].item_ids == [
            item_id for item_id, item in items.items() if item in text
        ]
    assert any(row.contaminated for row in rows.values())
