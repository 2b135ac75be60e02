"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from spendlens.llm import queries
from spendlens.llm.gray_index import GrayIndex, gray_rank
from spendlens.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_adjacency_matrix(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_component_ids(fingerprints, max_distance=3):
    adjacency = build_adjacency_matrix(fingerprints, max_distance)
    component_ids = np.arange(len(fingerprints))
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, len(fingerprints)).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = propagated_ids
    return component_ids.tolist()


def generate_clustered_fingerprints(size, free_bits=64):
    """Generate chains and clusters of fingerprints that differ only in their lowest `free_bits` bits."""
    rng = random.Random(size)
    fingerprints = [0xF000_0000_0000_0000]
    while len(fingerprints) < size:
        flipped_bits = rng.sample(
            range(free_bits), rng.choice([0, 1, 2, 3, 3, 4, 4, 9])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 1 << 64, 100, np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_500])
def test_index_finds_each_close_pair_within_a_cell_once(size, monkeypatch):
    monkeypatch.setattr("spendlens.llm.gray_index._VISITS_PER_STEP", 500)
    fingerprints = np.array(generate_clustered_fingerprints(size), np.uint64)
    cells = np.arange(size) % 3 // 2
    pairs = [
        tuple(sorted(pair))
        for batch in GrayIndex(fingerprints, cells).close_pairs(3)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(
            *np.nonzero(
                np.triu(
                    build_adjacency_matrix(fingerprints) & (cells[:, None] == cells), 1
                )
            )
        )
    )


@pytest.mark.parametrize(
    ("distance", "cell_size", "free_bits"), [(3, 50_000, 64), (3, 25, 20), (0, 5, 64)]
)
def test_groups_are_independent_of_cell_partitioning(
    spark, at_scale, distance, cell_size, free_bits
):
    fingerprints = generate_clustered_fingerprints(600, free_bits)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    )
    rows = collect_by_id(cluster_fingerprints(fingerprints_df, distance, cell_size))
    assert [
        rows[doc_id].component_id for doc_id in range(600)
    ] == reference_component_ids(fingerprints, distance)


def test_sample_documents_match_reference(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    group_ids = [
        docs[min_index]["doc_id"] for min_index in reference_component_ids(fingerprints)
    ]
    expected = [
        (doc["doc_id"], f"{value:016x}", group_id)
        for doc, value, group_id in zip(docs, fingerprints, group_ids)
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        generate_text(0, 150_000),
        generate_text(0, 150_000) + " more",
    ]
    rows = collect_by_id(
        find_near_duplicate_groups(
            documents(spark, texts, fingerprint="clash", component_id="clash")
        )
    )
    fingerprints = [fingerprint(text) for text in texts]
    assert [
        rows[doc_id].fingerprint % (1 << 64) for doc_id in range(len(texts))
    ] == fingerprints
    assert [
        rows[doc_id].component_id for doc_id in range(len(texts))
    ] == reference_component_ids(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (None, "a b c"),
        (2, "other"),
        (None, "no id"),
        (None, "no id"),
    ]
    rows += [(9, None), (8, "")]
    docs_df = documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        row="r",
        copy="c",
    )
    expected = [(2, "A b  c"), (2, "other"), (None, "no id"), (8, "")]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        (*row, "r", "c") for row in expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
