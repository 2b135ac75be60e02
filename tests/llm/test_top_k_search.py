"""Tests that pruning does not change the results of exact top-k search."""

import numpy as np
import pytest

from spendlens.llm.top_k_search import quantize, search_block, top_k


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        other_candidates = (row for row in candidates if row[0] != query_id)
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def run_search_block(*args):
    return [row for batch in search_block(*args) for row in zip(*batch)]


@pytest.mark.parametrize(
    ("size", "dimensions", "spread", "decay"),
    [
        *(
            (900, 64, 30, 1),
            (900, 70, 900, 0.9),
            (400, 40, 1, 1),
            (400, 5, 2, 1),
            (4, 33, 9, 1),
        ),
        *((60, 40, 2**29, 1), (60, 40, 2**40, 1)),
    ],
)
def test_block_search_matches_brute_force(size, dimensions, spread, decay):
    rng = np.random.default_rng(size)
    uniform_vectors = rng.integers(-spread, spread + 1, (size, dimensions))
    vectors = (uniform_vectors * decay ** np.arange(dimensions)).astype(np.int64)
    vectors[::3] = vectors[0]
    ids = rng.permutation(size)
    results = run_search_block(
        ids[:40], vectors[:40].T, ids, vectors.T, np.full((min(size, 40), 5), -np.inf)
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert results == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:40], rows, 5)
    ]


@pytest.mark.parametrize("spread", [1, 30, 2**40])
def test_pruning_across_blocks_preserves_top_k(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (2_000, 24))
    ids = np.arange(2_000)[::-1]
    top_scores = np.full((20, 5), -np.inf)
    results = []
    for block in np.split(np.arange(2_000), [3, *range(100, 2_000, 100)]):
        results += run_search_block(
            ids[:20], vectors[:20].T, ids[block], vectors[block].T, top_scores
        )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 5)
    } <= set(results)
    if spread == 30:
        assert len(results) < 20 * 5 * 20 / 3


def test_multi_block_search_handles_every_integer_width(spark):
    boundary_values = [
        sign * 2**bits - offset
        for bits in (0, 7, 15, 31, 62)
        for sign in (1, -1)
        for offset in (0, 1)
    ]
    rows = [
        (vec_id, [boundary_values[vec_id % 20], vec_id % 3 - 1])
        for vec_id in range(100)
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    results_df = top_k(
        vectors_df.filter("vec_id < 20"),
        vectors_df,
        12,
        query_block_rows=2,
        block_rows=1,
    )
    assert sorted(map(tuple, results_df.collect())) == brute_force_top_k(
        rows[:20], rows, 12
    )


def test_merges_blocks_and_handles_edge_case_vectors(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (200, 20)).tolist())
    )
    valid_rows += [
        (200, []),
        (220, [5]),
        (240, [0] * 20),
        (260, [1] * 45),
        (260, [1] * 45),
    ]
    rows = [
        (vec_id, [(x + 0.5) / 64 for x in vector], "clash", "clash")
        for vec_id, vector in valid_rows
    ]
    invalid_rows = [
        (300, None),
        (320, [1.0, None]),
        (340, [float("nan")]),
        (360, [float("-inf")]),
        (None, [9.0]),
    ]
    rows += [(*row, None, None) for row in invalid_rows]
    vectors_df = quantize(
        spark.createDataFrame(
            rows, "vec_id long, embedding array<float>, vector string, block string"
        )
    )
    results_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        query_block_rows=5,
        block_rows=30,
    )
    queries = [row for row in valid_rows[:-1] if row[0] % 20 == 0]
    assert sorted(map(tuple, results_df.collect())) == brute_force_top_k(
        queries, valid_rows, 7
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert top_k(vectors_df, vectors_df, 3).collect() == []
