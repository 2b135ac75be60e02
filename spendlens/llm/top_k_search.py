"""Exact top-k inner-product search using branch and bound over a vertical (dimension-major) layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", SIGMOD 2002. Candidates and queries
are packed into dimension-major blocks of bounded size, and the query blocks are cross joined with the candidate blocks.
For each block pair, scores are accumulated a few dimensions at a time. The remaining dimensions contribute at most the
product of the two vectors' residual norms, so a candidate that cannot reach a query's k-th best score is pruned.
A task searches one query block against a shard of candidate blocks, tightening the pruning threshold after each one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spendlens.distributed.ordering import top_n_per_group
from spendlens.llm.batches import (
    MAX_TASKS,
    parse_arrow_schema,
    to_list_array,
    list_offsets,
    offsets_to_group_ids,
    to_record_batch,
)

_DIMENSIONS_PER_STEP = 8
_QUERY_BATCH_SIZE = 32
# Switch to sparse index lists once at most this fraction of pairs remains; above it, dense scoring is faster.
_COMPACTION_THRESHOLD = 0.125
_BLOCKS_PER_LANE = 32
_BLOCK_SCHEMA = "block long, ids array<long>, columns binary, number_type string"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to a `vector` of floor(scale * x), clamped to the long range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid = "vec_id is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    quantized_sql = f"transform(embedding, x -> floor({scale} * double(x)))"
    return vectors.filter(is_valid).selectExpr("vec_id", f"{quantized_sql} as vector")


class _Vertical(NamedTuple):
    """A dimension-major block: `columns` has a row per dimension, `remaining` a row of residual norms per step."""

    columns: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, dtype: type) -> "_Vertical":
        squared_norms = np.cumsum(np.square(columns[::-1], dtype=np.float64), axis=0)[
            ::-1
        ]
        return cls(
            columns.astype(dtype), np.sqrt(squared_norms[::_DIMENSIONS_PER_STEP])
        )


def _prepare_blocks(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[_Vertical, _Vertical]:
    """Sort both blocks' dimensions by descending magnitude and cast to a dtype that represents every score exactly."""
    num_dims = min(len(queries), len(candidates))
    blocks = queries[:num_dims], candidates[:num_dims]
    squares = [np.square(block, dtype=np.float64) for block in blocks]
    order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1))
    fits_double = squares[0].sum(axis=0).max() * squares[1].sum(axis=0).max() < 2.0**104
    return tuple(
        _Vertical.of(block[order], np.float64 if fits_double else object)
        for block in blocks
    )


def _compute_score_lower_bounds(
    queries: _Vertical,
    candidates: _Vertical,
    partial_scores: np.ndarray,
    top_scores: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score.

    The bound comes from `top_scores` and the full scores of the candidates with the highest `partial_scores`.
    """
    k = top_scores.shape[1]
    shortlist_size = min(
        k if np.isfinite(top_scores).all() else 16 * k, partial_scores.shape[1]
    )
    shortlist = np.argpartition(partial_scores, -shortlist_size, axis=1)[
        :, -shortlist_size:
    ]
    scores = (
        (queries.columns[:, :, None] * candidates.columns[:, shortlist])
        .sum(axis=0)
        .astype(np.float64)
    )
    scores[np.take_along_axis(partial_scores, shortlist, axis=1) == -np.inf] = -np.inf
    lower_bounds = np.minimum(
        np.partition(np.hstack([scores, top_scores]), -k, axis=1)[:, -k],
        _INT64_INFO.max,
    )
    # The margin covers all rounding error in the bounds, so ties are never pruned.
    return np.where(
        lower_bounds > _INT64_INFO.min,
        lower_bounds - 1e-9 * queries.remaining[0] * candidates.remaining[0].max(),
        -np.inf,
    )


def _prune_and_score(
    queries: _Vertical,
    candidates: _Vertical,
    active: np.ndarray,
    top_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each `active` pair that may be in the top k."""
    starts = range(0, len(queries.columns), _DIMENSIONS_PER_STEP)
    steps = [slice(start, start + _DIMENSIONS_PER_STEP) for start in starts]
    # The bounds are too loose to be worth testing until the residual norm product has halved.
    mean_residuals = queries.remaining.mean(axis=1) * candidates.remaining.mean(axis=1)
    steps_done = max(1, np.count_nonzero(mean_residuals > mean_residuals[0] / 2))
    scores = (
        queries.columns[: steps[steps_done - 1].stop].T
        @ candidates.columns[: steps[steps_done - 1].stop]
    )
    lower_bounds = _compute_score_lower_bounds(
        queries,
        candidates,
        np.where(active, scores.astype(np.float64), -np.inf),
        top_scores,
    )
    while steps_done < len(steps):
        active &= (
            scores
            + np.outer(queries.remaining[steps_done], candidates.remaining[steps_done])
            >= lower_bounds[:, None]
        )
        if np.count_nonzero(active) <= _COMPACTION_THRESHOLD * active.size:
            break
        scores += (
            queries.columns[steps[steps_done]].T @ candidates.columns[steps[steps_done]]
        )
        steps_done += 1

    query_idx, candidate_idx = np.nonzero(
        active
        if steps_done < len(steps)
        else active & (scores >= lower_bounds[:, None])
    )
    scores = scores[query_idx, candidate_idx]
    for step in range(steps_done, len(steps)):
        scores += (
            queries.columns[steps[step], query_idx]
            * candidates.columns[steps[step], candidate_idx]
        ).sum(axis=0)
        residuals = (
            queries.remaining[step + 1 : step + 2, query_idx]
            * candidates.remaining[step + 1 : step + 2, candidate_idx]
        )
        keep = scores + residuals.sum(axis=0) >= lower_bounds[query_idx]
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        scores = scores[keep]
    return query_idx, candidate_idx, scores


def search_block(
    query_ids: np.ndarray,
    query_columns: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_columns: np.ndarray,
    top_scores: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query id, candidate id, score) for the candidates in one block that may be in the top k.

    `top_scores` holds each query's k best scores from earlier blocks, padded with -inf, and is updated in place.
    """
    k = top_scores.shape[1]
    queries, candidates = _prepare_blocks(query_columns, candidate_columns)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_queries = _Vertical(
            queries.columns[:, batch], queries.remaining[:, batch]
        )
        query_idx, candidate_idx, scores = _prune_and_score(
            batch_queries,
            candidates,
            query_ids[batch, None] != candidate_ids,
            top_scores[batch],
        )
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        order = np.lexsort([candidate_ids[candidate_idx], ~scores, query_idx])
        ranks = np.arange(len(order)) - query_idx.searchsorted(query_idx)
        top_idx = order[ranks < k]
        block_scores = np.full_like(top_scores[batch], -np.inf)
        block_scores[query_idx[top_idx], ranks[ranks < k]] = scores[top_idx]
        top_scores[batch] = np.sort(np.hstack([top_scores[batch], block_scores]))[:, k:]
        yield query_ids[batch][query_idx[top_idx]], candidate_ids[
            candidate_idx[top_idx]
        ], scores[top_idx]


def _pack_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Pack vectors into one row per `block` of about `block_rows`, and return the blocks and their count.

    A block's vectors are zero-padded to the same length and stored in the narrowest integer type that fits.
    """
    num_blocks = max(1, -(-vectors.count() // block_rows))
    schema = parse_arrow_schema(_BLOCK_SCHEMA)

    def pack_block(table: pa.Table) -> pa.Table:
        block, ids, vector_lists = (column.combine_chunks() for column in table.columns)
        offsets = list_offsets(vector_lists)
        vector_idx = offsets_to_group_ids(offsets)
        columns = np.zeros((max(1, np.diff(offsets).max()), len(ids)), np.int64)
        columns[np.arange(len(vector_idx)) - offsets[vector_idx], vector_idx] = (
            vector_lists.flatten().to_numpy()
        )
        downcast = columns.astype(
            np.min_scalar_type(min(columns.min(), ~columns.max()))
        )
        packed = [
            block[:1],
            to_list_array([0, len(ids)], ids),
            [downcast.tobytes()],
            [downcast.dtype.str],
        ]
        return pa.table(to_record_batch(packed, schema))

    bucketed = vectors.selectExpr(
        f"pmod(xxhash64(vec_id, vector), {num_blocks}) as block", "vec_id", "vector"
    )
    return bucketed.groupBy("block").applyInArrow(pack_block, _BLOCK_SCHEMA), num_blocks


def _cross_join_blocks(
    queries: DataFrame, candidates: DataFrame, query_block_rows: int, block_rows: int
) -> DataFrame:
    """Cross join query and candidate blocks, keeping the rows for each query block and candidate shard adjacent."""
    query_blocks, num_query_blocks = _pack_blocks(queries, query_block_rows)
    candidate_blocks, num_candidate_blocks = _pack_blocks(candidates, block_rows)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        num_candidate_blocks,
        max(
            -(-num_candidate_blocks // _BLOCKS_PER_LANE),
            -(-parallelism // num_query_blocks),
        ),
    )

    def replicate(blocks: DataFrame, alias: str, join_keys_sql: str) -> DataFrame:
        replicas = blocks.selectExpr(
            f"struct(*) as {alias}", f"explode({join_keys_sql}) as trip"
        )
        # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for compute cost.
        return replicas.repartition(
            min(4 * num_query_blocks * num_shards, MAX_TASKS), "trip"
        )

    query_replicas = replicate(
        query_blocks,
        "queries",
        f"sequence(block * {num_shards}, block * {num_shards} + {num_shards - 1})",
    )
    candidate_replicas = replicate(
        candidate_blocks,
        "candidates",
        f"sequence(block % {num_shards}, {num_query_blocks * num_shards - 1}L, {num_shards}L)",
    )
    return candidate_replicas.join(query_replicas.hint("merge"), "trip").drop("trip")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have the schema returned by `quantize`. Ties are broken by the smaller `vec_id`, and a query with
    fewer than `k` candidates returns all of them. Candidates with the query's own id are excluded. Duplicate candidates
    are kept, duplicate queries are removed, and different queries with the same id share one ranking. Shorter vectors
    are zero-padded, and scores are clamped to the long range. Nothing is broadcast; use smaller blocks for
    high-dimensional vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = parse_arrow_schema(_MATCH_SCHEMA)

    def unpack_block(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = block["ids"].values.to_numpy()
        return ids, np.frombuffer(
            block["columns"].as_buffer(), block["number_type"].as_py()
        ).reshape(-1, len(ids))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block_id = top_scores = None
        for batch in batches:
            for query_block, candidate_block in zip(
                batch["queries"], batch["candidates"]
            ):
                if query_block["block"].as_py() != current_block_id:
                    current_block_id = query_block["block"].as_py()
                    top_scores = np.full((len(query_block["ids"]), k), -np.inf)
                for matches in search_block(
                    *unpack_block(query_block),
                    *unpack_block(candidate_block),
                    top_scores,
                ):
                    yield to_record_batch(matches, schema)

    block_pairs = _cross_join_blocks(
        queries.select("vec_id", "vector").distinct(),
        candidates,
        query_block_rows,
        block_rows,
    )
    matches = block_pairs.mapInArrow(search_partition, _MATCH_SCHEMA)
    top_matches = top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.selectExpr("query_id", "int(rank) as rank", "vec_id", "score")
