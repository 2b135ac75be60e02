"""Near-duplicate document clustering using SimHash fingerprints and a Gray-order index.

Only distinct fingerprints are searched, so exact duplicates add no cost beyond fingerprinting. If the bits are split
into `max_distance + 1` blocks, two fingerprints within that Hamming distance match on at least one block. Each
fingerprint is therefore assigned to one cell per block, and oversized cells are split recursively on their remaining
bits. Each task indexes its cells and emits a spanning forest of its matches rather than every matching pair.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from spendlens.distributed.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_stats,
)
from spendlens.distributed.graphs import connected_components
from spendlens.distributed.joins import broadcast_if_small, lookup_join
from spendlens.llm.batches import (
    MAX_TASKS,
    lengths_to_offsets,
    compute_partition_count,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.gray_index import GrayIndex
from spendlens.llm.words import split_words

_HASH_SEED = 42
_FINGERPRINTS_PER_INDEX = 250_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    remaining, text_indices = words.remaining(), words.owners()
    starts = np.flatnonzero(
        remaining >= np.minimum(words.counts(), shingle_words)[text_indices]
    )
    text_indices, ends = text_indices[starts], starts + np.minimum(
        remaining[starts], shingle_words
    )

    joined_words = words.phrases(np.array([0]), np.array([len(words.codes)]))[0].as_py()
    byte_offsets = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes] + 1
    )
    shingles = map(
        joined_words.__getitem__,
        map(slice, byte_offsets[starts].data, (byte_offsets[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` of the full `text`: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count once per occurrence, a text shorter
    than `shingle_words` forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        [sanitize_text()],
        lambda texts: [_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def _explode_to_cells(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one cell per mask. A cell is keyed by its bit `mask` and the masked `pattern`."""
    exploded = members.select("fingerprint", explode(masks).alias("mask"))
    return exploded.selectExpr("*", "fingerprint & mask as pattern")


def _refine_masks(num_blocks: int) -> Column:
    """Split the unset bits of `mask` round-robin into `num_blocks` blocks, and return `mask` ORed with each block."""
    free_bits_sql = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> bit & mask = 0)"
    block_bits_sql = (
        f"filter({free_bits_sql}, (bit, place) -> place % {num_blocks} = block)"
    )
    return expr(
        f"transform(sequence(0, {num_blocks - 1}), block -> reduce({block_bits_sql}, mask, (bits, bit) -> bits | bit))"
    )


def _partition_into_cells(
    distinct: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Partition distinct fingerprints into cells of at most `cell_size`, so pairs within `max_distance` share a cell."""
    num_blocks = max_distance + 1
    cell_key = ["mask", "pattern"]
    bits = 1 << np.arange(64)
    members = _explode_to_cells(
        distinct,
        lit([int(bits[block::num_blocks].sum()) for block in range(num_blocks)]),
    )
    finalized = []
    while True:
        # A cell with fewer free bits than blocks cannot be split, but it cannot hold many distinct fingerprints either.
        sizes = members.groupBy(*cell_key).count()
        oversized = checkpoint_with_stats(
            sizes.filter(f"count > {cell_size} and bit_count(~mask) >= {num_blocks}")
        )
        if not oversized.row_count:
            return reduce(DataFrame.union, finalized, members)
        refined_masks = oversized.frame.select(
            *cell_key, _refine_masks(num_blocks).alias("finer")
        )
        members = lookup_join(members, refined_masks, cell_key, "left")
        finalized.append(members.filter("finer is null").drop("finer"))
        members = checkpoint(_explode_to_cells(members, col("finer")).distinct())


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each edge in place. Paths are fully compressed to the component's minimum node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_edges(distinct: Measured, max_distance: int, cell_size: int) -> DataFrame:
    """Return enough edges to connect all fingerprints that are transitively within `max_distance` of each other."""

    def build_spanning_forest(members: pa.Table) -> pa.Table:
        fingerprints = members["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        index = GrayIndex(fingerprints.view(np.uint64), members["cell"].to_numpy())
        for left, right in index.close_pairs(max_distance):
            _union_components(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})

    num_indexes = compute_partition_count(
        distinct.frame, distinct.row_count * (max_distance + 1), _FINGERPRINTS_PER_INDEX
    )
    cells = _partition_into_cells(distinct.frame, max_distance, cell_size)
    members = cells.selectExpr("fingerprint", "xxhash64(mask, pattern) as cell")
    members = members.selectExpr("*", f"int(pmod(cell, {num_indexes})) as index")
    partitioned = members.repartitionById(min(num_indexes, MAX_TASKS), "index")
    return partitioned.groupBy("index").applyInArrow(
        build_spanning_forest, "node long, root long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 50_000
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each row's connected component.

    Two rows are connected if their `fingerprint` values differ by at most `max_distance` bits. Null ids are ignored
    in the minimum, and `least_fingerprint` distinguishes components whose minimum ids are null or equal. `cell_size`
    limits the work per task and does not affect the result. `fingerprints` is scanned more than once.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    distinct = checkpoint_with_stats(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count")
        )
    )
    components = connected_components(
        _build_edges(distinct, max_distance, cell_size)
    ).toDF("fingerprint", "least_fingerprint")
    clustered = distinct.frame.join(
        broadcast_if_small(checkpoint_with_stats(components)), "fingerprint", "left"
    )
    clustered = clustered.withColumn(
        "least_fingerprint", coalesce("least_fingerprint", "fingerprint")
    )

    min_ids = clustered.groupBy("least_fingerprint").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("size")
    )
    labeled = lookup_join(
        clustered,
        min_ids.filter("size > 1").drop("size"),
        ["least_fingerprint"],
        "left",
    )
    groups = labeled.selectExpr(
        "fingerprint", "coalesce(least_id, doc_id) as component_id", "least_fingerprint"
    )
    fingerprint_counts = distinct.frame.select("fingerprint", "count")
    return lookup_join(
        fingerprints.drop("component_id", "least_fingerprint"),
        groups,
        ["fingerprint"],
        key_counts=fingerprint_counts,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) for each row of `docs`.

    Null and blank texts have fingerprint 0 and are clustered like any other text. The `text` column is never shuffled.
    """
    fingerprints = checkpoint(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance).drop("least_fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum `doc_id`, per group from `find_near_duplicate_groups`."""
    # A non-null join key lets the join and the deduplication window share one shuffle of the texts.
    join_key = {
        "id": coalesce("doc_id", lit(0)),
        "text_hash": xxhash64("doc_id", "text"),
    }
    keyed = docs.select("doc_id", "text", struct("*").alias("row")).withColumns(
        join_key
    )
    fingerprints = checkpoint(
        with_fingerprints(keyed, shingle_words).drop("text", "row")
    )
    min_id_rows = cluster_fingerprints(fingerprints, max_distance).filter(
        "doc_id <=> component_id"
    )
    representatives = min_id_rows.groupBy("least_fingerprint", "id").agg(
        F.min("text_hash").alias("text_hash")
    )
    matched = keyed.select(*join_key, "row").join(
        broadcast_if_small(checkpoint_with_stats(representatives.select(*join_key))),
        list(join_key),
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_key).orderBy(to_json(col("row").dropFields("text")))
    )
    return matched.withColumn("copy", row_number).filter("copy = 1").select("row.*")
