"""Detect benchmark contamination in training documents using greedy string tiling.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993. A tile is a word
sequence shared by a benchmark item and a document. Tiles are matched longest first, cannot overlap and may appear in
any order, so an item is detected even if its sentences are reordered or separated. Tiling runs only on candidate pairs
that share enough seeds (n-grams of the minimum tile length) to reach the threshold; this causes no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import fits_broadcast, lookup_join, salted_join
from spendlens.functions.evaluation import let
from spendlens.llm.batches import (
    Columns,
    parse_arrow_schema,
    concat_ranges,
    to_record_batch,
    iter_slices,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.bloom import BloomFilter
from spendlens.llm.words import split_normalized_words, rolling_hashes

# Seeds that occur more often than this in the benchmark are boilerplate, such as the instruction before each question.
_COMMON_SEED_THRESHOLD = 16
_SEED_SCHEMA = "owner binary, seed long, place long, n_words long"
_OVERLAP_SCHEMA = "coverage double, tiles array<struct<item_word: long, document_word: long, n_words: long>>"
_LEAK_FIELDS = "item_id: long, coverage: double, tiles: array<struct<item_word: long, document_word: long, n_words: long>>"

Tile = tuple[int, int, int]


def _hash_unmarked_ngrams(
    words: np.ndarray, marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and Karp-Rabin hash of each n-gram of `length` unmarked words."""
    marked_prefix_sums = np.append(0, np.cumsum(marked))
    starts = np.flatnonzero(marked_prefix_sums[length:] == marked_prefix_sums[:-length])
    return starts, rolling_hashes(words, length)[starts]


class _TilingState:
    """The word sequences of an item and a document, with masks marking the words already covered by tiles."""

    def __init__(self, item: np.ndarray, document: np.ndarray):
        self.item, self.document = item, document
        self.item_marked = np.zeros(len(item), bool)
        self.document_marked = np.zeros(len(document), bool)

    def matches(self, length: int) -> list[tuple[int, list[int]]]:
        """Pair the start of each unmarked item n-gram with the document starts of equal hash, in descending order."""
        item_starts, item_hashes = _hash_unmarked_ngrams(
            self.item, self.item_marked, length
        )
        doc_starts, doc_hashes = _hash_unmarked_ngrams(
            self.document, self.document_marked, length
        )
        shared_indices = np.flatnonzero(np.isin(doc_hashes, item_hashes))[::-1]
        starts_by_hash = defaultdict(list)
        for start, ngram_hash in zip(
            doc_starts[shared_indices].tolist(), doc_hashes[shared_indices].tolist()
        ):
            starts_by_hash[ngram_hash].append(start)
        item_ngrams = zip(item_starts.tolist(), item_hashes.tolist())
        return [
            (start, starts_by_hash[ngram_hash])
            for start, ngram_hash in item_ngrams
            if ngram_hash in starts_by_hash
        ]

    def longest_match(self, min_length: int, max_length: int) -> int:
        """Binary search for the longest match length, or 0. Checks the bounds first: usually `max_length` or none match."""
        if max_length < min_length or not self.matches(min_length):
            return 0
        length = max_length
        while min_length < max_length:
            min_length, max_length = (
                (length, max_length)
                if self.matches(length)
                else (min_length, length - 1)
            )
            length = (min_length + max_length + 1) // 2
        return min_length

    def lay(self, length: int) -> Iterator[Tile]:
        """Mark and yield matches of `length` words that overlap no existing tile, in item then document order."""
        for item_start, doc_starts in self.matches(length):
            item_span = slice(item_start, item_start + length)
            while doc_starts and not self.item_marked[item_span].any():
                doc_span = slice(doc_start := doc_starts.pop(), doc_start + length)
                if not self.document_marked[doc_span].any() and np.array_equal(
                    self.item[item_span], self.document[doc_span]
                ):
                    self.item_marked[item_span] = self.document_marked[doc_span] = True
                    yield item_start, doc_start, length


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two arrays of word hashes and return (item start, document start, length) tuples, longest first."""
    state = _TilingState(item, document)
    tiles = []
    length = min(len(item), len(document)) + 1
    while length := state.longest_match(
        min_match, min(length - 1, np.count_nonzero(~state.item_marked))
    ):
        tiles += state.lay(length)
    return tiles


@dataclass(frozen=True)
class _Texts:
    """Word hashes and seeds for a batch of texts. `seeds[i]` starts at word `places[i]` of text `owners[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_match: int) -> "_Texts":
        words = split_normalized_words(texts)
        hashes = words.hashes()
        starts = np.flatnonzero(words.remaining() >= min_match)
        text_indices = words.owners()[starts]
        seeds = rolling_hashes(hashes, min_match)[starts]
        return cls(
            hashes,
            words.bounds,
            seeds,
            text_indices,
            starts - words.bounds[text_indices],
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]


def _compute_overlap(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> tuple[float, list[Tile]]:
    tiles = greedy_string_tiling(item, document, min_match)
    return sum(length for _, _, length in tiles) / len(item), tiles


class _SeedIndex:
    """A sorted in-memory seed index for a benchmark small enough to broadcast."""

    def __init__(self, items: pa.Table, min_match: int):
        self.ids = items["item_id"].to_pylist()
        self._min_match = min_match
        self.items = _Texts.of(items["text"].combine_chunks(), min_match)
        self._order = self.items.seeds.argsort()
        sorted_seeds = self.items.seeds[self._order]
        unique_seeds, self._firsts, self._counts = np.unique(
            sorted_seeds, return_index=True, return_counts=True
        )
        self._seeds = pa.array(unique_seeds)

    def candidates(
        self, docs: _Texts, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (document, item) indices whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        seed_indices = pc.index_in(docs.seeds, self._seeds).fill_null(-1).to_numpy()
        hits = np.unique(
            docs.owners[seed_indices >= 0] << 32 | seed_indices[seed_indices >= 0]
        )
        doc_indices, doc_starts = np.unique(hits >> 32, return_index=True)
        for doc_index, doc_seeds in zip(
            doc_indices.tolist(), np.split(hits & 0xFFFFFFFF, doc_starts[1:])
        ):
            shared_indices = np.sort(
                self._order[
                    concat_ranges(self._firsts[doc_seeds], self._counts[doc_seeds])
                ]
            )
            item_indices, item_starts = np.unique(
                self.items.owners[shared_indices], return_index=True
            )
            new_word_counts = np.minimum(
                np.diff(self.items.places[shared_indices], prepend=0), self._min_match
            )
            new_word_counts[item_starts] = self._min_match
            max_coverage = np.add.reduceat(new_word_counts, item_starts) / (
                self.items.bounds[item_indices + 1] - self.items.bounds[item_indices]
            )
            yield from (
                (doc_index, item_index)
                for item_index in item_indices[max_coverage >= min_coverage].tolist()
            )


def _find_leaks_by_broadcast(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    index = _SeedIndex(items.toArrow(), min_match)

    def find_leaks(texts: pa.Array) -> Columns:
        hashed_docs = _Texts.of(texts, min_match)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc_index, item_index in index.candidates(hashed_docs, min_coverage):
            coverage, tiles = _compute_overlap(
                index.items[item_index], hashed_docs[doc_index], min_match
            )
            if coverage >= min_coverage:
                leaks_by_doc[doc_index].append((index.ids[item_index], coverage, tiles))
        return [leaks_by_doc]

    return with_arrow_columns(
        docs, [sanitize_text()], find_leaks, f"leaks array<struct<{_LEAK_FIELDS}>>"
    )


def _extract_seeds(
    texts: DataFrame, min_match: int, seed_filter: BloomFilter | None = None
) -> DataFrame:
    """Return each `seed` passing the optional filter, with its position (`place`) and its text's `owner` and `n_words`."""
    schema = parse_arrow_schema(_SEED_SCHEMA)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            hashed_texts = _Texts.of(chunk["text"], min_match)
            selection = (
                seed_filter.may_hold(hashed_texts.seeds) if seed_filter else slice(None)
            )
            row_indices = hashed_texts.owners[selection]
            seeds = hashed_texts.seeds[selection].view(np.int64)
            word_counts = np.diff(hashed_texts.bounds)[row_indices]
            yield to_record_batch(
                [
                    chunk["owner"].take(row_indices),
                    seeds,
                    hashed_texts.places[selection],
                    word_counts,
                ],
                schema,
            )

    return texts.select("owner", "text").mapInArrow(generate_seeds, _SEED_SCHEMA)


def _count_covered_words(position_sql: str, min_match: int) -> Column:
    """Aggregate an item's seeds into the number of words they cover, ignoring seeds where `position_sql` is null."""
    increments_sql = f"transform(places, (at, number) -> least(get(places, number + 1) - at, {min_match}))"
    sum_sql = f"aggregate({increments_sql}, 0L, (words, step) -> words + step)"
    return expr(let("places", f"sort_array(collect_list({position_sql}))", sum_sql))


def _select_discriminative_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the seeds to join on for each `item`, with the number of words they must cover in a leak (`needed`).

    Joining on boilerplate seeds would pair every document that contains them with every item that does. So unless they
    can reach an item's threshold on their own, they are assumed to match and excluded from the join.
    """
    seeds = checkpoint(
        _extract_seeds(items, min_match).withColumnRenamed("owner", "item")
    )
    common_seeds = (
        seeds.groupBy("seed").count().filter(col("count") > _COMMON_SEED_THRESHOLD)
    )
    flagged_seeds = lookup_join(seeds, common_seeds, ["seed"], "left").selectExpr(
        "* except (count)", "count is not null as stock"
    )
    thresholds = flagged_seeds.groupBy("item").agg(
        (F.max("n_words") * (min_coverage - 1e-9)).alias("threshold"),
        _count_covered_words("if(stock, place, null)", min_match).alias("stock_words"),
    )
    thresholds = thresholds.selectExpr(
        "item", "threshold", "if(stock_words < threshold, stock_words, 0) as granted"
    )
    discriminative_seeds = flagged_seeds.join(thresholds.hint("merge"), "item").filter(
        "granted = 0 or not stock"
    )
    return discriminative_seeds.selectExpr(
        "item", "seed", "place", "threshold - granted as needed"
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return candidate (`owner`, `item`) pairs. Only document seeds that pass a Bloom filter are shuffled."""
    item_seeds = checkpoint_with_stats(
        _select_discriminative_seeds(items, min_match, min_coverage)
    )
    seed_filter = BloomFilter.of(item_seeds.frame, "seed", item_seeds.row_count)
    doc_seeds = checkpoint(
        _extract_seeds(texts, min_match, seed_filter).select("owner", "seed").distinct()
    )
    seeds_by_pair = salted_join(
        doc_seeds, item_seeds.frame, ["seed"], many_to_many=True
    ).groupBy("owner", "item")
    return (
        seeds_by_pair.agg(
            (_count_covered_words("place", min_match) >= F.max("needed")).alias("near")
        )
        .filter("near")
        .drop("near")
    )


def _find_leaks_by_shuffle(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Find leaks by joining on seeds. Texts are keyed by digest, so duplicates are tiled once and ids need not be unique."""

    def compute_overlaps(item_texts: pa.Array, doc_texts: pa.Array) -> Columns:
        hashed_items = _Texts.of(item_texts, min_match)
        hashed_docs = _Texts.of(doc_texts, min_match)
        return list(
            zip(
                *(
                    _compute_overlap(hashed_items[row], hashed_docs[row], min_match)
                    for row in range(len(doc_texts))
                )
            )
        )

    digest = unhex(sha2(sanitize_text(), 224))
    texts = docs.select(digest.alias("owner"), sanitize_text().alias("text"))
    items = items.select(
        "item_id",
        "text",
        unhex(sha2(to_json(struct("item_id", "text")), 224)).alias("owner"),
    )
    pairs = checkpoint(_find_candidate_pairs(texts, items, min_match, min_coverage))
    if fits_broadcast(
        candidate_digests := checkpoint_with_stats(pairs.select("owner").distinct())
    ):
        texts = texts.join(broadcast(candidate_digests.frame), "owner", "left_semi")

    pairs = lookup_join(
        pairs,
        items.selectExpr("owner as item", "item_id", "text as item_text"),
        ["item"],
    )
    overlaps = with_arrow_columns(
        salted_join(pairs, texts.distinct(), ["owner"]),
        ["item_text", "text"],
        compute_overlaps,
        _OVERLAP_SCHEMA,
    )
    leak = when(col("coverage") >= min_coverage, struct("item_id", "coverage", "tiles"))
    leaks = overlaps.groupBy("owner").agg(collect_list(leak).alias("leaks"))
    keyed_docs = docs.drop("leaks").select(
        struct("*").alias("row"), digest.alias("owner")
    )
    keyed_docs = lookup_join(keyed_docs, leaks, ["owner"], "left")
    return keyed_docs.select("row.*", coalesce("leaks", array()).alias("leaks"))


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `leaks` column listing benchmark items with at least `min_coverage` of their words matched in `text`.

    Each entry has `item_id`, `coverage` and `tiles`, and entries are sorted by `item_id`. Words are lowercased runs of
    letters and digits, indexed from 0. A tile spans at least `min_match` words, so null, empty and shorter texts or
    items never match. Benchmark items are deduplicated, and all document rows are preserved.

    A benchmark of at most `broadcast_bytes` is sent to every task, which avoids shuffling documents. A larger one is
    joined on seeds with the same result, after a Bloom filter drops nearly all document seeds not in the benchmark.
    """
    if min_match < 1 or min_coverage <= 0:
        raise ValueError("The shortest tile and the least coverage must be positive")
    items = checkpoint_with_stats(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
    )
    find_leaks = (
        _find_leaks_by_broadcast
        if items.byte_count <= broadcast_bytes
        else _find_leaks_by_shuffle
    )
    return find_leaks(docs, items.frame, min_match, min_coverage).withColumn(
        "leaks", sort_array("leaks")
    )
