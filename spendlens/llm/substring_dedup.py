"""Corpus-wide substring deduplication using sharded Aho-Corasick automata.

Documents are hash-partitioned into shards of a few megabytes, and every step reuses that single shuffle of the texts.

1. Find candidates. A window's anchor (minimizer) is the minimum hash of its half-length n-grams, so equal windows have
   equal anchors and adjacent windows usually share one. Spans of text with duplicate anchors are candidates.
2. Verify. Candidates are deduplicated, and their windows are compared by 128-bit fingerprints. The result is the
   repeated passages: texts without positions, in which every window occurs at least twice in the corpus.
3. Locate. Each shard builds a word-level automaton from the passages it may contain and scans all its documents with
   it. Automaton size therefore does not grow with the corpus, and each document is scanned by only one automaton.
"""

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spendlens.functions.text import identifier
from spendlens.llm.batches import (
    MAX_TASKS,
    parse_arrow_schema,
    to_list_array,
    lengths_to_offsets,
    compute_partition_count,
    to_record_batch,
    total_text_bytes,
)
from spendlens.llm.recurrence import find_duplicate_keys, duplicate_key_mask
from spendlens.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    buffer_to_binary_array,
    find_marked_runs,
    rolling_hashes,
    split_words,
    texts_to_buffer,
)

# Typical number of shards processed by one task.
_SHARDS_PER_PARTITION = 4
# Candidates are salted so that a hot passage is verified once per this many shards, which bounds its shard list.
_SHARDS_PER_CANDIDATE = 1024
# Long passages are added to the automaton in overlapping chunks to avoid quadratic time on periodic text.
_WINDOWS_PER_PATTERN = 128
_CANDIDATE_SCHEMA = "holder long, text string, copies long"
_PASSAGE_SCHEMA = "holders array<long>, text string"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def _get_text_array(rows: pa.Table) -> pa.Array:
    return rows["text"].combine_chunks().fill_null("").cast(pa.large_string())


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of the `length` values starting at each position."""
    minima, width = values.copy(), 1
    while width < length:
        step = min(width, length - width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of `length` words over a batch of texts. `firsts` holds the index of each window's first word."""

    words: TokenizedTexts
    firsts: np.ndarray
    length: int

    @classmethod
    def of(cls, rows: pa.Table, length: int) -> "_Windows":
        words = split_words(_get_text_array(rows))
        return cls(words, np.flatnonzero(words.remaining() >= length), length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive windows that share an anchor into runs.

        Returns one key per run, each window's run index, and a mask of windows that may be duplicated in this batch.
        """
        hashes = self.words.hashes()
        ngram_size = (self.length + 1) // 2
        anchors = _sliding_minimum(
            rolling_hashes(hashes, ngram_size), self.length - ngram_size + 1
        )[self.firsts]
        is_run_start = np.ones(len(anchors), bool)
        is_run_start[1:] = (np.diff(anchors) != 0) | (
            np.diff(self.words.owners()[self.firsts]) != 0
        )
        # Counting runs misses duplicate windows within a single run, as in periodic text, so count window hashes too.
        codes = (
            pa.array(rolling_hashes(hashes, self.length)[self.firsts])
            .dictionary_encode()
            .indices.to_numpy()
        )
        return (
            (anchors[is_run_start] * HASH_MULTIPLIER)[:, None],
            np.cumsum(is_run_start) - 1,
            np.bincount(codes)[codes] > 1,
        )

    def fingerprints(self) -> np.ndarray:
        return np.stack(
            [
                rolling_hashes(self.words.hashes(seed), self.length)[self.firsts]
                for seed in (1, 2)
            ],
            axis=1,
        )

    def passages(self, selected: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of each run of consecutive selected windows."""
        start_mask = np.zeros(len(self.words.codes), bool)
        start_mask[self.firsts[selected]] = True
        starts, counts = find_marked_runs(start_mask, self.words.bounds)
        row_indices = self.words.bounds.searchsorted(starts, "right") - 1
        return row_indices, self.words.phrases(starts, counts + self.length - 1)


def _repartition_by_shard(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.repartition(min(num_partitions, MAX_TASKS), "shard")


def _cogroup_by_shard(
    sharded: DataFrame, other: DataFrame, num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup `sharded` with `other` by shard. Only `other` is shuffled."""
    return sharded.groupBy("shard").cogroup(
        _repartition_by_shard(other, num_partitions).groupBy("shard")
    )


def _find_candidate_passages(
    sharded: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    """Return each shard's distinct spans of possibly duplicated windows. No duplicate window is missed."""
    schema = parse_arrow_schema(_CANDIDATE_SCHEMA)

    def extract_candidates(rows: pa.Table, flags: pa.Table) -> pa.Table:
        windows = _Windows.of(rows, window)
        keys, run_ids, is_local_duplicate = windows.anchors()
        _, candidates = windows.passages(
            duplicate_key_mask(keys, flags)[run_ids] | is_local_duplicate
        )
        texts, counts = candidates.value_counts().flatten()
        return pa.table(
            to_record_batch(
                [np.full(len(texts), rows["shard"][0].as_py()), texts, counts], schema
            )
        )

    flags = find_duplicate_keys(
        sharded, lambda rows: _Windows.of(rows, window).anchors()[0], 1, num_partitions
    )
    return _cogroup_by_shard(sharded, flags, num_partitions).applyInArrow(
        extract_candidates, _CANDIDATE_SCHEMA
    )


def _verify_candidate_passages(
    candidates: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    """Return the repeated passages within the candidates, once per document `shard` that contained the candidate."""
    schema = parse_arrow_schema(_PASSAGE_SCHEMA)

    def verify_candidates(rows: pa.Table, flags: pa.Table) -> pa.Table:
        windows = _Windows.of(rows, window)
        in_duplicate_candidate = (rows["copies"].to_numpy() > 1)[
            windows.words.owners()[windows.firsts]
        ]
        row_indices, passages = windows.passages(
            in_duplicate_candidate | duplicate_key_mask(windows.fingerprints(), flags)
        )
        return pa.table(
            to_record_batch(
                [rows["holders"].combine_chunks().take(row_indices), passages], schema
            )
        )

    distinct = (
        candidates.groupBy("text", expr(f"holder div {_SHARDS_PER_CANDIDATE} as salt"))
        .agg(collect_list("holder").alias("holders"), F.sum("copies").alias("copies"))
        .selectExpr(
            f"pmod(xxhash64(text, salt), {num_partitions * _SHARDS_PER_PARTITION}) as shard",
            "text",
            "holders",
            "copies",
        )
    )
    sharded = _repartition_by_shard(distinct, num_partitions)
    flags = find_duplicate_keys(
        sharded,
        lambda rows: _Windows.of(rows, window).fingerprints(),
        2,
        2 * num_partitions,
    )
    passages = _cogroup_by_shard(sharded, flags, num_partitions).applyInArrow(
        verify_candidates, _PASSAGE_SCHEMA
    )
    return passages.selectExpr("explode(holders) as shard", "text")


def _covered_word_mask(words: TokenizedTexts, num_docs: int, window: int) -> np.ndarray:
    """Return a mask of the document words covered by a passage match.

    The first `num_docs` texts in `words` are the documents, and the rest are the passages to search for.
    """
    covered = np.zeros(words.bounds[num_docs], bool)
    codes = words.codes.data
    offsets = words.bounds.tolist()
    automaton = ahocorasick.Automaton(
        ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
    )
    for start, end in zip(offsets[num_docs:], offsets[num_docs + 1 :]):
        for chunk_start in range(start, end - window + 1, _WINDOWS_PER_PATTERN):
            automaton.add_word(
                tuple(
                    codes[
                        chunk_start : min(
                            chunk_start + _WINDOWS_PER_PATTERN + window - 1, end
                        )
                    ]
                )
            )
    if len(automaton):
        automaton.make_automaton()
        for start, end in zip(offsets[:num_docs], offsets[1:]):
            for last_index, length in automaton.iter(tuple(codes[start:end])):
                covered[start + last_index + 1 - length : start + last_index + 1] = True
    return covered


def _remove_passages(
    rows: pa.Table, passages: pa.Table, window: int, schema: pa.Schema
) -> pa.RecordBatch:
    texts = _get_text_array(rows)
    words = split_words(pa.concat_arrays([texts, _get_text_array(passages)]))
    word_offsets = words.bounds[: len(texts) + 1]
    starts, lengths = find_marked_runs(
        _covered_word_mask(words, len(texts), window), word_offsets
    )
    text_indices = word_offsets.searchsorted(starts, "right") - 1
    span_offsets = starts.searchsorted(word_offsets)

    # Each removed span extends to the start of the next word, or to the end of its text.
    data, text_offsets = texts_to_buffer(texts)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[starts + lengths],
        text_offsets[text_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cleaned = buffer_to_binary_array(
        data[keep_mask],
        text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    cleaned = cleaned.take(
        pa.array(np.arange(len(cleaned)), mask=rows["text"].is_null().to_numpy())
    )

    spans = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices], lengths], ["first_word", "n_words"]
    )
    removed_counts = np.diff(lengths_to_offsets(lengths)[span_offsets])
    return to_record_batch(
        [
            cleaned,
            np.diff(word_offsets),
            removed_counts,
            to_list_array(span_offsets, spans),
        ],
        schema,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from `text` every word in a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within one document, and all matching is done against the original input. Whitespace after a removed word
    is also removed; the rest of the text is unchanged. Adds `n_words`, `n_removed` and `removed_spans`, which uses
    zero-based word indices.

    Every row is returned. A null text stays null and has no words, a text shorter than the window is never modified,
    and duplicate rows count as repeats of each other. `doc_id` is used only for partitioning and may be null. An extra
    scan measures the size of `docs`, which together with `shard_bytes` determines the number of shards; the shard
    count does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    schema = parse_arrow_schema(_RESULT_SCHEMA)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in schema.names
    ]
    num_partitions = compute_partition_count(
        docs, total_text_bytes(docs), shard_bytes * _SHARDS_PER_PARTITION
    )
    keyed = docs.select(
        pmod(
            xxhash64("doc_id", "text"), lit(num_partitions * _SHARDS_PER_PARTITION)
        ).alias("shard"),
        make_valid_utf8("text").alias("text"),
        struct(*map(identifier, passthrough_cols)).alias("others"),
    )
    sharded = _repartition_by_shard(keyed, num_partitions)

    def deduplicate_shard(rows: pa.Table, passages: pa.Table) -> pa.Table:
        return pa.table(_remove_passages(rows, passages, window, schema)).append_column(
            "others", rows["others"]
        )

    passages = _verify_candidate_passages(
        _find_candidate_passages(sharded, window, num_partitions),
        window,
        num_partitions,
    )
    output_schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), sharded.schema.toNullable()["others"]]
    )
    deduplicated = (
        _cogroup_by_shard(sharded, passages, num_partitions)
        .applyInArrow(deduplicate_shard, output_schema)
        .select("others.*", *schema.names)
    )
    return deduplicated.select(
        *(
            identifier(name)
            for name in docs.columns
            if name in (*passthrough_cols, "text")
        ),
        *schema.names[1:],
    )
