"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoding.

The distinct words of a partition are concatenated, a few megabytes of text at a time. An index maps each mergeable
pair to all its positions, so each merge is applied to all words at once instead of word by word. Word splitting uses
the tokenizer file's normalizer and pre-tokenizer; merging and decoding are implemented here. No shuffle is required.
"""

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendlens.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.tokenizing import ENCODE_SLICE_BYTES, TextEncoder, load_tokenizer

# Sentinel that separates words and replaces symbols merged into their left neighbour. Never part of a mergeable pair.
_BOUNDARY_SYMBOL = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. `rules[rank]` is (left, right, merged); `pairs` holds sorted pair keys, aligned with `ranks`."""

    rules: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "MergeTable":
        rank_by_merged_id = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_merged_id.get(token_id, -1) >= rank
            for rank, rule in enumerate(rules)
            for token_id in rule[:2]
        ):
            raise ValueError("A merge must rank after the merges that make its parts")
        table = np.array(rules, np.int64).reshape(-1, 3)
        pairs, ranks = np.unique(table[:, 0] << 32 | table[:, 1], return_index=True)
        return cls(
            table,
            np.append(pairs, np.iinfo(np.int64).max),
            np.append(ranks, -1).astype(np.int32),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], -1)


class PairIndex:
    """An index of mergeable pair positions over a doubly linked symbol list with a boundary symbol at each end."""

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(positions[:-1])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions` by their rank."""
        ranks = self._merges.rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        group_starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def merge_all(self) -> np.ndarray:
        """Apply merges in ascending rank order and return the symbols, with boundary symbols in vacated positions."""
        symbols = self._symbols
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._merges.rules[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            # Lazy deletion: drop stale entries that an earlier merge invalidated.
            positions = positions[
                (symbols[positions] == left) & (symbols[self._next[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(positions)
            right_positions = self._next[positions]
            successors = self._next[right_positions]
            symbols[positions], symbols[right_positions] = merged, _BOUNDARY_SYMBOL
            self._next[positions], self._previous[successors] = successors, positions
            self._enter(np.concatenate([self._previous[positions], positions]))
        return symbols


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    unused_codes = iter(range(256, 512))
    return [
        chr(
            code if chr(code).isprintable() and code != ord(" ") else next(unused_codes)
        )
        for code in range(256)
    ]


class BytePairCodec:
    """A byte-level BPE codec loaded from a `tokenizers` JSON file. Raises ValueError for unsupported tokenizers."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        self._merges = MergeTable.of(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )
        self._inner_ids, self._final_ids = np.full((2, 512), _BOUNDARY_SYMBOL, np.int32)
        for char in byte_chars:
            self._inner_ids[ord(char)] = vocab[char]
            self._final_ids[ord(char)] = vocab[
                char + (model["end_of_word_suffix"] or "")
            ]

        self._decodes_bytes = decoder_type == "ByteLevel"
        unicode_to_byte = {ord(char): code for code, char in enumerate(byte_chars)}
        bytes_by_id = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if self._decodes_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self._added_ids.items()}
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def _symbols(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbols of all words, delimited by boundary symbols, and the offsets of each fragment."""
        normalize = self._normalizer.normalize_str if self._normalizer else str
        words = []
        word_offsets = [0]
        added_id_by_index = {}
        for fragment in fragments:
            for part in self._added_pattern.split(fragment):
                if part in self._added_ids:
                    added_id_by_index[len(words)] = self._added_ids[part]
                    words.append(" ")
                else:
                    words += [
                        word
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(
                            normalize(part)
                        )
                    ]
            word_offsets.append(len(words))
        # No byte maps to the space character, so spaces become boundary symbols.
        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-16-le"), "<u2"
        )
        word_starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        symbols = self._inner_ids[code_points]
        final_positions = word_starts[1:] - 2
        symbols[final_positions] = self._final_ids[code_points[final_positions]]
        symbols[word_starts[list(added_id_by_index)]] = list(added_id_by_index.values())
        return symbols, word_starts[word_offsets]

    def encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        symbols, offsets = self._symbols(fragments)
        symbols = PairIndex(symbols, self._merges).merge_all()
        token_positions = np.flatnonzero(symbols != _BOUNDARY_SYMBOL)
        return to_list_array(
            token_positions.searchsorted(offsets), symbols[token_positions]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = list_offsets(id_lists)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(offsets, tokens), b" ").view(
                pa.string()
            )
        texts = pc.binary_join(to_list_array(offsets, tokens), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(
    docs: DataFrame, tokenizer_path: str, *, and_decode: bool = False
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column. If `and_decode` is set, also add the round-tripped `decoded_text`.

    The ids match those from the `tokenizers` library with no truncation, padding or surrounding special tokens. A
    special token that appears literally in the text is encoded as its id. Null or empty text produces no ids. All rows
    are preserved.
    """
    codec = BytePairCodec(tokenizer_path)
    encoder = TextEncoder(codec.encode_fragments)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encoder(texts)
        return [ids, codec.decode(ids)] if and_decode else [ids]

    output_ddl = "token_ids array<int>" + (
        ", decoded_text string" if and_decode else ""
    )
    return with_arrow_columns(
        docs, [sanitize_text()], encode_batch, output_ddl, ENCODE_SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded_text` column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, a null list
    decodes to the empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BytePairCodec(tokenizer_path)
    return with_arrow_columns(
        df, [col("token_ids")], lambda ids: [codec.decode(ids)], "decoded_text string"
    )
