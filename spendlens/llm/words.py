"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

WHITE_SPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_binary_array(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of `texts_to_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `values`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in values for code in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Word `i` is `vocabulary[codes[i]]` and begins at byte `starts[i]`; text `t` has words `bounds[t]:bounds[t+1]`.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return offsets_to_group_ids(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in distinct_words),
            np.uint64,
            len(distinct_words),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes(seed)[self.codes]

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the given word spans, each joined with single spaces."""
        words = self.vocabulary.take(self.codes[concat_ranges(start_indices, lengths)])
        return pc.binary_join(
            to_list_array(lengths_to_offsets(lengths), words),
            pa.scalar(b" ", pa.large_binary()),
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE_BYTES
) -> TokenizedTexts:
    """Split non-null texts into words: maximal runs of bytes that are not in `separators`."""
    data, text_offsets = texts_to_buffer(texts)
    in_word = ~byte_mask(data, separators)
    after_boundary = np.append(True, ~in_word)
    after_boundary[text_offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    starts = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    dict_encoded = buffer_to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_offsets),
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, so `NON_ALPHANUMERIC_BYTES` delimits all words."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words."""
    return split_words(normalize_text(texts), NON_ALPHANUMERIC_BYTES)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the window starting at each position. Windows are truncated at the array's end."""
    size = len(hashes)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(size, HASH_MULTIPLIER, np.uint64)),
        out=prefix_sums[1:],
    )
    window_end_sums = np.concatenate(
        [prefix_sums[window_size:-1], np.full(min(window_size, size), prefix_sums[-1])]
    )
    return (window_end_sums - prefix_sums[:-1]) * np.cumprod(
        np.full(size, pow(HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of True in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
