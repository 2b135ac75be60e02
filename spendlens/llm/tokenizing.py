"""Shared tokenization utilities: tokenizer loading, and cached encoding of the distinct words in a partition."""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendlens.llm.batches import to_list_array, lengths_to_offsets, list_offsets
from spendlens.llm.words import buffer_to_binary_array, byte_mask, texts_to_buffer

# Encoding has a fixed overhead per slice, so it uses larger slices than other operations.
ENCODE_SLICE_BYTES = 4 << 20

# UTF-8 lead bytes of control and whitespace characters.
_WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPLIT_PUNCTUATION = b".,"
_PROBE_TEXT = "Ends.\nSo... a.m, It's  a Test,\n of 12 fragments\u00a0 ; é - ok "
_REMEMBERED_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 512


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_fragments(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, and return the fragments with each text's offsets into them.

    Texts are split before each space that precedes a word and before any `punctuation` that follows an ASCII letter.
    """
    data, text_offsets = texts_to_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~byte_mask(
        data[1:], _WHITE_SPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= byte_mask(data[1:], punctuation) & byte_mask(
        data[:-1], ascii_letters.encode()
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return buffer_to_binary_array(data, offsets).view(
        pa.large_string()
    ), np.searchsorted(offsets, text_offsets)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Its tokens must not span `split_fragments` boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fragment_ids = (
        library_ids(tokenizer, split_fragments(pa.array([_PROBE_TEXT]))[0].to_pylist())
        .flatten()
        .to_pylist()
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    _, added_offsets = split_fragments(
        pa.array([token.content for token in added_tokens], pa.string()),
        _SPLIT_PUNCTUATION,
    )
    if (np.diff(added_offsets) > 1).any():
        raise ValueError(f"The added tokens of {path} reach across words")
    if fragment_ids != tokenizer.encode(
        _PROBE_TEXT, add_special_tokens=False
    ).ids or any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    ):
        raise ValueError(f"The tokens of {path} depend on text beyond the next space")
    return tokenizer


def library_ids(tokenizer: Tokenizer, fragments: list[str]) -> pa.ListArray:
    """Encode each fragment to token ids using the `tokenizers` library."""
    ids, lengths = [], []
    for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
        batch = fragments[start : start + _FRAGMENTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


class TextEncoder:
    """Encodes texts using a per-task fragment cache, calling `encode_fragments` only on cache misses."""

    def __init__(self, encode_fragments: Callable[[list[str]], pa.ListArray]):
        self._encode_fragments = encode_fragments
        # Splitting off trailing punctuation leaves far fewer distinct words, but is not safe for every tokenizer.
        probes = (
            split_fragments(pa.array([_PROBE_TEXT]), punctuation)[0].to_pylist()
            for punctuation in (b"", _SPLIT_PUNCTUATION)
        )
        unsplit_ids, split_ids = (encode_fragments(probe).flatten() for probe in probes)
        self._stops = _SPLIT_PUNCTUATION if unsplit_ids.equals(split_ids) else b""
        self._forget()

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _places(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any that are missing."""
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := distinct_fragments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
                len(misses)
            )
            self._fragments = pa.concat_arrays([self._fragments, misses])
            ids = self._encode_fragments(misses.to_numpy(zero_copy_only=False).tolist())
            self._ids = pa.concat_arrays([self._ids, ids])
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        fragments, text_offsets = split_fragments(texts, self._stops)
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(list_offsets(ids)[text_offsets], ids.flatten())
