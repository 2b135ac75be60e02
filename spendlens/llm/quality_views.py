"""Numeric feature matrices for the two views used to classify document quality.

The content view holds term weights and repetition features. The metadata view has no lexical features, only the page's
source, language, size and character class distribution. Both are computed over the full text.
"""

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, length, lit, pmod, xxhash64

from spendlens.llm.batches import offsets_to_group_ids, sanitize_text
from spendlens.llm.words import (
    TokenizedTexts,
    split_normalized_words,
    split_words,
    texts_to_buffer,
)

VIEWS = ("content", "metadata")

_NON_PUNCTUATION_BYTES = bytes(
    code for code in range(256) if chr(code) not in punctuation
)
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "|/\\",
    "#$%&*+=@^_~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_CATEGORY_HASH_BUCKETS = 32
_STEM_LENGTH = 4
_AVG_DOC_LENGTH = 300


def _stem_words(words: TokenizedTexts) -> TokenizedTexts:
    """Truncate words to a fixed-length prefix, so that forms too rare to learn individually share a feature."""
    prefixes = pc.utf8_slice_codeunits(
        words.vocabulary.view(pa.large_string()), 0, _STEM_LENGTH
    )
    stems = (
        pc.utf8_rpad(prefixes, _STEM_LENGTH + 1, "-")
        .view(pa.large_binary())
        .dictionary_encode()
    )
    return replace(
        words, vocabulary=stems.dictionary, codes=stems.indices.to_numpy()[words.codes]
    )


def _term_frequencies(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word code and count of each distinct (text, word) pair."""
    packed_pairs, counts = np.unique(
        words.owners() << 32 | words.codes, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Terms:
    """Sparse term frequencies: term `hashes[i]` occurs `counts[i]` times in text `owners[i]`.

    A term is a word, a stem or a run of punctuation.
    """

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    words: TokenizedTexts

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        words = split_normalized_words(texts)
        frequencies = []
        for tokens in (
            words,
            _stem_words(words),
            split_words(texts, _NON_PUNCTUATION_BYTES),
        ):
            text_indices, codes, counts = _term_frequencies(tokens)
            frequencies.append(
                (text_indices, tokens.vocabulary_hashes().view(np.int64)[codes], counts)
            )
        return cls(*map(np.concatenate, zip(*frequencies)), words)


def build_content_view(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Return BM25 weights for the terms in the sorted `vocabulary`, followed by repetition features."""
    terms, num_texts = Terms.of(texts), len(texts)
    in_vocabulary = np.isin(terms.hashes, vocabulary)
    counts = np.zeros((num_texts, len(vocabulary)), np.float32)
    counts[
        terms.owners[in_vocabulary],
        vocabulary.searchsorted(terms.hashes[in_vocabulary]),
    ] = terms.counts[in_vocabulary]

    words = terms.words
    text_indices = terms.words.owners()
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)
    smoothed_totals = 10 + np.bincount(terms.owners, terms.counts, num_texts)
    repetition = [
        np.bincount(text_indices[1:], repeats_previous, num_texts)
        / (10 + words.counts()),
        np.bincount(terms.owners, terms.counts - 1, num_texts) / smoothed_totals,
        np.sqrt(np.bincount(terms.owners, terms.counts * (terms.counts - 1), num_texts))
        / smoothed_totals,
    ]
    weights = (
        2.2
        * counts
        / (counts + 1.2 * (0.25 + 0.75 * words.counts() / _AVG_DOC_LENGTH)[:, None])
    )
    return np.column_stack([weights, 10 * np.transpose(repetition)]).astype(np.float16)


def build_metadata_view(
    texts: pa.Array,
    sizes: pa.Array,
    source_buckets: pa.Array,
    language_buckets: pa.Array,
) -> np.ndarray:
    """Return character class ratios, log size, and one-hot encodings of the source and language hash buckets."""
    data, offsets = texts_to_buffer(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    num_classes = len(_CHARACTER_CLASSES) + 1
    counts = np.bincount(
        offsets_to_group_ids(offsets) * num_classes + classes,
        minlength=len(texts) * num_classes,
    ).reshape(-1, num_classes)
    ratios = counts / (50 + np.diff(offsets))[:, None]
    one_hot = np.eye(_CATEGORY_HASH_BUCKETS) / 4
    categorical_features = [
        one_hot[source_buckets.to_numpy()],
        one_hot[language_buckets.to_numpy()],
    ]
    layout_features = [20 * ratios, 10 * np.sqrt(ratios), np.log1p(sizes.to_numpy())]
    return np.column_stack([*layout_features, *categorical_features]).astype(np.float16)


def view_input_columns() -> list[Column]:
    """Return the input columns for `build_views`, derived from `text`, `n_chars`, `source` and `lang`."""
    size = greatest(coalesce("n_chars", length("text")), lit(0)).cast("long")
    return [
        sanitize_text(),
        size,
        *(
            pmod(xxhash64(name), lit(_CATEGORY_HASH_BUCKETS))
            for name in ("source", "lang")
        ),
    ]


def build_views(
    vocabulary: np.ndarray, texts: pa.Array, *metadata: pa.Array
) -> list[np.ndarray]:
    """Return one feature matrix for each of `VIEWS`, with one row per document."""
    return [
        build_content_view(texts, vocabulary),
        build_metadata_view(texts, *metadata),
    ]
