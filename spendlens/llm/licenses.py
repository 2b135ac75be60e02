"""License notice detection using templates compiled into word-level nondeterministic finite automata (NFAs).

A template's required words form a chain of states. An optional region adds an epsilon transition that bypasses it, and
a variable adds either one branch per alternative or a bounded wildcard transition. A text matches wherever an accepting
path consumes its words exactly, ignoring case, punctuation and line breaks. The scan requires no shuffle.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendlens.llm.batches import (
    Columns,
    to_list_array,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.license_templates import TEMPLATES, LicenseTemplate
from spendlens.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedTexts, split_words

_MAX_WILDCARD_WORDS = 20
_MATCH_FIELDS = {
    "label": "string",
    "mention": "boolean",
    "first_word": "long",
    "n_words": "long",
    "fixed_words": "long",
}


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC_BYTES)


class _Transition(NamedTuple):
    """A transition to `target` that consumes `word` if set, or otherwise 0 to `skips` arbitrary words."""

    target: int
    word: bytes | None = None
    skips: int = 0


class _WordIndex:
    """An inverted index from each word in the automata's alphabet to its positions in the tokenized texts."""

    def __init__(self, tokens: TokenizedTexts, alphabet: list[bytes]):
        self.symbols = {word: symbol for symbol, word in enumerate(alphabet)}
        vocab_symbols = (
            pc.index_in(tokens.vocabulary, pa.array(alphabet, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        self.stream = np.append(vocab_symbols[tokens.codes], -1)
        self._bounds = tokens.bounds
        positions = np.flatnonzero(self.stream >= 0)
        positions = positions[self.stream[positions].argsort(kind="stable")]
        self._places = np.split(
            positions, self.stream[positions].searchsorted(np.arange(1, len(alphabet)))
        )

    def attempts_at(self, word: bytes) -> np.ndarray:
        """Return a new candidate match for each occurrence of `word`."""
        positions = self._places[self.symbols[word]]
        text_ends = self._bounds[self._bounds.searchsorted(positions, "right")]
        return np.column_stack(
            [positions, positions, np.zeros_like(positions), text_ends]
        )


class TokenAutomaton:
    """An NFA compiled from a template. Transitions only lead to later states, and the last state is accepting.

    Raises ValueError if the markup is malformed, or if the template can start with a wildcard or match zero words.
    """

    def __init__(self, markup: str):
        self._steps: list[list[_Transition]] = [[]]
        open_regions = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                self._chain(self._last, part)
            elif part == "beginOptional":
                open_regions.append(self._last)
            elif part == "endOptional" and open_regions:
                self._meet([open_regions.pop(), self._last])
            elif part.startswith("var;"):
                self._replaceable(dict(re.findall(r'(\w+)="([^"]*)"', part)))
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        if open_regions:
            raise ValueError("An optional region of a template has no end")
        self._first_words = self._words_from(0)

    @property
    def _last(self) -> int:
        return len(self._steps) - 1

    def _meet(
        self, sources: list[int], word: bytes | None = None, skips: int = 0
    ) -> int:
        """Add a state with a transition from each source state, and return its index."""
        self._steps.append([])
        for source in sources:
            self._steps[source].append(_Transition(self._last, word, skips))
        return self._last

    def _chain(self, state: int, text: str) -> int:
        tokens = _tokenize(pa.array([text]))
        for word in tokens.vocabulary.take(tokens.codes).to_pylist():
            state = self._meet([state], word)
        return state

    def _replaceable(self, attributes: dict[str, str]) -> None:
        source = self._last
        if "match" in attributes:
            self._meet(
                [
                    self._chain(source, alternative)
                    for alternative in attributes["match"].split("|")
                ]
            )
        else:
            self._meet([source], skips=int(attributes.get("max", _MAX_WILDCARD_WORDS)))

    def _words_from(self, state: int) -> set[bytes]:
        if state == self._last or any(edge.skips for edge in self._steps[state]):
            raise ValueError(
                "Every way through a template must begin with a fixed word"
            )
        first_sets = (
            {edge.word} if edge.word else self._words_from(edge.target)
            for edge in self._steps[state]
        )
        return set().union(*first_sets)

    def alphabet(self) -> set[bytes]:
        return {edge.word for edges in self._steps for edge in edges if edge.word}

    def run(self, index: _WordIndex) -> np.ndarray:
        """Return the start, end and fixed word count of each match that is not contained in another.

        All candidate matches advance together, one state at a time. Each candidate is a row of its start position,
        its next position, the number of fixed words consumed, and the end position of its text.
        """
        pending = {0: [index.attempts_at(word) for word in self._first_words]}
        for state, edges in enumerate(self._steps):
            if state not in pending or not edges:
                continue
            candidates = np.unique(np.vstack(pending.pop(state)), axis=0)
            for target, word, skips in edges:
                if word:
                    advanced = candidates[
                        index.stream[candidates[:, 1]] == index.symbols[word]
                    ] + [0, 1, 1, 0]
                else:
                    advanced = np.vstack(
                        [
                            candidates + [0, skipped, 0, 0]
                            for skipped in range(skips + 1)
                        ]
                    )
                if len(advanced := advanced[advanced[:, 1] <= advanced[:, 3]]):
                    pending.setdefault(target, []).append(advanced)
        matches = np.vstack([np.empty((0, 4), np.int64), *pending.get(self._last, [])])[
            :, :3
        ]
        matches = matches[np.lexsort([-matches[:, 2], -matches[:, 1], matches[:, 0]])]
        return matches[
            matches[:, 1] > np.maximum.accumulate(np.append(-1, matches[:, 1]))[:-1]
        ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each full `text` and add `n_words` and `license_matches`, ordered by position and then by template.

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are lowercased. Each match has
    its template's `label` and `mention`, the zero-based `first_word`, its length `n_words`, and `fixed_words`, the
    number of non-wildcard words matched. Null or empty texts have no words and no matches. No rows are dropped.
    """
    if not templates:
        raise ValueError("A scan needs at least one template")
    automata = [TokenAutomaton(template.markup) for template in templates]
    alphabet = sorted(set().union(*(automaton.alphabet() for automaton in automata)))
    labels, _, mentions = map(pa.array, zip(*templates))

    def scan_batch(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        index = _WordIndex(tokens, alphabet)
        spans = [automaton.run(index) for automaton in automata]
        spans = np.column_stack(
            [np.vstack(spans), np.repeat(np.arange(len(spans)), list(map(len, spans)))]
        )
        starts, ends, fixed_counts, template_ids = spans[
            spans[:, 0].argsort(kind="stable")
        ].T
        text_starts = tokens.bounds[tokens.bounds.searchsorted(starts, "right") - 1]
        fields = [
            labels.take(template_ids),
            mentions.take(template_ids),
            starts - text_starts,
            ends - starts,
            fixed_counts,
        ]
        matches = pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS))
        return [
            tokens.counts(),
            to_list_array(starts.searchsorted(tokens.bounds), matches),
        ]

    match_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    return with_arrow_columns(
        docs,
        [sanitize_text()],
        scan_batch,
        f"n_words long, license_matches array<struct<{match_schema}>>",
    )
