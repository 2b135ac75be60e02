"""Tests that license templates match exactly the text their markup allows. Copyright holders named here are fictional."""

import random
import re

import pytest

from spendlens.llm import queries
from spendlens.llm.license_templates import LicenseTemplate
from spendlens.llm.licenses import TokenAutomaton, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)

LICENSE_PHRASES = {
    (b"cc", b"by"): "cc-by",
    (b"general", b"public", b"license"): "gpl",
    (b"all", b"rights", b"reserved"): "reserved",
}
MIT_LICENSE_TEMPLATE = """Permission is hereby granted, free of charge, to any person obtaining a copy of {} to deal in the Software
 * without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
 * sublicense, and/or {} copies of the Software"""


def test_notices_match_only_with_required_text(spark):
    cases = {
        MIT_LICENSE_TEMPLATE.format(
            'this software and associated documentation files (the "Software"),', "sell"
        ): {"mit"},
        MIT_LICENSE_TEMPLATE.format("Widget", "sell"): {"mit"},
        MIT_LICENSE_TEMPLATE.format("Widget", "never sell"): set(),
        MIT_LICENSE_TEMPLATE.format(generate_text(0, 13), "sell"): set(),
        "RELEASED under\nthe MIT licence.": {"mit"},
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1.": set(),
        "This work is licensed under the GNU General Public License, version 3.": {
            "gnu-gpl",
            "gpl",
        },
        "Distributed under the terms of the GNU Lesser General Public License": {
            "gnu-lgpl",
            "gpl",
        },
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {
            "cc-by-sa"
        },
        "Copyright (c) 2020 Example Ltd. All rights reserved.": {
            "copyright",
            "reserved",
        },
        "all rights": set(),
        "reserved": set(),
    }
    rows = collect_by_id(
        scan_licenses(
            documents(spark, list(cases), n_words="clash", license_matches=1).orderBy(
                "doc_id"
            )
        )
    )
    assert {
        row.text: {match.label for match in row.license_matches}
        for row in rows.values()
    } == cases


def test_automaton_matches_equivalent_regex(spark):
    markup = """<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c <<var;name="gap";max="2">>
        <<var;name="choice";match="a a|b">> <<beginOptional>>d<<endOptional>>"""
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcde", k=size % 14)) for size in range(400)]
    rows = collect_by_id(
        scan_licenses(
            documents(spark, [" ".join(text) for text in texts]),
            [LicenseTemplate("x", markup)],
        )
    )
    for doc_id, text in enumerate(texts):
        spans = [
            (start, end)
            for start in range(len(text))
            for end in range(start, len(text) + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if re.fullmatch("(ab?)?c.{0,2}(aa|b)d?", text[start:end])
        ]
        maximal_spans = [
            (a, b)
            for a, b in spans
            if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans)
        ]
        matches = rows[doc_id].license_matches
        assert [
            (match.first_word, match.first_word + match.n_words) for match in matches
        ] == maximal_spans


@pytest.mark.parametrize(
    "markup",
    [
        *("", "a <<endOptional>>", "a <<beginOptional>>", "a <<other>>"),
        *('<<var;name="x">> a', "<<beginOptional>>a<<endOptional>>"),
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_counts_license_mentions_per_document(spark, sample_dir, tmp_path):
    texts = [doc["text"] for doc in read_sample_rows(sample_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, "cc_BY cc-by, cc cc by", "écc by; cc\u00a0by"] * 2
    texts += [generate_text(0, 200_000) + " All\nRights reserved"] * 2
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.license_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )
        ngrams = (
            (offset, words[offset : offset + length])
            for offset in range(len(words))
            for length in (2, 3)
        )
        mentions = {
            offset: LICENSE_PHRASES[ngram]
            for offset, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        row = rows[doc_id]
        labels = sorted(set(mentions.values()))
        first_offset = min(mentions, default=None)
        last_offset = max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            first_offset,
            last_offset,
            ",".join(labels),
        )
        assert (
            set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
            and bool(row.score) == bool(row.labels)
        )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
