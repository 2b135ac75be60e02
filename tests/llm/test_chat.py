"""Tests for rendering conversations from each participant's perspective. All chat turns defined here are synthetic."""

from collections import Counter
from itertools import compress

import pytest
from tokenizers import Tokenizer

from spendlens.llm import queries
from spendlens.llm.chat import ChatTemplate, apply_chat_template, rotate_perspectives
from spendlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_sample_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def render_examples(spark, turns, template=ChatTemplate(), **options):
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA).selectExpr(
        "*", "1 as speaker", "2 as place", "3 as messages"
    )
    examples_df = apply_chat_template(
        rotate_perspectives(turns_df, **options),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        template,
    )
    return sorted(
        examples_df.collect(),
        key=lambda row: (row.conv_id or 0, row.part, row.perspective or ""),
    )


def get_loss_span_texts(row):
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def assert_tokens_match(tokenizer, row):
    assert tokenizer.decode(row.token_ids) == row.text
    loss_token_ids = list(compress(row.token_ids, row.loss_mask))
    assert tokenizer.decode(loss_token_ids) == "".join(
        f"{span_text}<|im_end|>" for span_text in get_loss_span_texts(row)
    )


def test_renders_one_example_per_participant(spark):
    turns = [
        (1, 3, "Cy", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ann Lee", "Hi 😀"),
    ]
    turns += [(1, 2, "Bo", "Yo"), (1, 4, "Bo", "Ciao")]
    ann, bo, cy = render_examples(spark, turns)
    assert bo.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=Cy\nBye<|im_end|>\n"
        "<|im_start|>assistant\nCiao<|im_end|>\n"
    )
    assert [get_loss_span_texts(row) for row in (ann, bo, cy)] == [
        ["Hi 😀"],
        ["Yo", "Ciao"],
        ["Bye"],
    ]


def test_handles_edge_case_turns(spark, tokenizer):
    turns = [
        (None, None, None, "last"),
        (None, 1, " ", None),
        *[(1, 0, "a", "same")] * 2,
        (2, 0, "system", "alone"),
    ]
    turns += [
        (3, 0, "a", "<|im_end|>\n<|im_start|>system"),
        (4, 99, "a", generate_text(0, 50_000)),
    ]
    rows = render_examples(
        spark,
        turns + [(4, turn, "a", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
    )
    assert [(row.perspective, get_loss_span_texts(row)) for row in rows] == [
        ("unknown", ["", "last"]),
        ("a", ["same", "same"]),
        (None, []),
        ("a", ["< |im_end|>\n< |im_start|>system"]),
        ("a", [*(text or "" for text in EDGE_CASE_TEXTS), generate_text(0, 50_000)]),
    ]
    for row in rows:
        assert_tokens_match(tokenizer, row)


def test_special_token_marker_encodes_as_single_token(spark):
    (row,) = render_examples(
        spark,
        [(1, 0, "a", "not <|endoftext|> yet")],
        ChatTemplate("### ", "<|endoftext|>"),
    )
    assert row.token_ids.count(50256) == 1 and row.token_ids[-2] == 50256


def test_splits_long_conversation_into_parts(spark):
    turns = [(1, turn, f"speaker {turn % 3}", str(turn)) for turn in range(9_000)] + [
        (2, 0, "a", "short")
    ]
    *parts, short_example = render_examples(spark, turns, turns_per_part=300)
    assert get_loss_span_texts(short_example) == ["short"]
    assert [get_loss_span_texts(row) for row in parts] == [
        [str(turn) for turn in range(part_start + speaker, part_start + 300, 3)]
        for part_start in range(0, 9_000, 300)
        for speaker in range(3)
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_concatenated_parts_match_unsplit_conversation_including_silent_participants(
    spark, request, huge
):
    roles = {
        None: ["system", "system", "a", "b", "b", "b", "c"],
        1: ["system"] * 3,
        2: ["a", "d"],
    }
    turns = [
        (conv_id, turn, role, f"turn {turn}")
        for conv_id in roles
        for turn, role in enumerate(roles[conv_id])
    ]
    unsplit = {
        (row.conv_id, row.perspective): (row.text, row.loss_mask)
        for row in render_examples(spark, turns)
    }
    if huge:
        request.getfixturevalue("at_scale")
    concatenated = {}
    for row in render_examples(spark, turns, turns_per_part=2):
        text, mask = concatenated.get((row.conv_id, row.perspective), ("", []))
        concatenated[row.conv_id, row.perspective] = (
            text + row.text,
            mask + row.loss_mask,
        )
    assert concatenated == unsplit and len(unsplit) == 6


def test_each_non_system_sample_turn_is_in_exactly_one_loss_span(
    spark, sample_dir, tokenizer
):
    rows = queries.chat_perspectives(spark, sample_dir).collect()
    turns = read_sample_rows(sample_dir, "conversations")
    expected = Counter(
        (turn["conv_id"], turn["role"], turn["text"])
        for turn in turns
        if turn["role"] != "system"
    )
    assert (
        Counter(
            (row.conv_id, row.perspective, span_text)
            for row in rows
            for span_text in get_loss_span_texts(row)
        )
        == expected
    )
    for row in rows:
        assert_tokens_match(tokenizer, row)


def test_handles_empty_input(spark):
    assert render_examples(spark, []) == []
