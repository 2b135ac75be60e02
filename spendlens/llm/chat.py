"""Build chat training examples from multi-party dialogues, one per participant's perspective.

In each perspective, that participant's turns take the assistant role and all other participants become named users.
The loss mask covers only that participant's turns, so each turn is trained on exactly once across all perspectives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    expr,
    flatten,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spendlens.distributed.checkpoints import checkpoint_with_stats
from spendlens.distributed.joins import lookup_join
from spendlens.distributed.ordering import with_row_number_and_offsets
from spendlens.functions.text import null_if_empty, trim_white_space
from spendlens.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    offsets_to_group_ids,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.tokenizing import TextEncoder, library_ids, load_tokenizer

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_RENDERED_SCHEMA = """text string, loss_spans array<struct<start: long, end: long>>,
    token_ids array<int>, loss_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `opening`, the role and optional name, a newline, the content, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that input text cannot inject another speaker's message."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def segments(self, message: Column) -> Column:
        """Render a message as an array of `text` segments, with `trained` marking those included in the loss."""
        name = concat(
            lit("name="),
            self._defused(regexp_replace(message["name"], r"(?U)\s+", "_")),
        )
        header = concat(
            lit(self.opening), concat_ws(" ", message["role"], name), lit("\n")
        )
        body = concat(self._defused(message["content"]), lit(self.closing))
        segments = (
            (header, lit(False)),
            (body, message["role"] == "assistant"),
            (lit("\n"), lit(False)),
        )
        return array(
            *(
                struct(text.alias("text"), is_trained.alias("trained"))
                for text, is_trained in segments
            )
        )


def _explode_perspectives(
    parts: DataFrame, turns: DataFrame, turns_per_part: int
) -> DataFrame:
    """Explode each part into one row per participant in the full dialogue. Only multi-part dialogues need a join."""
    speakers = array_remove(array_distinct("turns.speaker"), SYSTEM_ROLE)
    multipart_ids = checkpoint_with_stats(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    if not multipart_ids.row_count:
        return parts.withColumn("perspective", explode_outer(speakers))
    members = (
        turns.filter(col("speaker") != SYSTEM_ROLE)
        .selectExpr("conv_id", "speaker as member")
        .distinct()
    )
    parts = lookup_join(
        parts, lookup_join(members, multipart_ids, ["conv_id"]), ["conv_id"], "left"
    )
    participants = when(col("member").isNull(), speakers).otherwise(array("member"))
    return parts.withColumn("perspective", explode_outer(participants))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Group rows of `turn`, `role` and `text` into one `messages` array per `conv_id`, `part` and `perspective`.

    Each distinct role is a participant, except "system", whose turns remain system messages. Dialogues longer than
    `turns_per_part` turns are split into parts, numbered from 0, so that no dialogue has to fit in a single task. Every
    participant gets every part, even those they do not speak in, so concatenating the parts gives the full dialogue
    from that perspective regardless of part size. A dialogue with only system turns has a null perspective.

    A null or blank role becomes "unknown", null text is treated as empty, and null ids form one dialogue. Turns are
    ordered by turn number, nulls last, with ties broken by role and text hash. Duplicate rows become repeated turns.
    """
    cleaned_turns = turns.select(
        "conv_id",
        "turn",
        coalesce(
            null_if_empty(trim_white_space(sanitize_text("role"))), lit(UNKNOWN_SPEAKER)
        ).alias("speaker"),
        sanitize_text().alias("content"),
        xxhash64(sanitize_text()).alias("content_hash"),
    )
    numbered_turns = with_row_number_and_offsets(
        cleaned_turns,
        ["conv_id"],
        [asc_nulls_last("turn"), "speaker", "content_hash"],
        "place",
        {},
    )
    parts = numbered_turns.groupBy(
        "conv_id", expr(f"(place - 1) div {turns_per_part} as part")
    ).agg(
        sort_array(collect_list(struct("place", "speaker", "content"))).alias("turns")
    )

    def to_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = (
            when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .when(speaker == col("perspective"), "assistant")
            .otherwise("user")
        )
        name = when(role == "user", speaker)
        return struct(
            role.alias("role"), name.alias("name"), turn["content"].alias("content")
        )

    perspectives = _explode_perspectives(parts, cleaned_turns, turns_per_part)
    return perspectives.select(
        "conv_id",
        "part",
        "perspective",
        transform("turns", to_message).alias("messages"),
    )


def apply_chat_template(
    dialogues: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render and tokenize `messages`, adding `text`, `token_ids`, `loss_spans` and `loss_mask` columns.

    The loss covers the content and closing marker of each assistant turn. `loss_spans` holds zero-based, end-exclusive
    character ranges, and `loss_mask` holds one flag per token. Headers and content are encoded separately so that no
    token crosses a mask boundary. Special tokens other than the template's markers are encoded as ordinary text.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    markers = [
        marker
        for marker in (template.opening, template.closing)
        if tokenizer.token_to_id(marker) is not None
    ]
    tokenizer.add_tokens(markers)
    encoder = TextEncoder(partial(library_ids, tokenizer))

    def render_batch(dialogue_segments: pa.Array) -> Columns:
        # This setting is not serialized with the tokenizer, so it must be set on the executor.
        tokenizer.encode_special_tokens = True
        segment_offsets = list_offsets(dialogue_segments)
        texts, is_trained = dialogue_segments.flatten().flatten()
        is_trained = is_trained.to_numpy(zero_copy_only=False)
        char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        trained_indices = np.flatnonzero(is_trained)
        dialogue_starts = char_offsets[
            segment_offsets[offsets_to_group_ids(segment_offsets)[trained_indices]]
        ]
        span_bounds = [
            char_offsets[trained_indices] - dialogue_starts,
            char_offsets[trained_indices + 1] - dialogue_starts,
        ]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        ids = encoder(texts)
        token_offsets = list_offsets(ids)
        return [
            pc.binary_join(to_list_array(segment_offsets, texts), ""),
            to_list_array(trained_indices.searchsorted(segment_offsets), spans),
            to_list_array(token_offsets[segment_offsets], ids.flatten()),
            to_list_array(
                token_offsets[segment_offsets],
                np.repeat(is_trained, np.diff(token_offsets)),
            ),
        ]

    return with_arrow_columns(
        dialogues,
        [flatten(transform("messages", template.segments))],
        render_batch,
        _RENDERED_SCHEMA,
    )
