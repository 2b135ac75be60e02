"""Exact edit-distance joins that use blocking to avoid an all-pairs comparison.

If a string is split into k + 1 segments, k edits must leave one segment intact and near its original position (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only strings that share such a segment form a block and are compared.
If a frequent segment, such as a first name, creates an oversized block, the segment is removed and the remainder is
split recursively.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import lookup_join

# Blocks that need more comparisons than this are split again.
MAX_BLOCK_PAIRS = 2_500


def _explode_length_gaps(
    df: DataFrame, scope: Sequence[str], name: str, gaps: Sequence[int]
) -> DataFrame:
    """Pack each row into a struct and emit it once per `gap`, its text length minus that of a potential match."""
    return df.selectExpr(
        f"struct(*) as {name}",
        f"xxhash64({', '.join(scope) or 0}) as block",
        "text as rest",
        f"explode(array({', '.join(map(str, gaps))})) as gap",
    )


def _split_into_segments(
    df: DataFrame, max_distance: int, *, shifting: bool
) -> DataFrame:
    """Emit each row once per segment, with a new `block` key and that segment removed from `rest`.

    Segment boundaries come from the first side's text. Segment i only needs to be probed at positions with at most
    i edits before it and the remaining edits after it. With `shifting`, all of those positions are generated.
    """
    num_segments = max_distance + 1
    min_shift = f"greatest(-piece, gap - {max_distance} + piece)"
    max_shift = f"least(piece, gap + {max_distance} - piece)"
    passthrough_cols = [
        column for column in df.columns if column not in ("block", "rest")
    ]
    return (
        df.selectExpr(
            "*",
            "length(rest) - gap as width",
            f"explode(sequence(0, {max_distance})) as piece",
        )
        .selectExpr(
            "*",
            (
                f"explode(sequence({min_shift}, {max_shift})) as shift"
                if shifting
                else "0 as shift"
            ),
        )
        .selectExpr(
            "*",
            f"int(width * piece div {num_segments} + shift) as start",
            f"int(width * (piece + 1) div {num_segments} + shift) as stop",
        )
        .filter("width >= 0 and start >= 0 and stop <= length(rest)")
        .selectExpr(
            *passthrough_cols,
            "xxhash64(block, width, piece, substr(rest, start + 1, stop - start)) as block",
            "concat(left(rest, start), substr(rest, stop + 1)) as rest",
        )
    )


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return blocks too large to compare directly. `again` flags those with rows on both sides for another split.

    Fully splitting a string can multiply its rows by nearly its length squared, so long strings get a higher threshold.
    """
    combined_df = left.selectExpr("block", "length(rest) as width").unionByName(
        right.select("block"), True
    )
    return (
        combined_df.groupBy("block")
        .agg(
            expr("count(width) as firsts"),
            expr("count_if(width is null) as seconds"),
            expr("max(width) as width"),
        )
        .filter(
            f"double(greatest(firsts, 1)) * greatest(seconds, 1) > greatest({MAX_BLOCK_PAIRS}, pow(width, 2))"
        )
        .selectExpr("block", "width", "firsts > 0 and seconds > 0 as again")
        .filter(f"not again or width > {max_distance}")
        .drop("width")
    )


def _find_matching_pairs(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    scope: Sequence[str],
    gaps: Sequence[int],
) -> DataFrame:
    """Return matching `first` and `second` structs with their `distance`. The result may contain duplicates."""
    left, right = _explode_length_gaps(left, scope, "first", [0]), _explode_length_gaps(
        right, scope, "second", gaps
    )
    candidates = []
    while True:
        left, right = _split_into_segments(
            left, max_distance, shifting=False
        ), _split_into_segments(right, max_distance, shifting=True)
        oversized_blocks = checkpoint_with_stats(
            _find_oversized_blocks(left, right, max_distance)
        )
        if not oversized_blocks.row_count:
            candidates.append((left, right))
            break
        flagged_dfs = [
            lookup_join(df, oversized_blocks, ["block"], "left") for df in (left, right)
        ]
        candidates.append([df.filter("again is null") for df in flagged_dfs])
        left, right = (
            checkpoint(df.filter("again").drop("again").distinct())
            for df in flagged_dfs
        )
    left_candidates, right_candidates = (
        reduce(DataFrame.union, (df.select("block", name) for df in dfs))
        for name, dfs in zip(("first", "second"), zip(*candidates))
    )
    scope_predicate = "".join(
        f" and first.{column} <=> second.{column}" for column in scope
    )
    return (
        left_candidates.join(right_candidates.hint("merge"), "block")
        .selectExpr(
            "first",
            "second",
            f"levenshtein(first.text, second.text, {max_distance}) as distance",
        )
        .filter(f"distance >= 0{scope_predicate}")
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal `scope` columns and `text` within `max_distance` edits, as `first` and `second` structs."""
    return _find_matching_pairs(
        left, right, max_distance, scope, range(-max_distance, max_distance + 1)
    ).distinct()


def close_pairs(
    df: DataFrame, max_distance: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Self-join distinct rows like `edit_distance_join`, returning each pair once with the smaller as `first`."""
    pairs = _find_matching_pairs(
        df, df, max_distance, scope, range(max_distance + 1)
    ).filter("first != second")
    return pairs.selectExpr(
        "least(first, second) as first", "greatest(first, second) as second", "distance"
    ).distinct()
