"""Drill down from a member to their latest record and its peer group, computed for all members at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    bitwise_not,
    col,
    desc,
    expr,
    inline,
    lit,
)

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import broadcast_if_small, lookup_join, salted_join
from spendlens.distributed.ordering import max_by_key, top_n_by_value, with_row_number
from spendlens.operators.features import PEER_GROUPS, peer_group_label
from spendlens.operators.flags import with_explanations
from spendlens.operators.peers import PEER_KEYS
from spendlens.operators.queue import queue_order
from spendlens.operators.windows import ALL, explode_windows, filter_by_window
from spendlens.schema import MEMBER_YEAR_KEYS

PROFILE_METRICS = (
    "total_spend",
    "overall_utilisation_pct",
    "travel_spend",
    "uncapped_spend_total",
)
PEER_LIST_COLUMNS = (
    "mp_name",
    "financial_year",
    "risk_priority",
    "risk_flag_count",
    *PROFILE_METRICS,
)
_WINDOW_PEER_KEYS = ("review_window", *PEER_KEYS)
_MEMBER_WINDOW_KEYS = ("mp_name", "review_window")


def _spend_sort_order() -> list[Column]:
    return [desc("total_spend"), asc("row_id")]


def _recency_sort_key() -> list[Column]:
    """Return a sort key whose maximum is a member's latest record: most recent year, then lowest `row_id`."""
    return [col("financial_year"), bitwise_not("row_id")]


def _compute_peer_ranks(records: DataFrame) -> DataFrame:
    """Return the latest record's `row_id`, with `peer_rank` and `peer_count`, per member and review window."""
    spends = explode_windows(
        records.select("row_id", *MEMBER_YEAR_KEYS, *PEER_KEYS, "total_spend")
    )
    ranked = with_row_number(
        spends, _WINDOW_PEER_KEYS, _spend_sort_order(), "place", "peer_count"
    ).filter("mp_name is not null")
    # With only eight peer groups, the best rank in each can be computed in the same aggregation as the latest record.
    best_rank_exprs = ", ".join(
        f"min(if(peer_group_no = {group_no}, place, null))"
        for group_no in range(len(PEER_GROUPS))
    )
    latest = max_by_key(
        ranked,
        _MEMBER_WINDOW_KEYS,
        _recency_sort_key(),
        expr(f"array({best_rank_exprs}) as best_places"),
    )
    return latest.selectExpr(
        *_MEMBER_WINDOW_KEYS,
        "row_id",
        "best_places[peer_group_no] as peer_rank",
        "peer_count",
    )


def build_member_profiles(flagged: DataFrame) -> DataFrame:
    """Return each member's latest record per review window, with their `peer_rank` by spend out of `peer_count`.

    The rank is that of the member's highest-spending record in the latest record's peer group.
    """
    return with_explanations(
        _compute_peer_ranks(flagged)
        .hint("merge")
        .join(flagged.drop("mp_name"), "row_id")
    ).select(
        *(
            "review_window",
            "mp_name",
            "row_id",
            "financial_year",
            "constituency",
            "peer_group",
            "risk_priority",
        ),
        *(*PROFILE_METRICS, "risk_explanations", "peer_rank", "peer_count"),
    )


def lookup_member_profiles(flagged: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a summary profile for each distinct request. Requests for an unknown name or window are dropped."""
    review_window_expr = (
        f"coalesce(nullif(review_window, ''), '{ALL}') as review_window"
    )
    distinct_requests = (
        requests.filter("mp_name is not null")
        .selectExpr("request_id", review_window_expr, "mp_name")
        .distinct()
    )
    requested_ranks = (
        _compute_peer_ranks(flagged)
        .hint("merge")
        .join(
            distinct_requests.select(*_MEMBER_WINDOW_KEYS).distinct(),
            list(_MEMBER_WINDOW_KEYS),
        )
    )
    display_columns = (
        "row_id",
        "financial_year",
        "peer_group",
        "risk_priority",
        "total_spend",
    )
    profiles = flagged.select(*display_columns).join(
        broadcast_if_small(checkpoint_with_stats(requested_ranks)), "row_id"
    )
    return salted_join(distinct_requests, profiles, _MEMBER_WINDOW_KEYS).select(
        *distinct_requests.columns, *display_columns, "peer_rank", "peer_count"
    )


def compare_members_to_peers(
    records: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Compare four metrics of each member's latest record with the averages for that record's peer group.

    `partition_keys` lists columns, such as the review window, that split the records into separate comparisons.
    """

    def build_metric_array(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(metric) for metric in PROFILE_METRICS)})"
        )

    named_records = records.filter("mp_name is not null").select(
        *partition_keys, *MEMBER_YEAR_KEYS, "row_id", *PEER_KEYS, *PROFILE_METRICS
    )
    latest = max_by_key(
        named_records, ["mp_name", *partition_keys], _recency_sort_key()
    )
    peer_averages = records.groupBy(*partition_keys, *PEER_KEYS).agg(
        build_metric_array("avg(double({}))").alias("peer_average")
    )
    metric_structs = arrays_zip(
        build_metric_array("'{}'").alias("metric"),
        build_metric_array("double({})").alias("member_value"),
        "peer_average",
    )
    return (
        lookup_join(
            latest,
            peer_averages,
            [*partition_keys, *PEER_KEYS],
            at_most=None if partition_keys else len(PEER_GROUPS),
        )
        .select(
            *partition_keys,
            "mp_name",
            "row_id",
            peer_group_label(),
            inline(metric_structs),
        )
        .select(
            *partition_keys,
            "mp_name",
            "metric",
            "row_id",
            "peer_group",
            "member_value",
            "peer_average",
        )
    )


def get_top_spenders(flagged: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top `limit` records by total spend per peer group and review window."""
    candidates = flagged.select("row_id", *PEER_KEYS, *PEER_LIST_COLUMNS)
    top_records = top_n_by_value(
        explode_windows(candidates), _WINDOW_PEER_KEYS, "total_spend", "row_id", limit
    )
    return top_records.select(
        "review_window", peer_group_label(), "place", "row_id", *PEER_LIST_COLUMNS
    )


def get_peer_cohort(
    flagged: DataFrame, member: str | None = None, review_window: str | None = ALL
) -> DataFrame:
    """Return a review window's records in the peer group of a member's latest record, ranked by spend.

    `member` defaults to the first named member in the review queue. An unknown member yields no rows.
    """
    records = filter_by_window(flagged, review_window)

    def get_first_value(df: DataFrame, order_by: list[Column], column: str) -> Column:
        return checkpoint(df.orderBy(*order_by).select(column).limit(1)).scalar()

    if member is None:
        selected_member = get_first_value(
            records.filter("mp_name is not null"), queue_order(), "mp_name"
        )
    else:
        selected_member = lit(member)
    is_selected = (col("mp_name") == selected_member).eqNullSafe(True)
    peer_group = get_first_value(
        records.filter(is_selected),
        [key.desc() for key in _recency_sort_key()],
        "peer_group",
    )
    cohort = records.filter(col("peer_group") == peer_group).select(
        "row_id", "peer_group", *PEER_LIST_COLUMNS
    )
    return with_row_number(cohort, [], _spend_sort_order(), "place").select(
        "row_id",
        "place",
        is_selected.alias("is_selected"),
        "peer_group",
        *PEER_LIST_COLUMNS,
    )
