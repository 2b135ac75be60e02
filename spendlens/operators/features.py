"""Row-level features: totals, entitlement indicators, peer group and ratios. None of these requires a shuffle."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from spendlens.functions.constants import collection_literal
from spendlens.functions.money import percentage, sum_non_null
from spendlens.functions.text import identifier
from spendlens.schema import (
    BUDGET_FIELDS,
    CAPPED_CATEGORIES,
    MONEY_TYPE,
    MONEY_FIELDS,
    REMAINING_FIELDS,
    SPEND_FIELDS,
    UNCAPPED_CATEGORIES,
    budget_of,
    remaining_of,
    spend_of,
    utilisation_of,
)

# The three dimensions that define a peer group, each mapped to (indicator column, label if true, label if false).
PEER_GROUP_DIMENSIONS = {
    "mp_status_group": ("has_startup_budget", "new_mp", "returning_mp"),
    "location_group": ("is_london_group", "london", "non_london"),
    "accommodation_group": (
        "has_accommodation_budget",
        "with_accommodation",
        "without_accommodation",
    ),
}
PEER_GROUPS = tuple(
    "|".join(labels)
    for labels in product(
        *(dimension[1:] for dimension in PEER_GROUP_DIMENSIONS.values())
    )
)

# The default pattern matches any mention in a budget reason, including 'Non-London'.
LONDON_PATTERN = "(?i)london"
# The stricter pattern requires a whole-word match with no preceding negation in the same clause.
LONDON_WORD_PATTERN = r"(?i)\blondon\b"
_NEGATION_PATTERN = r"\b(?:no|non|not|never|outside|outwith|beyond|except|excluding)\b"
_CLAUSE_DELIMITERS = r".,;:()\n"
NON_NEGATED_LONDON_PATTERN = rf"(?i)(?:\A|[{_CLAUSE_DELIMITERS}])(?:(?!{_NEGATION_PATTERN})[^{_CLAUSE_DELIMITERS}])*?{LONDON_WORD_PATTERN}"


def with_all_money_fields(records: DataFrame) -> DataFrame:
    """Add any missing money fields as null columns."""
    existing_columns = set(records.columns)
    missing_exprs = [
        f"cast(null as {MONEY_TYPE}) as {field}"
        for field in MONEY_FIELDS
        if field not in existing_columns
    ]
    return records.selectExpr("*", *missing_exprs) if missing_exprs else records


def with_totals(records: DataFrame) -> DataFrame:
    """Add the four totals. The published total spend, if present, takes precedence over the sum of the categories."""
    existing_columns = set(records.columns)

    def sum_fields(fields: Sequence[str]) -> Column:
        return sum_non_null([field for field in fields if field in existing_columns])

    return records.withColumns(
        {
            "total_spend": coalesce(
                sum_fields(["overall_total_spend"]), sum_fields(SPEND_FIELDS)
            ),
            "total_budget": sum_fields(BUDGET_FIELDS),
            "total_remaining_budget": sum_fields(REMAINING_FIELDS),
            "uncapped_spend_total": sum_fields(
                [spend_of(category) for category in UNCAPPED_CATEGORIES]
            ),
        }
    )


def budget_minus_spend(category: str) -> Column:
    """Compute a category's remaining budget from its budget and spend columns."""
    return expr(f"cast({budget_of(category)} - {spend_of(category)} as {MONEY_TYPE})")


def with_derived_remaining(records: DataFrame) -> DataFrame:
    """Fill missing remaining budgets with budget minus spend, and count the filled values in `derived_count`."""
    existing_columns = set(records.columns)
    filled_columns = {}
    derived_count = lit(0).cast("long")
    for category in CAPPED_CATEGORIES:
        if {
            budget_of(category),
            spend_of(category),
            remaining_of(category),
        } <= existing_columns:
            published = col(remaining_of(category))
            derived = budget_minus_spend(category)
            filled_columns[remaining_of(category)] = coalesce(published, derived)
            derived_count += (published.isNull() & derived.isNotNull()).cast("long")
    return records.withColumns({**filled_columns, "derived_count": derived_count})


def with_indicators(
    records: DataFrame,
    london_pattern: str = LONDON_PATTERN,
    reasons: Sequence[str] | None = None,
) -> DataFrame:
    """Add the three entitlement indicators. Null values and missing columns are treated as false.

    `london_pattern` is matched against the `reasons` columns, which default to all budget reason columns.
    """
    existing_columns = records.columns

    def any_positive(*fields: str) -> Column:
        condition = " or ".join(
            f"{field} > 0" for field in fields if field in existing_columns
        )
        return expr(f"coalesce({condition or 'false'}, false)")

    reasons = reasons or [
        column for column in existing_columns if column.endswith("_budget_reason")
    ]
    search_columns = [
        identifier(column) for column in reasons if column in existing_columns
    ]
    return records.withColumns(
        {
            "has_accommodation_budget": any_positive("accommodation_budget"),
            "has_startup_budget": any_positive("startup_budget", "startup_spend"),
            "is_london_group": concat_ws(" ", *search_columns).rlike(london_pattern),
        }
    )


def peer_group_label() -> Column:
    """Look up the `peer_group` label for `peer_group_no`."""
    return collection_literal(PEER_GROUPS, "array<string>")[col("peer_group_no")].alias(
        "peer_group"
    )


def with_peer_groups(records: DataFrame) -> DataFrame:
    """Derive the three dimension labels from the indicators, and add the combined `peer_group`.

    `peer_group_no` is the group's index in `PEER_GROUPS`, and is much cheaper than the label to hash, sort and shuffle.
    """
    labels = {
        name: expr(f"if({indicator}, '{true_label}', '{false_label}')")
        for name, (indicator, true_label, false_label) in PEER_GROUP_DIMENSIONS.items()
    }
    group_no_sql = " + ".join(
        f"if({dimension[0]}, 0, {weight})"
        for dimension, weight in zip(PEER_GROUP_DIMENSIONS.values(), (4, 2, 1))
    )
    return records.withColumns(
        {**labels, "peer_group_no": expr(group_no_sql)}
    ).withColumn("peer_group", peer_group_label())


def with_ratios(records: DataFrame) -> DataFrame:
    """Add spend as a percentage of budget, by category and overall, and the travel and uncapped shares of total spend."""
    utilisation_columns = {
        utilisation_of(category): percentage(spend_of(category), budget_of(category))
        for category in CAPPED_CATEGORIES
    }
    return with_all_money_fields(records).withColumns(
        {
            **utilisation_columns,
            "overall_utilisation_pct": percentage("total_spend", "total_budget"),
            "travel_spend_share_pct": percentage("travel_spend", "total_spend"),
            "uncapped_spend_share_pct": percentage(
                "uncapped_spend_total", "total_spend"
            ),
        }
    )


def with_totals_and_indicators(ledger: DataFrame) -> DataFrame:
    """Add the totals and indicators that cleaning would produce to records whose amounts are already numeric."""
    return with_indicators(with_totals(ledger))


def with_features(cleaned: DataFrame) -> DataFrame:
    """Prepare cleaned records for scoring by adding the peer group and ratios."""
    # Travel spend is ranked and reported alongside the totals, so cast it to the same type.
    return with_ratios(with_peer_groups(cleaned)).withColumn(
        "travel_spend", expr(f"cast(travel_spend as {MONEY_TYPE})")
    )


def build_ledger_features(ledger: DataFrame) -> DataFrame:
    """Build the scoring features for records whose amounts are already numeric."""
    return with_features(with_totals_and_indicators(ledger))
