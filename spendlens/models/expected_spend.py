"""Estimate a record's expected spend from its budget and indicator fields using least-squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, when

from spendlens.functions.constants import collection_literal
from spendlens.operators.peers import population_stddev
from spendlens.schema import INDICATOR_FIELDS

USABLE_RECORD_CONDITION = "total_spend is not null and total_budget > 0"


def _solve_least_squares(group_stats: Sequence[Row]) -> tuple[list[float], float]:
    """Return the fitted spend at each group's mean budget, and the budget coefficient.

    The indicators are constant within a peer group, so the total squared error decomposes into two terms per
    group, one for its means and one for its within-group slope. That leaves at most sixteen equations, which
    `lstsq` solves even if a feature is constant or collinear.
    """
    size, mean_budget, mean_spend, budget_stddev, covariance = (
        np.array([group[name] for group in group_stats], dtype=float)
        for name in ("size", "budget", "spend", "spread", "covariance")
    )
    group_weights = np.sqrt(size)
    relative_budget = mean_budget - mean_budget[np.argmax(size)]
    scale = max(np.abs(relative_budget).max(), budget_stddev.max()) or 1.0
    group_features = [
        [1, *(group[name] for name in INDICATOR_FIELDS)] for group in group_stats
    ]
    between_design = np.column_stack([relative_budget / scale, group_features])
    within_design = np.zeros_like(between_design)
    within_design[:, 0] = budget_stddev / scale
    within_targets = np.divide(
        covariance,
        budget_stddev,
        out=np.zeros_like(budget_stddev),
        where=budget_stddev > 0,
    )

    weights = np.concatenate([group_weights, group_weights])
    design = np.vstack([between_design, within_design]) * weights[:, None]
    coefficients = np.linalg.lstsq(
        design, np.concatenate([mean_spend, within_targets]) * weights, rcond=1e-12
    )[0]
    return (between_design @ coefficients).tolist(), float(coefficients[0] / scale)


def with_expected_spend(
    records: DataFrame, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add `expected_spend`, from regressing total spend on total budget and the three indicators, and `spend_ratio`.

    Both are null for records without a total spend or a positive total budget, which are also excluded from the fit.
    The model is fitted on `fit_on`, which defaults to `records`.
    """
    group_stats = (
        (records if fit_on is None else fit_on)
        .filter(USABLE_RECORD_CONDITION)
        .groupBy("peer_group", *INDICATOR_FIELDS)
        .agg(
            expr("count(*) as size"),
            expr(
                "min(total_budget) + double(sum(total_budget) - count(*) * min(total_budget)) / count(*) as budget"
            ),
            expr("double(sum(total_spend)) / count(*) as spend"),
            population_stddev("total_budget").alias("spread"),
            expr("covar_pop(total_budget, total_spend) as covariance"),
        )
        .collect()
    )
    group_stats.sort()
    fitted, slope = _solve_least_squares(group_stats) if group_stats else ([], 0.0)
    group_fits = {
        group.peer_group: {"budget": group.budget, "spend": spend}
        for group, spend in zip(group_stats, fitted)
    }
    group_fit = collection_literal(
        group_fits, "map<string,struct<budget double, spend double>>"
    )[col("peer_group")]
    expected = when(
        expr(USABLE_RECORD_CONDITION),
        group_fit["spend"] + slope * (col("total_budget") - group_fit["budget"]),
    )
    return records.withColumn("expected_spend", expected).withColumn(
        "spend_ratio",
        expr("if(expected_spend > 0, total_spend / expected_spend, null)"),
    )
