"""Multivariate anomaly scores that detect spending mixes unusual for a peer group, which single-metric flags miss."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from spendlens.functions.constants import collection_literal
from spendlens.schema import spend_of

SPEND_FEATURES = tuple(
    map(spend_of, ("office", "staffing", "accommodation", "travel", "other_costs"))
)
# Added to every variance to keep the covariance matrix invertible for constant categories and tiny groups.
_RIDGE_PENALTY = 1.0


def _fit_whitening(group: Row) -> dict[str, list]:
    """Return a group's `mean` and the whitening matrix (`axes`) that decorrelates its features to unit variance."""
    covariance = np.zeros((len(SPEND_FEATURES), len(SPEND_FEATURES)))
    covariance[np.triu_indices_from(covariance)] = group.covariances
    covariance += _RIDGE_PENALTY * np.eye(len(SPEND_FEATURES))
    # Decompose the correlation matrix to preserve precision when the categories differ greatly in scale.
    scale = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(scale, scale), UPLO="U"
    )
    stddevs = np.sqrt(eigenvalues.clip(_RIDGE_PENALTY / covariance.diagonal().max()))
    return {"mean": group.mean, "axes": ((eigenvectors / stddevs).T / scale).tolist()}


def with_anomaly_scores(records: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the squared Mahalanobis distance of the five spend features from the peer group mean.

    Null amounts are treated as 0.
    """
    amounts = [f"coalesce({field}, 0)" for field in SPEND_FEATURES]
    means = ", ".join(f"double(sum({amount})) / count(*)" for amount in amounts)
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(amounts, 2)
    )
    group_stats = records.groupBy("peer_group").agg(
        expr(f"array({means}) as mean"), expr(f"array({covariances}) as covariances")
    )
    models = collection_literal(
        {group.peer_group: _fit_whitening(group) for group in group_stats.collect()},
        "map<string,struct<mean array<double>, axes array<array<double>>>>",
    )

    indices = range(len(SPEND_FEATURES))
    deviations = {
        f"_deviation_{i}": expr(f"{amounts[i]} - _model.mean[{i}]") for i in indices
    }
    projections = (
        " + ".join(f"_model.axes[{axis}][{i}] * _deviation_{i}" for i in indices)
        for axis in indices
    )
    return (
        records.withColumn("_model", models[col("peer_group")])
        .withColumns(deviations)
        .withColumn(
            "anomaly_score",
            expr(" + ".join(f"pow({projection}, 2)" for projection in projections)),
        )
        .drop("_model", *deviations)
    )
