"""Predict which records need follow-up, using logistic regression trained on past review decisions."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import broadcast_if_small
from spendlens.operators.calibration import get_latest_labels
from spendlens.operators.flags import FLAGS
from spendlens.operators.peers import SPEND_METRICS, ZSCORE_COLUMN_BY_METRIC
from spendlens.schema import (
    CAPPED_CATEGORIES,
    INDICATOR_FIELDS,
    SPEND_FIELDS,
    UTILISATION_FIELDS,
    utilisation_of,
)


def _clip_and_scale_sql(column: str, low: int, high: int, scale: int) -> str:
    return f"least(greatest(coalesce({column}, 0), {low}), {high}) / {scale}"


# Model features as SQL expressions. All are bounded and roughly unit scale, so one bad value cannot dominate the fit.
PREDICTORS = (
    *FLAGS,
    *INDICATOR_FIELDS,
    "risk_flag_count",
    *(
        _clip_and_scale_sql(ZSCORE_COLUMN_BY_METRIC[metric], -3, 3, 3)
        for metric in SPEND_METRICS
    ),
    *(
        _clip_and_scale_sql(utilisation, 0, 150, 100)
        for utilisation in UTILISATION_FIELDS
    ),
    *(
        _clip_and_scale_sql(share, 0, 50, 25)
        for share in ("travel_spend_share_pct", "uncapped_spend_share_pct")
    ),
    f"(greatest({', '.join(map(utilisation_of, CAPPED_CATEGORIES))}) > 100) is true",
    f"(least({', '.join(SPEND_FIELDS)}) < 0) is true",
    "overall_utilisation_pct is null",
)


def _fit_log_odds_sql(training: DataFrame) -> str:
    """Fit the model and return SQL for the log-odds of follow-up, which is constant unless both classes are present."""
    predictors = expr(
        f"array({', '.join(f'double({predictor})' for predictor in PREDICTORS)})"
    )
    examples = checkpoint(
        training.select(
            col("label").cast("double"), array_to_vector(predictors).alias("features")
        )
    )
    num_examples, num_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return f"double('{math.copysign(math.inf, num_positives - 0.5) if num_examples else 0}')"
    # Iteratively reweighted least squares converges in under ten passes, while gradient descent needs dozens. The L2
    # penalty approximates a standard normal prior on each weight, so it weakens as the training set grows.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=10 / num_examples, tol=1e-3
    ).fit(examples)
    terms = (
        f"{float(weight)!r}d * double({predictor})"
        for weight, predictor in zip(model.coefficients, PREDICTORS)
    )
    return " + ".join((f"{model.intercept!r}d", *terms))


def predict_follow_up(
    flagged: DataFrame, outcomes: DataFrame, test_from_year: str = "22_23"
) -> DataFrame:
    """Return each record's `probability` of needing follow-up, with its `label` and `data_split`.

    Labels from `test_from_year` onwards are held out as a test set to evaluate the model on unseen years.
    """
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("financial_year") >= test_from_year, "test")
        .otherwise("train")
    )
    labels = broadcast_if_small(checkpoint_with_stats(get_latest_labels(outcomes)))
    log_odds = _fit_log_odds_sql(
        flagged.join(labels, "row_id").filter(split == "train")
    )
    predictions = flagged.selectExpr(
        "row_id", "financial_year", f"1 / (1 + exp(-({log_odds}))) as probability"
    )
    return predictions.join(labels, "row_id", "left").select(
        "row_id", "label", split.alias("data_split"), "probability"
    )
