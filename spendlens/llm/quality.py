"""A document quality classifier, co-trained on a small labelled sample and all unlabelled documents.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", COLT 1998. One classifier uses
content features and another uses page metadata. In each round, both score every unlabelled document, and each is
refitted with the other's high-confidence pseudo-labels. Their log-odds are then calibrated on held-out labels and
combined to score all documents.

Documents are scored on two labels, and are suitable for training if they have `quality` and are not `toxic`. Only the
bounded training samples are collected to the driver; no text outside the labelled sample is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, lit, pmod, when, xxhash64

from spendlens.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from spendlens.llm.batches import (
    Columns,
    parse_arrow_schema,
    to_record_batch,
    iter_slices,
    with_arrow_columns,
)
from spendlens.llm.logistic import Logistic, sigmoid
from spendlens.llm.quality_views import VIEWS, Terms, build_views, view_input_columns
from spendlens.llm.words import buffer_to_binary_array, texts_to_buffer

# The value each label must have for a document to be suitable for training.
DESIRED_LABELS = {"quality": 1, "toxic": 0}

_CLASSIFIER_KEYS = list(product(DESIRED_LABELS, VIEWS))
_INPUT_COLUMNS = ("text", "size", "source_slot", "language_slot")
_HOLDOUT_CONDITION = "pmod(key, 4) = 0"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Each classifier is fitted on at most `max_labelled` labelled rows, plus about `pseudo_labels` more per round."""

    max_labelled: int = 20_000
    exchanges: int = 2
    pseudo_labels: int = 2_000
    confidence: float = 0.97
    terms_per_label: int = 160
    penalty: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per label and view, and a per-label model that combines the views."""

    vocabulary: np.ndarray
    classifiers: dict[tuple[str, str], Logistic]
    combiners: dict[str, Logistic]
    pseudo_labelled: dict[tuple[str, str], int]

    def probabilities(self, views: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each label, yield the combined probabilities followed by those of each view."""
        for label in DESIRED_LABELS:
            view_log_odds = _predict_view_log_odds(self.classifiers, label, views)
            yield sigmoid(self.combiners[label].log_odds(view_log_odds))
            yield from sigmoid(view_log_odds.T)


def _predict_view_log_odds(
    classifiers: dict[tuple[str, str], Logistic], label: str, views: list[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [classifiers[label, name].log_odds(view) for name, view in zip(VIEWS, views)]
    )


def _get_view_widths(vocabulary: np.ndarray) -> list[int]:
    return [
        view.shape[1]
        for view in build_views(vocabulary, pa.array([""]), *[pa.array([0])] * 3)
    ]


def _with_view_features(df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace the input columns with one binary column of packed features per view."""

    def pack_features(*inputs: pa.Array) -> Columns:
        views = [
            view.view(np.uint8)
            for view in map(np.ascontiguousarray, build_views(vocabulary, *inputs))
        ]
        return [
            buffer_to_binary_array(
                view.ravel(), np.arange(len(view) + 1) * view.shape[1]
            )
            for view in views
        ]

    return with_arrow_columns(
        df, _INPUT_COLUMNS, pack_features, ", ".join(f"{view} binary" for view in VIEWS)
    ).drop(*_INPUT_COLUMNS)


def _unpack_features(columns: list[pa.Array], widths: list[int]) -> list[np.ndarray]:
    return [
        texts_to_buffer(column)[0].view(np.float16).reshape(-1, width)
        for column, width in zip(columns, widths)
    ]


def _collect_sample(sample_df: DataFrame, widths: list[int]) -> dict[str, np.ndarray]:
    """Collect a bounded sample as NumPy arrays in deterministic row order, with NaN for missing labels."""
    table = sample_df.toArrow().sort_by("key")
    views = _unpack_features([table[view].combine_chunks() for view in VIEWS], widths)
    return {
        name: table[name].to_numpy() for name in table.column_names if name not in VIEWS
    } | dict(zip(VIEWS, views))


def _sample_labelled(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` labelled documents by a hash of `doc_id`, and deduplicate them by text."""
    matched_labels = labels.join(df.select("doc_id").distinct().hint("merge"), "doc_id")
    sampled_labels = checkpoint(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    sample_df = df.join(broadcast(sampled_labels), "doc_id")
    canonical_ids = (
        sample_df.groupBy("doc_id")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated_df = sample_df.join(
        broadcast(canonical_ids), ["doc_id", "key"]
    ).dropDuplicates(["key"])
    return checkpoint_to_parquet(deduplicated_df.drop("doc_id"))


def _select_terms_by_chi2(sample_df: DataFrame, terms_per_label: int) -> np.ndarray:
    """Return the sorted union of each label's top terms, ranked by a chi-squared test on term presence."""
    count_cols = [
        f"{label}_{value}" for label, value in product(DESIRED_LABELS, (0, 1))
    ]
    schema_ddl = "term long, " + ", ".join(f"{name} double" for name in count_cols)
    schema = parse_arrow_schema(schema_ddl)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            terms = Terms.of(chunk["text"])
            unique_hashes, inverse = np.unique(terms.hashes, return_inverse=True)
            counts = [
                np.bincount(
                    inverse, chunk[name].to_numpy()[terms.owners], len(unique_hashes)
                )
                for name in count_cols
            ]
            yield to_record_batch([unique_hashes, *counts], schema)

    indicator_exprs = [
        f"double({label} <=> {value}) as {label}_{value}"
        for label, value in product(DESIRED_LABELS, (0, 1))
    ]
    indicators_df = sample_df.selectExpr("text", *indicator_exprs)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    totals = indicators_df.agg(*sum_exprs).first()
    counts_df = (
        indicators_df.mapInArrow(count_terms, schema_ddl)
        .groupBy("term")
        .agg(*sum_exprs)
    )
    counts_df = checkpoint(counts_df.filter(f"greatest({', '.join(count_cols)}) >= 3"))
    selected_terms = set()
    for label in DESIRED_LABELS:
        neg_total = totals[f"{label}_0"]
        pos_total = totals[f"{label}_1"]
        if neg_total and pos_total:
            neg_count = col(f"{label}_0")
            pos_count = col(f"{label}_1")
            denominator = (neg_count + pos_count + 1) * (
                neg_total + pos_total + 1 - neg_count - pos_count
            )
            chi2_score = (
                F.pow(pos_count * neg_total - neg_count * pos_total, 2) / denominator
            )
            selected_terms.update(
                row.term
                for row in counts_df.orderBy(chi2_score.desc(), "term")
                .select("term")
                .take(terms_per_label)
            )
    return np.array(sorted(selected_terms), np.int64)


def _fit(
    labelled: dict[str, np.ndarray],
    pseudo_sample: dict[str, np.ndarray] | None,
    vocabulary: np.ndarray,
    penalty: float,
) -> QualityModel:
    """Fit each classifier on labels and the other view's pseudo-labels, then calibrate and combine on held-out rows."""
    classifiers = {}
    combiners = {}
    pseudo_label_counts = {}
    for label in DESIRED_LABELS:
        y_true = labelled[label].astype(float)
        train_mask, holdout_mask = (
            ~np.isnan(y_true) & (labelled["held_out"] == flag) for flag in (False, True)
        )
        for view, other_view in zip(VIEWS, reversed(VIEWS)):
            features = labelled[view][train_mask]
            targets = y_true[train_mask]
            if pseudo_sample:
                y_pseudo = pseudo_sample[f"{label}_{other_view}"].astype(float)
                pseudo_mask = ~np.isnan(y_pseudo)
                features = np.vstack([features, pseudo_sample[view][pseudo_mask]])
                targets = np.append(targets, y_pseudo[pseudo_mask])
            pseudo_label_counts[label, view] = len(targets) - int(train_mask.sum())
            classifier = Logistic.fit(features, targets, penalty)
            classifiers[label, view] = classifier.calibrated(
                labelled[view][holdout_mask], y_true[holdout_mask]
            )

        # Sum the views' log-odds as if independent, counting the prior once. Calibration corrects for correlation.
        prior_log_odds = np.log((np.sum(y_true == 1) + 1) / (np.sum(y_true == 0) + 1))
        view_log_odds = _predict_view_log_odds(
            classifiers, label, [labelled[view][holdout_mask] for view in VIEWS]
        )
        combiners[label] = Logistic(np.ones(len(VIEWS)), -prior_log_odds).calibrated(
            view_log_odds, y_true[holdout_mask]
        )
    return QualityModel(vocabulary, classifiers, combiners, pseudo_label_counts)


def _sample_pseudo_labels(
    pool_df: DataFrame,
    model: QualityModel,
    labelled: dict[str, np.ndarray],
    sample_size: int,
    min_confidence: float,
) -> DataFrame:
    """Score the whole unlabelled pool and sample about `sample_size` high-confidence predictions per classifier.

    Sampling is stratified to match the class proportions of the labelled sample. A classifier that is confident about
    only one class, such as one that has only learned an imbalanced base rate, therefore contributes no pseudo-labels.
    """
    widths = _get_view_widths(model.vocabulary)
    prediction_cols = [f"{label}_{view}" for label, view in _CLASSIFIER_KEYS]

    def predict_labels(*packed_features: pa.Array) -> Columns:
        views = dict(zip(VIEWS, _unpack_features(packed_features, widths)))
        probs = [
            sigmoid(model.classifiers[label, view].log_odds(views[view]))
            for label, view in _CLASSIFIER_KEYS
        ]
        return [
            pa.array(prob.round(), mask=np.maximum(prob, 1 - prob) < min_confidence)
            for prob in probs
        ]

    predictions_df = checkpoint(
        with_arrow_columns(
            pool_df,
            VIEWS,
            predict_labels,
            ", ".join(f"{name} int" for name in prediction_cols),
        ).drop(*VIEWS)
    )
    confident_counts = predictions_df.selectExpr(
        *(
            f"array(count_if({name} = 0), count_if({name} = 1))"
            for name in prediction_cols
        )
    ).first()
    sampled_cols = []
    for (label, _), name, available_counts in zip(
        _CLASSIFIER_KEYS, prediction_cols, confident_counts
    ):
        class_counts = np.array(
            [np.sum(labelled[label] == value) + 1 for value in (0, 1)], float
        )
        target_counts = class_counts * min(
            sample_size / class_counts.sum(), *(available_counts / class_counts)
        )
        neg_fraction, pos_fraction = (
            target_counts / np.maximum(available_counts, 1)
        ).tolist()
        fraction = when(col(name) == 1, pos_fraction).otherwise(neg_fraction)
        sampled_cols.append(
            when(
                pmod(xxhash64("key"), lit(1 << 52)) < fraction * (1 << 52), col(name)
            ).alias(name)
        )
    sampled_df = predictions_df.select("key", *sampled_cols).filter(
        reduce(or_, (col(name).isNotNull() for name in prediction_cols))
    )
    return pool_df.join(
        broadcast(sampled_df.orderBy("key").limit(len(prediction_cols) * sample_size)),
        "key",
    )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a model on `docs` with `doc_id`, `text`, `lang`, `source` and `n_chars`, using `labels` for a subset.

    Labels are 0 or 1. Null labels, conflicting labels for the same document and labels without a matching document are
    ignored. A label with no examples gives every document a score of 0.5, which rejects none at the default threshold.
    """
    inputs = [
        column.alias(name) for column, name in zip(view_input_columns(), _INPUT_COLUMNS)
    ]
    inputs_df = docs.select("doc_id", xxhash64("text").alias("key"), *inputs)
    consensus_exprs = [
        when((F.min(name) == F.max(name)) & F.min(name).isin(0, 1), F.min(name)).alias(
            name
        )
        for name in DESIRED_LABELS
    ]
    labels = (
        labels.groupBy("doc_id")
        .agg(*consensus_exprs)
        .dropna("all", subset=list(DESIRED_LABELS))
    )

    sample_df = _sample_labelled(inputs_df, labels, config.max_labelled).withColumn(
        "held_out", expr(_HOLDOUT_CONDITION)
    )
    vocabulary = _select_terms_by_chi2(
        sample_df.filter("not held_out"), config.terms_per_label
    )
    widths = _get_view_widths(vocabulary)
    labelled = _collect_sample(_with_view_features(sample_df, vocabulary), widths)
    model = _fit(labelled, None, vocabulary, config.penalty)
    if not config.exchanges:
        return model

    unlabelled_df = inputs_df.drop("doc_id").join(
        broadcast(sample_df.select("key")), "key", "left_anti"
    )
    features_df = _with_view_features(unlabelled_df, vocabulary).drop("key").distinct()
    pool_df = checkpoint_to_parquet(features_df.withColumn("key", xxhash64(*VIEWS)))
    for round_num in range(1, config.exchanges + 1):
        pseudo_labelled_df = _sample_pseudo_labels(
            pool_df,
            model,
            labelled,
            round_num * config.pseudo_labels,
            config.confidence,
        )
        model = _fit(
            labelled,
            _collect_sample(pseudo_labelled_df, widths),
            vocabulary,
            config.penalty,
        )
    return model


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the `quality_score` and `toxic_score` probabilities, the per-view probabilities, and a `keep` flag.

    `keep` is true if every label has its desired value with a probability of at least `threshold`. Every row is scored:
    null text is treated as empty, a null size defaults to the text length, and a null source or language is a separate
    category.
    """
    score_suffixes = ("score", *(f"by_{view}" for view in VIEWS))
    output_schema = ", ".join(
        f"{label}_{suffix} double"
        for label, suffix in product(DESIRED_LABELS, score_suffixes)
    )
    scored_df = with_arrow_columns(
        docs,
        view_input_columns(),
        lambda *inputs: list(
            model.probabilities(build_views(model.vocabulary, *inputs))
        ),
        output_schema,
    )
    desired_probs = [
        col(f"{label}_score") if value else 1 - col(f"{label}_score")
        for label, value in DESIRED_LABELS.items()
    ]
    return scored_df.withColumn("keep", least(*desired_probs) >= threshold)
