"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spendlens.llm import queries
from spendlens.llm.logistic import Logistic, sigmoid
from spendlens.llm.quality import CoTrainingConfig, co_train, with_quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [
        spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return co_train(
        docs_df, labels_df.where("doc_id % 3 != 0"), CoTrainingConfig(pseudo_labels=500)
    )


def test_held_out_accuracy_and_calibration(tables, model):
    docs_df, labels_df = tables
    scored_pdf = (
        with_quality_scores(
            docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
        )
        .drop("text")
        .toPandas()
    )
    should_keep = (scored_pdf.quality == 1) & (scored_pdf.toxic == 0)
    assert scored_pdf.keep[should_keep].mean() >= 0.99
    assert scored_pdf.keep[~should_keep].mean() <= 0.05
    for column in ("quality_score", "quality_by_content", "quality_by_metadata"):
        assert ((scored_pdf[column] >= 0.5) == scored_pdf.quality).mean() >= 0.97
        assert scored_pdf[column].mean() == pytest.approx(
            scored_pdf.quality.mean(), abs=0.02
        )


def test_views_exchange_pseudo_labels_only_for_targets_they_can_predict(model):
    assert (
        model.pseudo_labelled["quality", "content"] > 500
        and model.pseudo_labelled["quality", "metadata"] > 500
    )
    assert model.pseudo_labelled["toxic", "content"] == 0


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(0, 200_000)]
    docs_df = documents(
        spark, texts, keep="clash", quality_score="clash", size="kept"
    ).withColumns(
        dict.fromkeys(["lang", "source"], expr("string(null)"))
        | {"n_chars": expr("if(doc_id = 1, -5, null)")}
    )
    rows = collect_by_id(with_quality_scores(docs_df, model))
    assert all(
        0 <= row.quality_score <= 1 and type(row.keep) is bool and row.size == "kept"
        for row in rows.values()
    )
    assert len(rows) == len(texts) and rows[0].quality_score == pytest.approx(
        rows[1].quality_score
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_keeps_all_documents_without_valid_labels(spark, texts):
    doc_ids = [None, *range(10)] * (len(texts) // 11)
    docs_df = documents(
        spark, texts, doc_ids, lang="en", source="s", n_chars=1, key="clash"
    )
    invalid_labels = [
        (1, 0, 1),
        (1, 1, 0),
        (2, None, None),
        (3, 7, 7),
        (999, 0, 1),
        (None, 0, 1),
    ]
    labels_df = spark.createDataFrame(invalid_labels, LABELS_SCHEMA)
    scored_df = with_quality_scores(
        docs_df, co_train(docs_df, labels_df, CoTrainingConfig(exchanges=1))
    )
    assert scored_df.select("keep", "quality_score", "toxic_score").collect() == [
        (True, 0.5, 0.5)
    ] * len(texts)


def test_scores_every_sample_document(spark, sample_dir):
    rows = collect_by_id(queries.document_quality(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels")
    clean_keep_flags = [
        rows[label["doc_id"]].keep
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    assert (
        len(rows) == len(read_sample_rows(sample_dir, "documents"))
        and np.mean(clean_keep_flags) >= 0.98
    )


def test_logistic_regression_recovers_weights_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 1, (20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [2, -1] - 3)).astype(float)
    overconfident_model = Logistic(np.array([10.0, -5.0]), 0.0)
    for fitted_model in (
        Logistic.fit(features, labels, 0.1),
        overconfident_model.calibrated(features, labels),
    ):
        assert [*fitted_model.weights, fitted_model.bias] == pytest.approx(
            [2, -1, -3], abs=0.2
        )
