"""Tests for language identification: held-out accuracy and each signal in isolation. Pages defined here are synthetic."""

import re

import pytest
from pyspark.sql.functions import expr

from spendlens.llm import queries
from spendlens.llm.language_id import identify_languages, train_trigram_model
from tests.llm.corpus import collect_by_id, read_sample_rows

ENGLISH_TEXT = (
    "the weather was nothing they thought worth writing about with their friends"
)
GERMAN_TEXT = (
    "das wetter war nicht schön und sie schrieben keinen einzigen brief darüber"
)
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH_TEXT, "en"),
        (GERMAN_TEXT, " DE "),
        (None, "en"),
        ("unlabelled", None),
    ]
    return train_trigram_model(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy_from_text_alone(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = docs_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id page_id", "string(null) url", "text html", "lang"
    )
    predictions_df = identify_languages(
        held_out_df, train_trigram_model(docs_df.filter("doc_id % 3 != 0"))
    ).join(held_out_df, "page_id")
    assert predictions_df.agg(expr("avg(int(language = lang))")).first()[0] >= 0.97


def test_accuracy_on_sample_pages(spark, sample_dir):
    rows = collect_by_id(queries.page_languages(spark, sample_dir), "page_id")
    pages = read_sample_rows(sample_dir, "pages")
    is_correct = [
        rows[page["page_id"]].language == re.search('lang="(..)"', page["html"])[1]
        for page in pages
    ]
    assert len(rows) == len(pages) and sum(is_correct) >= 0.98 * len(pages)


def test_each_signal_determines_language_when_others_are_missing(
    spark, at_scale, model
):
    cases = [
        (
            "http://a.example/",
            f'<html lang="de"><nav>{GERMAN_TEXT * 3}</nav><script>{GERMAN_TEXT * 3}</script>{ENGLISH_TEXT}',
            "en",
        ),
        ("http://b.test/", "<HTML class=x LANG='de-AT'><p>123", "de"),
        (
            "http://c.invalid/",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        ("https://new.example.at:8080/x", "", "de"),
        ("http://user@Shop.Laden.com/empty", None, "de"),
        ("http://new.laden.com/", '<html lang="xx">', "de"),
        ("http://english.laden.com/", "", "en"),
        ("http://10.0.0.1/", f"<!-- unclosed {GERMAN_TEXT}", "en"),
        ("not an address", GERMAN_TEXT * 20_000 + "&#" + "9" * 5_000, "de"),
        (None, None, "en"),
    ]
    background_pages = [("http://shop.laden.com/", GERMAN_TEXT)] * 20 + [
        ("http://english.laden.com/", ENGLISH_TEXT)
    ] * 6
    background_pages += [("http://big.com/", ENGLISH_TEXT)] * 60
    pages = [
        (page_id, *page[:2]) for page_id, page in enumerate(cases + background_pages)
    ]
    pages = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
        "*", "1 as host", "2 as votes", "3 as language"
    )
    rows = collect_by_id(identify_languages(pages, model), "page_id")
    assert [rows[page_id].language for page_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert (rows[4].host, rows[0].declared_language, rows[9].text_language) == (
        "shop.laden.com",
        "de",
        None,
    )


def test_smoothed_priors_match_hand_computed_values(spark, model):
    pages = [
        (1, "http://a.test/", GERMAN_TEXT),
        (1, "http://a.test/", GERMAN_TEXT),
        (2, "http://a.test/", ""),
        (3, None, ""),
    ]
    rows = (
        identify_languages(spark.createDataFrame(pages, PAGES_SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    global_prior = (2 + 1) / (2 + 2)
    assert [row.probability for row in rows] == pytest.approx(
        [1, 1, (2 + 5 * global_prior) / (2 + 5), global_prior]
    )


def test_handles_ties_and_empty_input(spark, model):
    blank_page_df = spark.createDataFrame([(1, None, None)], PAGES_SCHEMA)
    assert identify_languages(blank_page_df, model).first()[:3] == (1, "de", 0.5)
    assert identify_languages(blank_page_df.limit(0), model).collect() == []
    untrained_model = train_trigram_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert identify_languages(blank_page_df, untrained_model).first().language == "und"
