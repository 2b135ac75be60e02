"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm.queries import WORD_TOKENIZER
from spendlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import collect_by_id, generate_text, read_sample_rows


def run_corpus_pipeline(spark, sample_dir, work_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet").append(
            pa.field("keep", pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            work_dir / f"{name}.parquet",
        )
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    return [
        spark.read.parquet(str(work_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_removes_duplicates_and_contamination_and_keeps_other_documents(
    spark, sample_dir, tmp_path
):
    passage = generate_text(1, 60)
    item = generate_text(2, 20)
    texts = [
        generate_text(3, 3_000),
        generate_text(3, 3_000),
        generate_text(3, 3_000) + " more",
        f"{generate_text(4, 300)} {passage}",
    ]
    texts += [
        f"{passage} {generate_text(5, 300)}",
        passage,
        f"{generate_text(6, 100)} {item}",
        None,
        "",
        generate_text(7, 100_000),
    ]
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]
    benchmark = [{"item_id": 0, "text": item}]
    *stage_dfs, tokens_df = run_corpus_pipeline(
        spark, sample_dir, tmp_path, documents=docs + docs[:1], benchmark=benchmark
    )

    assert all(
        tuple(stage_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for stage_df in stage_dfs
    )
    assert [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    ] == [
        [0, *range(10)],
        [0, 3, 4, 5, 6, 7, 9],
        [0, 3, 4, 6, 7, 9],
        [0, 3, 4, 7, 9],
    ]
    expected_texts = {
        0: texts[0],
        3: generate_text(4, 300) + " ",
        4: generate_text(5, 300),
        7: "",
        9: texts[9],
    }
    assert {
        row.doc_id: (row.text or "", row.n_chars) for row in stage_dfs[-1].collect()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert {row.doc_id: row.token_ids for row in tokens_df.collect()} == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }


def test_quality_stage_drops_low_quality_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    retained_rows = collect_by_id(
        corpus_pipeline.filter_by_quality(spark, docs_df, sample_dir)
    )
    low_quality_retained = [
        label["doc_id"] in retained_rows
        for label in read_sample_rows(sample_dir, "labels")
        if not label["quality"]
    ]
    assert (
        sum(low_quality_retained) <= 0.05 * len(low_quality_retained)
        and len(retained_rows) > 700
    )


def test_handles_empty_input(spark, sample_dir, tmp_path):
    assert all(
        stage_df.isEmpty()
        for stage_df in run_corpus_pipeline(spark, sample_dir, tmp_path)
    )
