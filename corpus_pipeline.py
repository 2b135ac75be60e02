"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages except the
last return the columns of `documents`. Extra columns are dropped, null text is treated as empty, and an empty input
produces an empty output. This module belongs to `spendlens.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.llm import bpe
from spendlens.llm.batches import with_small_batch_size
from spendlens.llm.decontamination import with_leaks
from spendlens.llm.quality import co_train, with_quality_scores
from spendlens.llm.queries import WORD_TOKENIZER
from spendlens.llm.simhash import drop_near_duplicates
from spendlens.llm.substring_dedup import remove_repeated_passages
from spendlens.llm.tokenizing import resolve_tokenizer_path
from spendlens.sources.filesystem import join_path
from spendlens.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return with_small_batch_size(docs.select(*DOCUMENT_COLUMNS))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier co-trained on them and their labels. Keeps all if there are no labels."""
    docs = _select_document_columns(docs)
    model = co_train(docs, read_table(spark, sf_dir, "labels"))
    return with_quality_scores(docs, model).filter("keep").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span, recompute `n_chars`, and drop documents whose words were all removed."""
    deduped_df = remove_repeated_passages(_select_document_columns(docs), window=35)
    filtered_df = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    return filtered_df.withColumn(
        "n_chars", expr("if(n_removed = 0, n_chars, length(text))")
    ).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    flagged_df = with_leaks(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("size(leaks) = 0").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and add a SHA-256 digest of the decoded text for round-trip verification."""
    return bpe.encode(
        _select_document_columns(docs),
        resolve_tokenizer_path(WORD_TOKENIZER),
        and_decode=True,
    ).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as a new Parquet table under `output_dir`."""
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(base_dir, name))
        docs = spark.read.parquet(join_path(base_dir, name))
    return docs
