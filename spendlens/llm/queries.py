"""Queries that run each operator on a full table. Each takes a session and a directory of `<table>.parquet` tables."""

import hashlib
import zlib
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, sha2, size, trim

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.llm import bpe
from spendlens.llm.batches import (
    Columns,
    with_small_batch_size,
    list_offsets,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.chat import apply_chat_template, rotate_perspectives
from spendlens.llm.decontamination import with_leaks
from spendlens.llm.language_id import identify_languages, train_trigram_model
from spendlens.llm.licenses import scan_licenses
from spendlens.llm.quality import co_train, with_quality_scores
from spendlens.llm.simhash import find_near_duplicate_groups
from spendlens.llm.substring_dedup import remove_repeated_passages
from spendlens.llm.token_store import write_token_store
from spendlens.llm.tokenizing import resolve_tokenizer_path
from spendlens.llm.top_k_search import quantize, top_k
from spendlens.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [with_small_batch_size(read_table(spark, data_dir, name)) for name in names]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_tables(spark, data_dir, "documents")[0]


def _with_ids_digest(
    df: DataFrame, digest_fn: Callable[[memoryview], str | int], digest_ddl: str
) -> DataFrame:
    """Add a digest of `token_ids`, serialized as little-endian uint32, and the token count `n_tokens`."""

    def compute_digests(id_lists: pa.ListArray) -> Columns:
        ids = id_lists.flatten().to_numpy().astype("<u4").data
        return [
            [
                digest_fn(ids[start:end])
                for start, end in pairwise(list_offsets(id_lists))
            ],
            id_lists.value_lengths(),
        ]

    return with_arrow_columns(
        df, ["token_ids"], compute_digests, f"{digest_ddl}, n_tokens long"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        and_decode=True,
    )
    hashed = _with_ids_digest(
        encoded, lambda ids: hashlib.sha256(ids).hexdigest(), "ids_sha256 string"
    )
    return hashed.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by quantized inner product."""
    vectors = quantize(*_read_tables(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using a trigram model trained on all documents."""
    pages, docs = _read_tables(spark, data_dir, "pages", "documents")
    return identify_languages(pages, train_trigram_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows, returning each document's word counts and a digest of the remaining words."""
    single_spaced = trim(
        regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `keep` flag and scores from a classifier co-trained on the labels and all documents."""
    docs, labels = _read_tables(spark, data_dir, "documents", "labels")
    scored = with_quality_scores(docs, co_train(docs, labels))
    return scored.select(
        "doc_id",
        "keep",
        scored.colRegex("`(quality|toxic)_(score|by_content|by_metadata)`"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's stream offset, token count and checksum."""
    path = output_dir or new_work_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    stored = write_token_store(
        _read_documents(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    ).documents()
    return _with_ids_digest(stored, zlib.crc32, "ids_crc32 long").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The base columns cover mentions only; `labels` also covers full notices.

    `score` is the strength of the best match: every three words of fixed license text halve its distance from 1.
    """

    def join_labels_sql(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licenses(_read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "base", F.filter("license_matches", lambda match: match["mention"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "array_min(base.first_word) as first_word",
        "array_max(base.first_word) as last_word",
        f"{join_labels_sql('base')} as base_labels",
        f"{join_labels_sql('license_matches')} as labels",
        "1 - pow(2, -coalesce(array_max(license_matches.fixed_words), 0) / 3) as score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render every conversation from each participant's perspective, as text and tokens with loss masks."""
    dialogues = rotate_perspectives(*_read_tables(spark, data_dir, "conversations"))
    rendered = apply_chat_template(
        dialogues, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return rendered.withColumn("n_turns", size("messages")).drop("messages")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the matching benchmark items and their maximum coverage."""
    return with_leaks(
        *_read_tables(spark, data_dir, "documents", "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 as contaminated",
        "coalesce(array_max(leaks.coverage), 0D) as coverage",
        "leaks.item_id as item_ids",
    )
