"""Tests for byte-pair encoding and the token store against the `tokenizers` library."""

import hashlib
import json
import struct
import zlib
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spendlens.llm import bpe, queries
from spendlens.llm.token_store import StoreLayout, write_token_store
from spendlens.llm.tokenizing import TextEncoder, library_ids, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\u00a0\u2003\u1680\u3000\x85\x1f\u0301'saAΣİ1!.,",
        "ll",
        "  ",
        "<|endoftext|>",
    ]
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def codec(name):
    return bpe.BytePairCodec(resolve_tokenizer_path(name))


def expected_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tokenizers_library(name, texts):
    expected = [expected_ids(name, text) for text in texts]
    assert (
        TextEncoder(codec(name).encode_fragments)(pa.array(texts)).to_pylist()
        == expected
    )
    assert (
        TextEncoder(partial(library_ids, library(name)))(pa.array(texts)).to_pylist()
        == expected
    )


def test_punctuation_stays_attached_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer.add_prefix_space = True
    text = "One, two. Three"
    assert TextEncoder(partial(library_ids, tokenizer))(
        pa.array([text])
    ).to_pylist() == [tokenizer.encode(text).ids]


def test_encoder_returns_same_ids_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("spendlens.llm.tokenizing._REMEMBERED_BYTES", 5_000)
    encoder = TextEncoder(codec(queries.WORD_TOKENIZER).encode_fragments)
    for text in (generate_text(seed, 100, 400) for seed in range(6)):
        assert encoder(pa.array([text])).to_pylist() == [
            expected_ids(queries.WORD_TOKENIZER, text)
        ]


@PARAMETRIZE_TOKENIZERS
def test_encodes_and_decodes_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(0, 100_000)]
    encoded_df = bpe.encode(
        documents(spark, texts, token_ids="clash", decoded_text=1, other="kept"),
        resolve_tokenizer_path(name),
    )
    rows = collect_by_id(bpe.decode(encoded_df, resolve_tokenizer_path(name)))
    for doc_id, text in enumerate(texts):
        ids = expected_ids(name, text)
        assert tuple(rows[doc_id]) == (
            doc_id,
            text,
            ids,
            library(name).decode(ids, skip_special_tokens=False),
            "kept",
        )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    token_id_lists = [None, [], [None, 31373, -1, 10**6], [127, 31373]]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    rows = collect_by_id(
        bpe.decode(tokens_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    )
    assert [rows[doc_id].decoded_text for doc_id in range(4)] == [
        "",
        "",
        "hello",
        "\ufffdhello",
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer_config = json.loads(library(queries.BYTE_TOKENIZER).to_str())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="beyond the next space"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))


def test_round_trip_digests(spark, sample_dir):
    rows = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = expected_ids(queries.WORD_TOKENIZER, doc["text"])
        decoded = (
            library(queries.WORD_TOKENIZER)
            .decode(ids, skip_special_tokens=False)
            .encode()
        )
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)
        )
        assert tuple(rows.pop(doc["doc_id"])) == (doc["doc_id"], len(ids), *digests)
    assert not rows


def test_stored_tokens_are_read_back_in_order(spark, sample_dir):
    rows = collect_by_id(queries.stored_tokens(spark, sample_dir))
    offset = 0
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*expected_ids(queries.BYTE_TOKENIZER, doc["text"]), 2]
        assert tuple(rows.pop(doc["doc_id"])) == (
            doc["doc_id"],
            offset,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        )
        offset += len(ids)
    assert not rows


STORED_TEXTS = [
    *EDGE_CASE_TEXTS,
    "twice",
    "twice",
    generate_text(0, 60_000),
    *(generate_text(seed, 200) for seed in range(1_200)),
]
STORED_IDS = [None, *range(1, len(EDGE_CASE_TEXTS)), 50, 50, *range(100, 1_301)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    docs_df = documents(
        spark, STORED_TEXTS, STORED_IDS, shard="clash", start=7, token_ids="clash"
    )
    layout = StoreLayout(row_group_bytes=32 << 10, page_bytes=16 << 10, page_rows=8)
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    return write_token_store(
        docs_df,
        path,
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        2,
        ["shard", "start"],
        layout,
    )


@cache
def stored_stream():
    return [
        token
        for text in STORED_TEXTS
        for token in (*expected_ids(queries.BYTE_TOKENIZER, text), 2)
    ]


def test_stores_edge_case_rows_as_contiguous_token_stream(store):
    rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == STORED_IDS
    assert [token for row in rows for token in row.token_ids] == stored_stream()
    assert all(
        stored_stream()[row.start : row.start + row.n_tokens] == row.token_ids
        for row in rows
    )
    assert {tuple(row.metadata) for row in rows} == {("clash", 7)}


@pytest.mark.parametrize(
    ("first", "end"),
    [(0, 1), (3, 900), (200_000, 700_000), (5, 5), (880_000, 10**7), (10**7, 10**8)],
)
def test_token_range_returns_slice_of_stream(store, first, end):
    rows = store.token_range(first, end).orderBy("start").collect()
    assert [token for row in rows for token in row.token_ids] == stored_stream()[
        first:end
    ]


def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(store, capsys):
    file_metadata = [
        pq.ParquetFile(path).metadata
        for path in sorted(Path(store.path, "documents").glob("*.parquet"))
    ]
    assert len(file_metadata) > 1 and file_metadata[-1].num_row_groups > 1
    row_group = file_metadata[-1].row_group(0)
    columns = {
        row_group.column(index).path_in_schema: row_group.column(index)
        for index in range(row_group.num_columns)
    }
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert all(
        "DELTA_BINARY_PACKED" in columns[name].encodings
        for name in ("doc_id", "shard_start")
    )
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    store.documents().filter("doc_id = 700").select("start", "metadata").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,700)" in plan and "token_ids" not in plan


def test_write_fails_if_store_already_exists(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, ["text"]),
            store.path,
            resolve_tokenizer_path(queries.BYTE_TOKENIZER),
            2,
        )


def test_handles_empty_input(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    assert (
        bpe.encode(documents(spark, []), tokenizer_path, and_decode=True).collect()
        == []
    )
    assert (
        write_token_store(
            documents(spark, []), str(tmp_path / "store"), tokenizer_path, 2
        )
        .documents()
        .collect()
        == []
    )
