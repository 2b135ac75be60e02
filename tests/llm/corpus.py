"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two  words",
    "  leading and trailing  \n",
    "It's 12,345.60 – l'été À ΟΔΟΣ İstanbul e\u0301 \u0301a ﬁn ß 日本語 😀😀",
    "no\u00a0break \u00a0 \u2003wide \x1c control\x00nul \x85next \u2028line\r\nend\v\f",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!! abababababab ------ 'll've 'S",
    "x" * 5_000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, texts, ids=None, **extra_columns):
    """Create a multi-partition DataFrame with `doc_id`, `text` and constant-valued `extra_columns`."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.repeat(value, len(texts)) for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
