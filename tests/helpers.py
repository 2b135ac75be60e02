"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.distributed import joins
from spendlens.queries.sql import render_sql

Result = DataFrame | duckdb.DuckDBPyRelation | list[dict]


@contextmanager
def as_if_huge(spark: SparkSession, hot_key_rows: int = 8) -> Iterator[None]:
    """Force large-scale code paths on small inputs by disabling auto-broadcast and lowering the hot key threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.object(joins, "HOT_KEY_ROWS", hot_key_rows):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def build_arrow_table(rows: Iterable[Mapping | tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null, and decimal columns accept any number."""
    dict_rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in dict_rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def frame(
    spark: SparkSession, schema: str | pa.Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else from_arrow_schema(schema, True)
    )
    return spark.createDataFrame(
        build_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_rows(result: DataFrame | duckdb.DuckDBPyRelation) -> list[dict]:
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_column(df: DataFrame, column: str, order: str = "row_id") -> list:
    return [row[column] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, sql_type: str = "string"
) -> list:
    """Evaluate `expression` for each of `values`, supplied as a column named `x`."""
    input_df = frame(spark, f"row_id int, x {sql_type}", enumerate(values))
    return collect_column(
        input_df.select("row_id", expression.alias("result")), "result"
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() as part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def join_with_sql_scores(result_df: DataFrame, data_dir: str) -> pd.DataFrame:
    """Left join the SQL-scored ledger to `result_df` on `row_id`, suffixing clashing result columns with `_result`."""
    scored_pdf = connect_duckdb(data_dir).sql(render_sql("scored_ledger")).df()
    return scored_pdf.merge(
        result_df.toArrow().to_pandas(),
        "left",
        "row_id",
        suffixes=("", "_result"),
        validate="1:1",
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""

    def sort_rows(result: Result) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            non_float_values = [
                repr(value) for value in row.values() if not isinstance(value, float)
            ]
            return non_float_values, [
                value for value in row.values() if isinstance(value, float)
            ]

        return sorted(
            result if isinstance(result, list) else collect_rows(result), key=sort_key
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
