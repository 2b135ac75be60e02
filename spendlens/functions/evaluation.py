"""Helpers that stop the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    df: DataFrame, name: str, value: Column | None = None
) -> DataFrame:
    """Add or replace a column through a generator so that it is evaluated only once.

    The optimizer inlines a projected column's expression into each filter or lambda that uses it, but does not
    inline through a generator. The trade-off is that the column is computed even if it is unused.
    """
    return df.withColumn(name, explode(array(name if value is None else value)))


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
