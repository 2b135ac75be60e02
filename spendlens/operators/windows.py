"""Filter and explode records by review window, which is either a single financial year or all records.

Review windows are applied after scoring, so selecting one never changes a flag or a rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

ALL = "ALL"


def filter_by_window(records: DataFrame, review_window: str | None) -> DataFrame:
    """Return the records in one review window.

    No filter is applied if the window is None, empty or `ALL`, or if there is no `financial_year` column.
    """
    if review_window in (None, "", ALL) or "financial_year" not in records.columns:
        return records
    return records.filter(col("financial_year") == review_window)


def explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `review_window` that its `financial_year` belongs to."""
    windows_expr = f"if(financial_year not in ('', '{ALL}'), array('{ALL}', financial_year), array('{ALL}'))"
    return df.withColumn("review_window", expr(f"explode({windows_expr})"))


def explode_windows_and_groups(df: DataFrame) -> DataFrame:
    """Apply `explode_windows`, then emit each row under both its own `peer_group` and the `ALL` rollup group."""
    return explode_windows(df).withColumn(
        "peer_group", expr(f"explode(array('{ALL}', peer_group))")
    )
