"""Shared helpers that read and prepare input tables for the queries."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.cleaning import clean_fields, standardize_fields
from spendlens.operators.features import build_ledger_features
from spendlens.operators.scoring import flag
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from spendlens.sources.tables import read_table, ensure_min_partitions


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "fetched_files"))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "header_aliases")


def load_standardized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_fields(read_table(spark, data_dir, "raw_returns"))


def cleaned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fields(
        ensure_min_partitions(load_standardized_returns(spark, data_dir))
    )


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_ledger")


def load_ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ledger_features(ledger(spark, data_dir))


def load_flagged_records(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    reusable: bool = False
) -> DataFrame:
    return flag(load_ledger_features(spark, data_dir), thresholds, reusable=reusable)
