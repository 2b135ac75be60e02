"""Ingestion queries on `index_pages`, `fetched_files` and `header_aliases`, from link extraction to record loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.operators import fetches, layouts, links
from spendlens.plans.audit import control_totals, run_audit
from spendlens.plans.incremental_load import CleanedFileStore
from spendlens.plans.ingest import ingest
from spendlens.queries import inputs
from spendlens.schema import CLEANED_FIELDS, LINEAGE_FIELDS, TOTAL_FIELDS
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from spendlens.sources.csv_tables import load_csv
from spendlens.sources.tables import read_table


def _read_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.get_loaded_files(inputs.read_fetches(spark, data_dir))


def audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the full audit and return the published review queue."""
    paths = run_audit(
        spark, data_dir, output_dir or new_work_dir(spark, "audit"), thresholds
    )
    return load_csv(spark, paths["review_queue"])


def audit_cleaned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full audit and return the published cleaned table, including values from unmapped columns."""
    paths = run_audit(spark, data_dir, output_dir or new_work_dir(spark, "audit"))
    output_columns = dict.fromkeys(
        ("source_url", "record_no", *CLEANED_FIELDS, "other_fields")
    )
    return load_csv(spark, paths["cleaned_records"]).select(*output_columns)


def audit_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the full audit and trace each queued record to its archived file, raw line and suspect amounts."""
    paths = run_audit(
        spark,
        data_dir,
        output_dir or new_work_dir(spark, "audit"),
        thresholds,
        with_evidence=True,
    )
    return load_csv(spark, paths["evidence"])


def audit_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the full audit and return each main output's location and control totals, computed from the written files."""
    output_dir = output_dir or new_work_dir(spark, "audit")
    run_audit(spark, data_dir, output_dir, thresholds)
    return control_totals(spark, output_dir)


def ingest_publications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and union the linked files, and return every non-empty cell of the raw table with its lineage."""
    pages, files = (
        read_table(spark, data_dir, name) for name in ("index_pages", "fetched_files")
    )
    raw = ingest(pages, files, output_dir or new_work_dir(spark, "ingest"))
    return raw.select(
        *LINEAGE_FIELDS, "record_no", explode("cells").alias("header", "cell")
    )


def source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct download links from the stored index pages."""
    return links.extract_download_links(read_table(spark, data_dir, "index_pages"))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that assigns each download link a sequence number and a file name."""
    return links.build_link_manifest(source_links(spark, data_dir))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's CSV load status, with its column and record counts or its rejection reason."""
    report = fetches.build_load_report(inputs.read_fetches(spark, data_dir))
    return report.select("file_id", "status", "column_count", "record_count")


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header of every readable file to its canonical field."""
    return layouts.header_fields(
        _read_loaded_files(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all readable files into the standard schema, keeping values as strings."""
    return layouts.standard_records(
        _read_loaded_files(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields that each site added or dropped from one year to the next."""
    return layouts.layout_drift(
        _read_loaded_files(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def unmapped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped headers with the data they contain and a suggested canonical field."""
    return layouts.unmapped_headers(
        _read_loaded_files(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile links with download attempts to show which files are missing from the audit and why."""
    return fetches.compute_download_coverage(
        source_links(spark, data_dir), inputs.read_fetches(spark, data_dir)
    )


def republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unchanged, added and removed records between consecutive downloads of each URL."""
    return fetches.republished_files(inputs.read_fetches(spark, data_dir))


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored cleaned table in two runs, oldest fetches first, and return each record's totals."""
    store = CleanedFileStore(
        spark, output_dir or new_work_dir(spark, "incremental-load")
    )
    store.backfill(
        inputs.read_fetches(spark, data_dir), inputs.aliases(spark, data_dir), runs=2
    )
    output_columns = (
        "source_url",
        "record_no",
        "file_id",
        "mp_name",
        "constituency",
        "financial_year",
        *TOTAL_FIELDS,
    )
    return store.records().select(*output_columns)
