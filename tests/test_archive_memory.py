"""Check that Python worker memory stays bounded regardless of how many files a task archives."""

import tracemalloc
from datetime import datetime
from pathlib import Path

import psutil
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col

from spendlens.queries import ingestion
from spendlens.sources.archive import archive_name, archive_files
from tests.helpers import collect_column, frame
from tests.odd_tables import write_tables

MEGABYTE = 1 << 20
# Synthetic record, padded so that a few files are as large as thousands of typical ones.
LARGE_CSV_RECORD = "Ada,£2.50," + "x" * (MEGABYTE // 8)


@pytest.fixture
def batches(spark, monkeypatch):
    """Return an accumulator of the row count and byte size of every batch passed to Python by `mapInArrow`."""

    class ListAccumulatorParam(AddingAccumulatorParam):
        def zero(self, value):
            return []

    batch_sizes = spark.sparkContext.accumulator([], ListAccumulatorParam([]))
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        batch_sizes.add([(batch.num_rows, batch.nbytes)])
        return batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda input_batches: func(map(record_batch_size, input_batches)),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return batch_sizes


@pytest.fixture
def surplus(spark, monkeypatch):
    """Return an accumulator of the peak bytes a `mapInArrow` function allocates in Python beyond its batch's bodies."""

    class MaxAccumulatorParam(AddingAccumulatorParam):
        addInPlace = staticmethod(max)

    peak_overhead = spark.sparkContext.accumulator(0, MaxAccumulatorParam(0))
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def trace_allocations(func, input_batches):
        for batch in input_batches:
            # Warm up without tracing so that lazy imports are not measured.
            list(func([batch]))
            tracemalloc.start()
            results = list(func([batch]))
            peak_overhead.add(tracemalloc.get_traced_memory()[1] - batch["body"].nbytes)
            tracemalloc.stop()
            yield from results

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda input_batches: trace_allocations(func, input_batches), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return peak_overhead


@pytest.fixture(scope="module")
def file_count(spark) -> int:
    """Return the number of files needed for 3 MB of input per core."""
    return 24 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory, file_count) -> str:
    # Synthetic site with one record per file.
    site = "https://assembly.example"
    fetched_at = datetime(2025, 1, 1)
    urls = [
        f"{site}/data/download?type=totalSpend&year=24_25&issue={i}"
        for i in range(file_count)
    ]
    body = f"MP's name,Office spend,Notes\n{LARGE_CSV_RECORD}\n"
    tables = {
        "index_pages": [
            (
                1,
                site,
                fetched_at,
                "".join(f'<a href="{url}">Totals</a>' for url in urls),
            )
        ],
        "fetched_files": [
            (file_id, url, fetched_at, 200, body) for file_id, url in enumerate(urls)
        ],
        "header_aliases": [("mp_s_name", "mp_name"), ("office_spend", "office_spend")],
    }
    return write_tables(tmp_path_factory.mktemp("bulky"), tables)


def max_batch_size(batches) -> int:
    return max(size for _, size in batches.value)


@pytest.mark.parametrize(
    ("count", "size"), [(1500, 10), (60, 100_000), (3, 3 * MEGABYTE)]
)
def test_archives_files_of_any_size_intact_in_small_batches(
    spark, tmp_path, batches, count, size
):
    bodies = [str(i).ljust(size, "x") for i in range(count)]
    name_col = archive_name(col("row_id").cast("string"), col("body"))
    files_df = (
        frame(spark, "row_id int, body string", enumerate(bodies))
        .withColumn("archive_name", name_col)
        .coalesce(1)
    )
    assert collect_column(archive_files(files_df, str(tmp_path)), "body") == bodies
    assert [
        Path(tmp_path, name).read_text()
        for name in collect_column(files_df, "archive_name")
    ] == bodies
    assert max(row_count for row_count, _ in batches.value) < 1000
    assert max_batch_size(batches) < 2 * MEGABYTE + size


@pytest.mark.parametrize("size", [0, 10, 3 * MEGABYTE])
def test_reading_archived_file_has_low_memory_overhead(spark, tmp_path, surplus, size):
    files_df = frame(
        spark,
        "row_id int, body string, archive_name string",
        [(0, "x" * size, "00/file.csv")],
    )
    assert collect_column(archive_files(files_df, str(tmp_path)), "body") == [
        "x" * size
    ]
    assert 0 < surplus.value < MEGABYTE // 8


def test_worker_memory_stays_bounded_with_mixed_file_sizes(
    spark, tmp_path, monkeypatch
):
    size = 8 * MEGABYTE
    large_file_count = 32
    stride = 50
    rss_growth = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def track_rss(results):
        rss_samples = []
        for batch in results:
            rss_samples.append(psutil.Process().memory_info().rss)
            yield batch
        # Use the first batches as the baseline: they start the threads and allocate the memory any large file needs.
        rss_growth.add(max(rss_samples) - max(rss_samples[:3]))

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda input_batches: track_rss(func(input_batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    body_expr = f"concat(id, repeat('x', if(id % {stride} = 0, {size}, 10)))"
    ids_df = spark.range(large_file_count * stride, numPartitions=1)
    files_df = ids_df.selectExpr(
        "id", f"{body_expr} as body", "concat('00/', id, '.csv') as archive_name"
    )
    assert (
        archive_files(files_df, str(tmp_path)).filter(f"body = {body_expr}").count()
        == large_file_count * stride
    )
    assert rss_growth.value < 5 * size


@pytest.mark.parametrize("damaged", [b"Ada", b"Ada,2.50,more"])
def test_archived_file_size_mismatch_fails_job(spark, tmp_path, monkeypatch, damaged):
    # Fault injection: this filesystem corrupts each file when it is moved to its final path.
    class CorruptingFileSystem(LocalFileSystem):
        def move(self, src, dest):
            Path(dest).write_bytes(damaged)

    monkeypatch.setattr(
        "spendlens.sources.archive._opener",
        lambda _, directory: lambda: (CorruptingFileSystem(), directory),
    )
    files_df = frame(
        spark, "body string, archive_name string", [("Ada,2.50", "00/file.csv")]
    )
    with pytest.raises(Exception, match="00/file.csv does not hold the 8 bytes"):
        archive_files(files_df, str(tmp_path)).collect()


def test_files_in_same_batch_round_trip_byte_for_byte(spark, tmp_path):
    bodies = ["", "\ufeffName,Spend\r\nZoë,£1\r\n", "", "€\0", "x", ""]
    rows = [(row_id, body, f"00/{row_id}.csv") for row_id, body in enumerate(bodies)]
    files_df = frame(
        spark, "row_id int, body string, archive_name string", rows
    ).coalesce(1)
    assert collect_column(archive_files(files_df, str(tmp_path)), "body") == bodies
    assert [Path(tmp_path, name).read_bytes().decode() for _, _, name in rows] == bodies


def test_archiving_preserves_caller_session_and_config(
    spark, bulky_dir, tmp_path, batches
):
    original_conf = spark.conf.getAll
    assert (
        ingestion.ingest_publications(spark, bulky_dir, str(tmp_path)).sparkSession
        is spark
    )
    assert spark.conf.getAll == original_conf
    assert max_batch_size(batches) < 2 * MEGABYTE


def test_audit_run_queues_all_records_using_small_batches(
    spark, bulky_dir, file_count, tmp_path, batches
):
    queue_df = ingestion.audit_run(spark, bulky_dir, str(tmp_path))
    assert collect_column(queue_df, "review_rank", order="review_rank") == list(
        range(1, 1 + file_count)
    )
    assert max_batch_size(batches) < 2 * MEGABYTE


def test_audit_publication_totals_all_records_using_small_batches(
    spark, bulky_dir, file_count, tmp_path, batches
):
    totals = {
        row.output_name: row
        for row in ingestion.audit_publication(
            spark, bulky_dir, str(tmp_path)
        ).collect()
    }
    assert totals["raw"].item_count == 3 * file_count
    for name in ("cleaned", "scored", "review_queue"):
        assert (totals[name].item_count, totals[name].total_spend) == (
            file_count,
            2.5 * file_count,
        )
    assert max_batch_size(batches) < 2 * MEGABYTE


def test_audit_evidence_extracts_all_records_using_small_batches(
    spark, bulky_dir, file_count, tmp_path, batches
):
    evidence = ingestion.audit_evidence(spark, bulky_dir, str(tmp_path)).collect()
    assert sorted(row.file_id for row in evidence) == list(range(file_count))
    for row in evidence:
        assert (
            Path(row.archive_path).read_bytes().decode().splitlines()[row.line_no - 1]
            == row.record_text
            == LARGE_CSV_RECORD
        )
    assert max_batch_size(batches) < 2 * MEGABYTE


def test_audit_evidence_reads_archived_file_without_extra_copies(
    spark, tmp_path_factory, tmp_path, surplus
):
    # Synthetic site with a single 2 MB file.
    site = "https://assembly.example"
    fetched_at = datetime(2025, 1, 1)
    url = f"{site}/data/download?type=totalSpend&year=24_25"
    body = "MP's name,Office spend,Notes\n" + f"{LARGE_CSV_RECORD}\n" * 16
    tables = {
        "index_pages": [(1, site, fetched_at, f'<a href="{url}">Totals</a>')],
        "fetched_files": [(1, url, fetched_at, 200, body)],
        "header_aliases": [("mp_s_name", "mp_name"), ("office_spend", "office_spend")],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("long"), tables)
    evidence = ingestion.audit_evidence(spark, data_dir, str(tmp_path)).collect()
    assert sorted((row.line_no, row.record_text) for row in evidence) == [
        (line, LARGE_CSV_RECORD) for line in range(2, 18)
    ]
    assert Path(evidence[0].archive_path).read_bytes() == body.encode()
    assert 0 < surplus.value < MEGABYTE // 8
