"""Raw source file I/O: the audit evidence archive and directories of downloaded CSV files.

Spark's writers generate their own file names and append line terminators, so tasks write the archive through PyArrow
filesystems. Each file is read back by path, which avoids a directory listing and ignores files from earlier audits.
"""

import uuid
from array import array
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, pairwise
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    is_valid_utf8,
    left,
    lit,
    sha2,
    substr,
    when,
)

from spendlens.session import with_settings
from spendlens.sources.filesystem import qualify_path

# Number of files each task processes concurrently. Small-file I/O is bound by latency rather than bandwidth.
_MAX_OPEN_FILES = 16
# A task holds several copies of each Arrow batch, and Spark's default batch size assumes small rows, not whole files.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}

_BatchIterator = Iterator[pa.RecordBatch]


def archive_name(source_url: Column, body: Column) -> Column:
    """Return a file's relative path in the archive, or null if `body` is null.

    Hashing the URL and body avoids collisions between same-named files and between republished versions, and
    distributes files evenly across 256 directories.
    """
    digest = sha2(concat(sha2(body, 256), source_url), 256)
    return concat(left(digest, lit(2)), lit("/"), digest, lit(".csv"))


def _opener(spark: SparkSession, folder: str) -> Callable[[], tuple[FileSystem, str]]:
    scheme, _, rest = qualify_path(spark, folder).partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    return lambda: FileSystem.from_uri(uri)


def archive_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each `body` as UTF-8 to its `archive_name` and return the rows with `body` read back from the archive.

    Each file is written to a temporary path and then renamed, so task retries and concurrent attempts are safe. The
    result is bound to an isolated session that limits Arrow batches to about 1 MB. Files are never split.
    """
    open_archive = _opener(files_df.sparkSession, folder)

    def archive_partition(batches: _BatchIterator) -> _BatchIterator:
        fs, root = open_archive()

        def write_and_read_back(
            name: str, body: pa.Buffer, output_view: memoryview
        ) -> None:
            path = f"{root}/{name}"
            parent_dir = path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            fs.create_dir(parent_dir)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(body)
            fs.move(temp_path, path)
            with fs.open_input_file(path) as stream:
                if (
                    stream.size() != body.size
                    or stream.readinto(output_view) != body.size
                ):
                    raise OSError(
                        f"{path} does not hold the {body.size} bytes that were written to it"
                    )

        def archive_batch(
            batch: pa.RecordBatch, pool: ThreadPoolExecutor
        ) -> pa.StringArray:
            bodies = [body.as_buffer() for body in batch["body"]]
            offsets = array("i", accumulate(map(len, bodies), initial=0))
            # Read into a shared buffer. Otherwise each thread's heap would stay as large as the largest file it read.
            buffer = memoryview(bytearray(offsets[-1]))
            output_views = (buffer[start:end] for start, end in pairwise(offsets))
            list(
                pool.map(
                    write_and_read_back,
                    batch["archive_name"].to_pylist(),
                    bodies,
                    output_views,
                )
            )
            return pa.StringArray.from_buffers(
                len(bodies), pa.py_buffer(offsets), pa.py_buffer(buffer)
            )

        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            for batch in batches:
                yield batch.set_column(
                    batch.schema.get_field_index("body"),
                    "body",
                    archive_batch(batch, pool),
                )

    return with_settings(
        files_df.mapInArrow(archive_partition, files_df.schema), _SMALL_BATCH_SETTINGS
    )


def read_csv_folder(
    spark: SparkSession, folder: str, fallback_encoding: str | None = None
) -> DataFrame:
    """Recursively read CSV files as successful fetch records with a null URL, for use by jobs that process fetches.

    `source_file` is the path relative to `folder`, and `file_id` is its hash. Files that are not valid UTF-8 are
    decoded with `fallback_encoding`, such as 'ISO-8859-1'. Without a fallback, they are left as is and do not load.
    """
    root = qualify_path(spark, folder).rstrip("/")
    files_df = spark.read.format("binaryFile").load(
        root, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    body = col("content").cast("string")
    if fallback_encoding:
        body = when(is_valid_utf8(body), body).otherwise(
            decode("content", fallback_encoding)
        )
    non_empty_df = files_df.select(
        substr("path", lit(len(root) + 2)).alias("source_file"), body.alias("body")
    )

    # Spark lists zero-byte files but returns no rows for them, so add them back.
    root_depth = urlsplit(quote(root, safe="/:@")).path.count("/")
    relative_paths = [
        unquote(urlsplit(uri).path).split("/", root_depth + 1)[-1]
        for uri in files_df.inputFiles()
    ]
    paths_df = spark.createDataFrame(
        pa.table({"source_file": pa.array(relative_paths, pa.string())})
    )
    empty_df = paths_df.join(
        non_empty_df.select("source_file"), "source_file", "left_anti"
    ).withColumn("body", lit(""))
    return non_empty_df.unionByName(empty_df).selectExpr(
        "xxhash64(source_file) as file_id",
        "string(null) as source_url",
        "source_file",
        "200 as http_status",
        "body",
    )
