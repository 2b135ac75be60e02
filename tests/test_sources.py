from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendlens.distributed.checkpoints import get_checkpoint_dir
from spendlens.sources import versioned
from spendlens.sources.archive import archive_name, archive_files
from spendlens.sources.versioned import BatchTable, VersionedTable
from tests.helpers import collect_column, frame


def test_archive_writes_each_body_unchanged_to_separate_file(spark, tmp_path):
    bodies = [
        "\N{BYTE ORDER MARK}a,£\r\n1",
        "",
        *(f"a\n{number}\n" for number in range(40)),
    ]
    name_col = archive_name(col("row_id").cast("string"), col("body"))
    files_df = (
        frame(spark, "row_id int, body string", enumerate(bodies))
        .withColumn("archive_name", name_col)
        .coalesce(1)
    )
    archive_dir = str(tmp_path / "odd name, 100%")
    assert collect_column(archive_files(files_df, archive_dir), "body") == bodies
    assert [
        Path(archive_dir, name).read_bytes().decode()
        for name in collect_column(files_df, "archive_name")
    ] == bodies


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(3))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) as id")
        )
    assert (list(table.versions()), table.latest().count()) == ([0], 3)
    with pytest.raises(ValueError, match="needs version 1"):
        table.commit(spark.range(5), version=2)
    table.commit(spark.range(5))
    table.commit(spark.range(99), version=1)
    assert (table.latest().count(), table.read().count()) == (5, 8)


def test_upserts_are_consistent_across_compaction_and_replays(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    table = BatchTable(
        versioned_table,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        fan_in=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add(spark.range(batch_id + 1).selectExpr("id", "1L as n"), batch_id)
        assert collect_column(table.read(), "n", "id") == list(
            range(batch_id + 1, 0, -1)
        )


def test_compaction_limits_number_of_versions_read(spark, tmp_path):
    table = BatchTable(VersionedTable(spark, str(tmp_path)), fan_in=3)
    for batch_id in range(29):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1))
    with patch.object(
        versioned, "read_file", wraps=versioned.read_file
    ) as read_file_spy:
        assert collect_column(table.read(), "id", "id") == list(range(29))
    assert read_file_spy.call_count == 3

    table_with_year_of_minute_batches = Mock(
        **{"versions.return_value": range(525_599)}
    )
    assert len(BatchTable(table_with_year_of_minute_batches).current_versions()) <= 75


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_checkpoint_dir_from_session_config():
    session = make_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn", None))
