"""Tests for atomic writes, the shared folder, and upserts on plain Parquet."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, raise_error

from skyproof.sources import storage
from skyproof.sources.store import (
    READABLE_STATES,
    PartitionAppend,
    BatchStore,
    PartitionOverwrite,
)
from tests.support import collect_sorted_rows

SCHEMAS = {"numbers": "id BIGINT", "log": "id BIGINT"}


def session_without_checkpoints(master, configured_dir=None):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": configured_dir})


def test_shared_folder_is_read_from_session_config():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    assert storage.new_folder_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session_without_checkpoints(master))


def test_failed_write_leaves_no_output_and_allows_retry(spark, tmp_path):
    output_dir = str(tmp_path / "table")
    with pytest.raises(ZeroDivisionError), storage.publishing(
        spark, output_dir
    ) as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        raise ZeroDivisionError
    assert storage.children(spark, str(tmp_path)) == []
    assert storage.write_table(spark.range(2), output_dir).count() == 2
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(3), output_dir)


def test_staged_data_is_deleted_on_exit(spark):
    with storage.staged(spark.range(3), spark) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3
    assert not staged_file.parent.exists() and staged_file.parent.parent.exists()


def test_workspace_deletes_only_its_own_staged_data_even_on_error(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with storage.workspace():
        outer_file = get_first_input_file(storage.stage(spark.range(3), "outer"))
        with pytest.raises(ZeroDivisionError), storage.workspace():
            inner_file = get_first_input_file(storage.stage(spark.range(3), "inner"))
            raise ZeroDivisionError
        assert outer_file.exists() and not inner_file.parent.exists()
    assert not outer_file.parent.exists()


def test_batch_overwrites_only_its_partitions_and_preserves_reader_snapshots(
    spark, tmp_path
):
    store = BatchStore(spark, str(tmp_path), SCHEMAS)
    partition_key = floor(col("id") / 10)
    store.apply(
        {"first": 1}, numbers=PartitionOverwrite(spark.range(-5, 26, 10), partition_key)
    )
    snapshot_df = store.read("numbers")
    store.apply(
        {"second": 2},
        numbers=PartitionOverwrite(spark.range(7, 8), partition_key, replaces=[1]),
    )

    reopened = BatchStore(spark, str(tmp_path), SCHEMAS)
    assert reopened.progress == {"first": 1, "second": 2}
    assert collect_sorted_rows(reopened.read("numbers")) == [(-5,), (7,), (25,)]
    assert collect_sorted_rows(reopened.read("numbers", parts=[-1, 9])) == [(-5,)]
    assert collect_sorted_rows(snapshot_df) == [(-5,), (5,), (15,), (25,)]


def test_partially_failed_batch_leaves_all_tables_unchanged(spark, tmp_path):
    failing_df = spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
    store = BatchStore(spark, str(tmp_path), SCHEMAS)
    with pytest.raises(PySparkException):
        store.apply(
            {"day": 1},
            numbers=PartitionOverwrite(spark.range(3), 0),
            log=PartitionOverwrite(failing_df, 0),
        )
    reopened = BatchStore(spark, str(tmp_path), SCHEMAS)
    assert not reopened.progress and reopened.read("numbers").isEmpty()
    reopened.apply({"day": 1}, numbers=PartitionOverwrite(spark.range(2), 0))
    assert reopened.read("numbers").count() == 2


def test_store_expires_old_versions_but_retains_those_from_other_runs(spark, tmp_path):
    for _ in range(2):
        BatchStore(spark, str(tmp_path), SCHEMAS).apply(
            numbers=PartitionOverwrite(spark.range(1), 0)
        )
    store = BatchStore(spark, str(tmp_path), SCHEMAS)
    for row_id in range(2):
        store.apply(log=PartitionAppend(spark.range(row_id, row_id + 1), 0))
    for n_rows in range(1, 2 * READABLE_STATES):
        store.apply(numbers=PartitionOverwrite(spark.range(n_rows, numPartitions=1), 0))

    assert len(storage.children(spark, str(tmp_path))) == 2 + 2 + READABLE_STATES
    assert store.unused() == [
        str(tmp_path / f"{batch_id:09d}") for batch_id in range(2)
    ]
    assert store.read("numbers").count() == n_rows and collect_sorted_rows(
        store.read("log")
    ) == [(0,), (1,)]
