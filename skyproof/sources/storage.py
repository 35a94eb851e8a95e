"""Checkpoints and atomic writes on the cluster's shared file system.

Outputs are never overwritten. Each is written to a hidden temporary folder and renamed on success,
so an existing output folder is always complete and a failed attempt never blocks a retry.
"""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_staging_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("stages")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="skyproof-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return posixpath.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically across nodes and storage clients."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden temporary folder and rename it to ``folder`` if the block succeeds."""
    fs, target_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(target_path):
        raise FileExistsError(f"{folder} already exists")
    parent, name = posixpath.split(folder.rstrip("/"))
    temp_folder = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
    yield temp_folder
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_folder)[1], target_path
    ):
        raise OSError(f"Could not publish {temp_folder} as {folder}")
    logger.info("Wrote %s", folder)


def write_table(
    frame: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
    **options: str,
) -> DataFrame:
    """Write a new Parquet table and read it back. Extra ``options`` are passed to the writer."""
    spark = frame.sparkSession
    with publishing(spark, folder) as temp_folder:
        writer = frame.write.options(**options)
        writer.parquet(temp_folder, partitionBy=partition_by, compression=compression)
    return spark.read.schema(frame.schema).parquet(folder)


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, which unlike ``checkpoint`` allows column pruning.

    The files are deleted when the enclosing ``workspace`` exits, and kept if there is none.
    """
    return write_table(frame, _new_staging_folder(frame.sparkSession, purpose))


@contextmanager
def workspace() -> Iterator[None]:
    """On exit, delete the staging folders created in the block or decorated function.

    DataFrames that are needed afterwards must be written or checkpointed first.
    """
    token = _staging_folders.set(created_folders := [])
    try:
        yield
    finally:
        _staging_folders.reset(token)
        for spark, folder in created_folders:
            remove_owned_folder(spark, folder)


@contextmanager
def staged(frame: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Stage the DataFrame until the block exits and yield it read back in session ``reader``."""
    with workspace():
        staging_folder = _new_staging_folder(reader, "scratch")
        frame.write.parquet(staging_folder)
        yield reader.read.schema(frame.schema).parquet(staging_folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _new_staging_folder(spark: SparkSession, purpose: str) -> str:
    folder = new_folder_path(spark, purpose)
    _staging_folders.get([]).append((spark, folder))
    return folder


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
