"""Upserts on plain Parquet.

Each batch writes its changes to a new version folder, along with a manifest that maps every
partition to the versions holding its current rows. The folder is published with a single rename,
so commits are atomic and readers of the previous snapshot are unaffected.
"""

import posixpath
from collections import deque
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skyproof.session import run_concurrently
from skyproof.sources import storage
from skyproof.sources.tables import create_inline_table

# A snapshot remains readable until this many newer snapshots have been committed.
READABLE_STATES = 8

_PARTITION_COLUMN = "part"
_MANIFEST_FILE = "manifest.json"


class PartitionOverwrite(NamedTuple):
    """Rows that overwrite entire partitions; ``part`` is each row's integer partition key.

    ``replaces`` lists partitions to clear even if no new rows are written to them.
    """

    rows: DataFrame
    part: Column | int
    replaces: Iterable[int] = ()


class PartitionAppend(NamedTuple):
    """Rows to append to partitions without rewriting existing data."""

    rows: DataFrame
    part: Column | int


class BatchStore:
    """A single-writer store of tables under one folder, updated together in atomic batches.

    The folder is listed only when opened. Versions written by this instance are deleted once no
    retained snapshot references them. Those from earlier runs are only reported by ``unused``.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        manifest = {
            "batches": 0,
            "progress": {},
            "tables": {table: {} for table in schemas},
        }
        if versions := storage.children(spark, folder):
            manifest = storage.read_json(
                spark, posixpath.join(folder, versions[-1], _MANIFEST_FILE)
            )
        self._states = deque([manifest], READABLE_STATES)
        self._written: set[str] = set()

    def __len__(self) -> int:
        """Return the number of committed batches."""
        return self._states[-1]["batches"]

    @property
    def progress(self) -> Mapping[str, object]:
        """Input progress metadata recorded by the committed batches."""
        return self._states[-1]["progress"]

    def parts(self, table: str) -> list[int]:
        """Return the table's non-empty partitions."""
        return list(map(int, self._states[-1]["tables"][table]))

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to the partitions in ``parts``."""
        partition_versions = self._states[-1]["tables"][table]
        paths = [
            posixpath.join(
                self._folder, version, table, f"{_PARTITION_COLUMN}={partition}"
            )
            for partition in (
                partition_versions
                if parts is None
                else partition_versions.keys() & map(str, parts)
            )
            for version in partition_versions[partition]
        ]
        if not paths:
            return create_inline_table(self._spark, [], self._schemas[table])
        return self._spark.read.schema(self._schemas[table]).parquet(*paths)

    def apply(
        self,
        progress: Mapping | None = None,
        **changes: PartitionOverwrite | PartitionAppend,
    ) -> None:
        """Atomically commit partition changes to the named tables and update ``progress``."""
        version = _version_name(len(self))
        with storage.publishing(
            self._spark, posixpath.join(self._folder, version)
        ) as temp_folder:
            partition_maps = run_concurrently(
                lambda table: self._write(table, changes[table], temp_folder, version),
                changes,
            )
            manifest = {
                "batches": len(self) + 1,
                "progress": {**self.progress, **(progress or {})},
                "tables": self._states[-1]["tables"]
                | dict(zip(changes, partition_maps, strict=True)),
            }
            storage.write_json(
                self._spark, posixpath.join(temp_folder, _MANIFEST_FILE), manifest
            )
        self._states.append(manifest)
        self._written.add(version)
        for expired_version in self._written - self._needed():
            storage.remove_owned_folder(
                self._spark, posixpath.join(self._folder, expired_version)
            )
            self._written.remove(expired_version)

    def unused(self) -> list[str]:
        """Return the version folders from earlier runs that are no longer referenced."""
        unused_versions = (
            set(storage.children(self._spark, self._folder)) - self._needed()
        )
        return [
            posixpath.join(self._folder, version) for version in sorted(unused_versions)
        ]

    def _write(
        self,
        table: str,
        change: PartitionOverwrite | PartitionAppend,
        temp_folder: str,
        version: str,
    ) -> dict:
        """Write the change and return the table's updated partition-to-versions mapping."""
        folder = posixpath.join(temp_folder, table)
        partition_versions = dict(self._states[-1]["tables"][table])
        schema = StructType.fromDDL(self._schemas[table]).add(_PARTITION_COLUMN, "long")
        typed_df = change.rows.withColumn(_PARTITION_COLUMN, lit(change.part)).to(
            schema
        )
        typed_df.write.parquet(folder, partitionBy=_PARTITION_COLUMN)
        written_partitions = [
            name.partition("=")[2] for name in storage.children(self._spark, folder)
        ]
        if isinstance(change, PartitionOverwrite):
            for partition in (*written_partitions, *map(str, change.replaces)):
                partition_versions.pop(partition, None)
        return partition_versions | {
            partition: [*partition_versions.get(partition, []), version]
            for partition in written_partitions
        }

    def _needed(self) -> set[str]:
        tables = (
            table for manifest in self._states for table in manifest["tables"].values()
        )
        referenced_versions = {
            version
            for table in tables
            for versions in table.values()
            for version in versions
        }
        return referenced_versions | {_version_name(len(self) - 1)}


def get_distinct_partitions(rows: DataFrame, partition_col: Column | str) -> list[int]:
    """Collect the distinct partition values in ``rows``."""
    return [
        partition for (partition,) in rows.select(partition_col).distinct().collect()
    ]


def _version_name(number: int) -> str:
    return f"{number:09d}"
