"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any time.

An update writes the changed partitions to a new directory, then commits a small version file
listing the directories that make up the table. Readers see the previous version until the commit.
Files are never overwritten or deleted. Only one writer per table is supported at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from boreline.schemas import WELL
from boreline.settings import partition_wells
from boreline.sources.files import Location

PARTITION = "partition"

# Compact a partition once appends have fragmented it across this many directories.
MAX_FOLDERS = 32

# Parquet v2 uses delta encoding, which suits increasing timestamps.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def partition_by_wells(spark: SparkSession) -> str:
    """Partition by well ID range. Few wells are active at a time, so most partitions stay unchanged."""
    return f"{WELL} div {partition_wells(spark)}"


def partition_by_period(column: str, period: str) -> str:
    """Partition by the ``week`` or ``month`` of a date or timestamp column."""
    return f"trunc(to_date({column}), '{period}')"


def partition_by_wells_and_period(spark: SparkSession, column: str, period: str) -> str:
    """Partition by well ID range and period, so a late row affects no other ranges or periods."""
    return f"concat({partition_by_wells(spark)}, '_', {partition_by_period(column, period)})"


def partition_by_hash(column: str, key_count: int) -> str:
    """Hash-partition about ``key_count`` unordered keys into roughly ``sqrt(key_count)`` buckets."""
    return f"pmod(xxhash64({column}), {math.isqrt(key_count) + 1})"


@dataclass(frozen=True)
class _Version:
    partitioning: str
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with atomic partition-level updates.

    ``partitioning`` is a SQL expression for each row's partition value and must never evaluate to null.
    It is fixed by the first write. ``progress`` metadata, such as the last processed batch ID,
    is committed atomically with the data, which lets callers make updates idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str):
        self._spark = spark
        self._root = Location(spark, path)
        version_files = [
            name for name in (self._root / "versions").names() if name.endswith(".json")
        ]
        if version_files:
            self._version = _Version(
                **json.loads((self._root / "versions" / version_files[-1]).read_text())
            )
        else:
            self._version = _Version(partitioning)

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def progress(self) -> dict[str, Any]:
        return self._version.progress

    @property
    def partition(self) -> Column:
        """The column expression for a row's partition value."""
        return expr(self._version.partitioning)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0]
            for row in rows.selectExpr(f"string({self._version.partitioning})")
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self._root.path}")
        schema = StructType.fromJson(self._version.schema)
        paths = [
            (self._root / folder).path
            for partition, folders in self._version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def write(
        self, rows: DataFrame, replacing: Collection[str] = (), **progress: Any
    ) -> None:
        """Atomically add ``rows`` and drop the previous contents of the ``replacing`` partitions.

        If ``rows`` already has :attr:`partition` in a ``partition`` column, it is written without a shuffle.
        Otherwise it is rebalanced first to limit the number of files per partition.
        """
        commit_id = uuid.uuid4().hex
        target = self._root / "data" / commit_id
        self._arranged(rows).write.options(**_FILE_OPTIONS).partitionBy(
            PARTITION
        ).parquet(target.path)

        folders = {
            key: list(paths)
            for key, paths in self._version.folders.items()
            if key not in replacing
        }
        for entry in target.names():
            if entry.startswith(f"{PARTITION}="):
                folders.setdefault(entry.removeprefix(f"{PARTITION}="), []).append(
                    f"data/{commit_id}/{entry}"
                )
        version = _Version(
            self._version.partitioning,
            self._version.number + 1,
            rows.drop(PARTITION).schema.jsonValue(),
            folders,
            {**self.progress, **progress},
        )
        staging_file = self._root / "versions" / f"{commit_id}.draft"
        staging_file.write_text(json.dumps(asdict(version)))
        staging_file.publish_as(self._root / "versions" / f"{version.number:012d}.json")
        self._version = version

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append ``rows`` and compact fragmented partitions in the same commit."""
        fragmented_partitions = {
            key
            for key, paths in self._version.folders.items()
            if len(paths) >= MAX_FOLDERS
        }
        if fragmented_partitions:
            rows = rows.drop(PARTITION).unionByName(self.read(fragmented_partitions))
        self.write(rows, fragmented_partitions, **progress)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes``."""
        if not self.exists:
            self.write(combine(changes), **progress)
            return
        affected_partitions = self.partitions_of(changes)
        self.write(
            combine(self.read(affected_partitions).unionByName(changes)),
            affected_partitions,
            **progress,
        )

    def replace(self, keys: DataFrame, rows: DataFrame, **progress: Any) -> None:
        """Replace all existing rows matching ``keys`` with ``rows``. Keys with no replacement rows are deleted."""
        if not self.exists:
            self.write(rows, **progress)
            return
        affected_partitions = self.partitions_of(keys)
        unmatched_rows = self.read(affected_partitions).join(
            keys, keys.columns, "left_anti"
        )
        self.write(rows.unionByName(unmatched_rows), affected_partitions, **progress)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier versions or interrupted writes, for a retention job to delete."""
        referenced_folders = {
            folder for paths in self._version.folders.values() for folder in paths
        }
        all_folders = (
            f"data/{commit_id}/{entry}"
            for commit_id in (self._root / "data").names()
            for entry in (self._root / "data" / commit_id).names()
            if entry != "_SUCCESS"
        )
        return [
            (self._root / folder).path
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if PARTITION in rows.columns:
            return rows
        return rows.withColumn(PARTITION, self.partition).hint("rebalance", PARTITION)
