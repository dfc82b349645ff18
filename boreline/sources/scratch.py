"""Intermediate results materialised in the cluster's shared checkpoint folder.

Materialising a result truncates its lineage, so losing an executor reruns one task rather than the
entire lineage. It also collects the size metrics used for all broadcast join decisions.
"""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from boreline.settings import broadcast_bytes
from boreline.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or active_folder
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="boreline-")
    if active_folder is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``<shared folder>/boreline/<application id>``."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/boreline/{app_id}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A materialised DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    row_count: int
    size_bytes: int
    measures: Mapping[str, Any]
    own_folder: Location | None = None

    def select(self, *exprs: str) -> "Snapshot":
        """Select a subset of columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*exprs))

    def where(self, condition: Column | str) -> "Snapshot":
        """Filter rows by ``condition``. The measured row count and size remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def grown(self, df: DataFrame, row_bytes: int = 0, copies: int = 1) -> "Snapshot":
        """Wrap a derived DataFrame with at most ``copies`` rows per input row, each up to ``row_bytes`` larger."""
        size_bytes = copies * (self.size_bytes + row_bytes * self.row_count)
        return replace(
            self, frame=df, row_count=copies * self.row_count, size_bytes=size_bytes
        )

    def release(self) -> None:
        """Delete the scratch table written by :func:`write_snapshot`. The snapshot must not be read afterwards."""
        if self.own_folder is not None:
            self.own_folder.delete()

    def superseded_by(self, rows: DataFrame, **measures: Column) -> "Snapshot":
        """Write the next iteration's snapshot, then :meth:`release` this one."""
        next_snapshot = write_snapshot(rows, **measures)
        self.release()
        return next_snapshot

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_bytes(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits the threshold, otherwise fall back to a shuffle join.

        If the average shuffle partition fits the threshold, hint a shuffle hash join to avoid sorting the other side.
        """
        if self.fits_broadcast:
            return broadcast(self.frame)
        spark = self.frame.sparkSession
        bytes_per_partition = self.size_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self.frame.hint("shuffle_hash")
            if bytes_per_partition <= broadcast_bytes(spark)
            else self.frame
        )


def checkpoint_snapshot(rows: DataFrame | Snapshot, **measures: Column) -> Snapshot:
    """Materialise a summary table once as a reliable checkpoint, observing the aggregates in ``measures``."""
    if isinstance(rows, Snapshot):
        return rows
    get_shared_folder(rows.sparkSession)
    return _materialise_with_metrics(
        rows, measures, lambda observed_df: observed_df.checkpoint()
    )


def write_snapshot(rows: DataFrame, **measures: Column) -> Snapshot:
    """Materialise a DataFrame like :func:`checkpoint_snapshot`, but as a Parquet table.

    Use this for large results, which benefit from column pruning, and for iterative algorithms, since
    Spark recomputes its size estimates from the files instead of compounding them across iterations.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    return replace(
        _materialise_with_metrics(rows, measures, write_and_reload),
        own_folder=Location(spark, folder),
    )


def _materialise_with_metrics(
    rows: DataFrame,
    measures: Mapping[str, Column],
    save: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation,
            expr("count(*) AS row_count"),
            expr(f"coalesce(sum({_row_bytes(rows.schema)}), 0) AS size_bytes"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    metrics = dict(observation.get)
    return Snapshot(
        saved_df, metrics.pop("row_count"), metrics.pop("size_bytes"), metrics
    )


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression estimating a row's in-memory size: 8 bytes per field plus variable-length data."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_bytes(field.dataType, f"{name}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            terms.append(f"coalesce(octet_length(to_json({name})), 0)")
    return " + ".join(terms)
