"""Deduplicate samples in the same shuffle that partitions them for writing to a table.

A bucket (``lot``) is a table partition or, if that is too large for one task, a subset of its well-hours. Adjacent
samples are similar, so whole hours compress far better than scattered rows, both in a shuffle and in a file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from boreline.functions.clock import period_start
from boreline.operators.joins import lookup_join, split_by_keys
from boreline.operators.shuffles import repartition_by_row_count
from boreline.schemas import WELL
from boreline.settings import task_rows
from boreline.sources.scratch import Snapshot, checkpoint_snapshot
from boreline.sources.versioned import PARTITION, VersionedTable

WELL_HOUR = (WELL, "hour")

DedupFunction = Callable[[DataFrame, Sequence[str]], DataFrame]
"""A function that deduplicates a DataFrame on the given columns."""


def with_hour(samples: DataFrame) -> DataFrame:
    """Add an ``hour`` column with each sample's timepoint truncated to the hour."""
    return samples.withColumn("hour", period_start("timepoint", "1 hour"))


def hourly_counts(samples: DataFrame) -> Snapshot:
    """Count samples per well and ``hour``. The hour is also aliased as ``timepoint`` to derive the table partition."""
    return checkpoint_snapshot(with_hour(samples).groupBy(*WELL_HOUR).count()).select(
        "*", "hour AS timepoint"
    )


def deduplicate_in_buckets(
    table: VersionedTable,
    samples: DataFrame,
    hour_counts: DataFrame,
    keys: Sequence[str],
    deduplicate: DedupFunction,
) -> DataFrame:
    """Deduplicate samples on ``keys``, which must include well and timepoint, and partition them for writing.

    ``hour_counts`` holds the :func:`hourly_counts` of the samples, or of each of their parts; it only sizes the tasks.
    """
    max_task_rows = task_rows(samples.sparkSession)
    per_partition = hour_counts.groupBy(table.partition.alias(PARTITION))
    sizes = checkpoint_snapshot(
        per_partition.agg(
            F.sum("count").alias("size"), F.max("count").alias("busiest_hour")
        ),
        total=expr("coalesce(sum(size), 0)"),
        largest=expr("coalesce(max(size), 0)"),
        busiest_hour=expr("coalesce(max(busiest_hour), 0)"),
    )
    df = with_hour(samples).withColumn("draw", F.hash(*WELL_HOUR))
    if sizes.measures["busiest_hour"] > max_task_rows:
        # Heavy duplication or a stuck clock can skew an hour. Deduplicate it first, then distribute it by key hash.
        hot_hours = checkpoint_snapshot(
            hour_counts.where(col("count") > max_task_rows)
            .select(*WELL_HOUR)
            .distinct()
        )
        hot_rows, other_rows = split_by_keys(df, hot_hours, WELL_HOUR)
        df = other_rows.unionByName(
            deduplicate(hot_rows, keys).withColumn("draw", F.hash(*keys))
        )
    df = df.withColumn(PARTITION, table.partition)
    bucket_columns = [PARTITION]
    if sizes.measures["largest"] > max_task_rows:
        oversized = sizes.where(col("size") > max_task_rows).select(
            PARTITION, f"ceil(size / {max_task_rows}) AS lots"
        )
        df = lookup_join(df, oversized, [PARTITION], "left").withColumn(
            "lot", expr("pmod(draw, coalesce(lots, 1))")
        )
        bucket_columns.append("lot")
    bucketed = repartition_by_row_count(
        df.select(*samples.columns, *bucket_columns),
        sizes.measures["total"],
        *bucket_columns,
    )
    return deduplicate(bucketed, [*bucket_columns, *keys]).drop("lot")
