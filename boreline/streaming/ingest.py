"""Streaming ingestion and deduplication of sensor samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, lit, to_date

from boreline.operators.joins import lookup_join
from boreline.operators.lots import (
    WELL_HOUR,
    deduplicate_in_buckets,
    hourly_counts,
    with_hour,
)
from boreline.operators.ranking import first_per_group
from boreline.operators.samples import cast_channels
from boreline.operators.series import aggregate_preceding, build_sample_series
from boreline.schemas import READINGS, WELL
from boreline.sources.versioned import partition_by_wells_and_period
from boreline.streaming.base import StreamJob

_READING_KEY = (WELL, "timepoint", *READINGS)


class SampleIngest(StreamJob):
    """Stores each distinct reading once, with the load timestamp of its first delivery.

    Each batch is deduplicated against existing rows for the same wells and hours, so duplicates are
    detected however late they arrive.
    """

    columns = (*_READING_KEY, "loaded_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, partition_by_wells_and_period(spark, "timepoint", "week")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cast_channels(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = hourly_counts(batch)
        samples = batch.withColumn("is_new", lit(True))
        hour_counts = batch_counts.frame
        if self.table.exists:
            candidates = with_hour(
                self.table.read(self.table.partitions_of(hour_counts))
            )
            existing = lookup_join(
                candidates, batch_counts.select(*WELL_HOUR), WELL_HOUR, "left_semi"
            ).drop("hour")
            samples = samples.unionByName(existing.withColumn("is_new", lit(False)))
            hour_counts = hour_counts.union(hourly_counts(existing).frame)
        readings = deduplicate_in_buckets(
            self.table, samples, hour_counts, _READING_KEY, _deduplicate_readings
        )
        self.table.append(readings.where("is_new").drop("is_new"), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the reading count, distinct timepoint count and mean depth per well and date."""
        depths = self.table.read().select(WELL, "timepoint", "hole_depth")
        series = build_sample_series(
            depths, [WELL], earlier_ts=aggregate_preceding("max", "timepoint")
        )
        slices = series.bare_slices()
        slice_totals = slices.rows.groupBy(*slices.partition).agg(
            expr("count(*) AS readings"),
            expr("count(DISTINCT timepoint) AS timepoints"),
            expr("min(timepoint) AS first_ts"),
            expr("sum(hole_depth) AS depth_total"),
            expr("count(hole_depth) AS depth_count"),
        )
        return (
            series.with_census(slice_totals)
            .groupBy(WELL, to_date("first_ts").alias("sample_date"))
            .agg(
                expr("sum(readings) AS reading_count"),
                # A timepoint can span adjacent slices of a skewed hour, so avoid double-counting it.
                expr(
                    "sum(timepoints) - count_if(first_ts = earlier_ts) AS timepoint_count"
                ),
                expr("try_divide(sum(depth_total), sum(depth_count)) AS mean_depth"),
            )
        )


def _deduplicate_readings(samples: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, preferring the existing row, then the earliest ``loaded_at``."""
    return first_per_group(samples, key, ["is_new", asc_nulls_last("loaded_at")])
