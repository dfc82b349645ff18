"""Alerts on differential pressure spikes, which indicate that the mud motor is stalling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from boreline.functions.clock import period_start
from boreline.functions.readings import on_bottom
from boreline.modes import CURVE_LATERAL
from boreline.schemas import WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import VersionedTable, partition_by_wells_and_period
from boreline.streaming.base import StreamJob, is_batch_committed


class PressureAlerts(StreamJob):
    """Stores the hours whose peak on-bottom pressure exceeds ``factor`` times the hourly mean.

    Aggregates are persisted for every hour, so later samples can raise, update or retract an alert.
    """

    columns = (WELL, "timepoint", "diff_press", "rsup", "rsub")

    def __init__(self, spark: SparkSession, folder: str, factor: float = 2.0):
        partitioning = partition_by_wells_and_period(spark, "hour_start", "month")
        super().__init__(spark, folder, partitioning)
        self._hours = VersionedTable(spark, f"{folder}/hours", partitioning)
        self._factor = factor

    def prepare(self, stream: DataFrame) -> DataFrame:
        on_bottom_samples = stream.where(
            on_bottom(min_diff_press=CURVE_LATERAL.min_diff_press)
        )
        return on_bottom_samples.withColumn(
            "hour_start", period_start("timepoint", "1 hour")
        ).selectExpr(
            WELL,
            "hour_start",
            "1L AS sample_count",
            "diff_press AS total",
            "struct(-diff_press AS negated, timepoint) AS peak",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint_snapshot(_hourly_totals(batch)).frame
        if not is_batch_committed(self._hours, batch_id):
            self._hours.merge(batch_totals, _hourly_totals, batch_id=batch_id)
        affected_partitions = self._hours.partitions_of(batch_totals)
        hourly_stats = self._hours.read(affected_partitions).selectExpr(
            WELL,
            "hour_start",
            "sample_count",
            "total / sample_count AS mean_diff_press",
            "-peak.negated AS max_diff_press",
            "peak.timepoint AS peak_ts",
        )
        alerts = hourly_stats.where(
            col("max_diff_press") > self._factor * col("mean_diff_press")
        )
        self.table.write(alerts, replacing=affected_partitions, batch_id=batch_id)


def _hourly_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour_start", WELL).agg(
        expr("sum(sample_count) AS sample_count"),
        expr("sum(total) AS total"),
        expr("min(peak) AS peak"),
    )
