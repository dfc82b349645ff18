"""Streaming views of each well's status and drilling progress."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, to_date, when

from boreline.functions.clock import OUTAGE_SECONDS, period_start, seconds_interval
from boreline.functions.readings import DRILLING, is_finite, on_bottom, finite_or_null
from boreline.operators.joins import lookup_join
from boreline.operators.samples import Windows, cast_channels, section_samples
from boreline.schemas import READINGS, SECTION_KEY, WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import partition_by_wells, partition_by_wells_and_period
from boreline.streaming.base import SummaryJob

# Initial partial aggregates for one sample: its count and depth range, and the sum and count for mean ROP.
_DEPTH_RANGE = (
    "1L AS sample_count",
    "hole_depth AS min_depth",
    "hole_depth AS max_depth",
)
_RATE_TOTAL = ("rop AS rop_total", "bigint(rop IS NOT NULL) AS rop_count")
_MEAN_RATE = "try_divide(rop_total, rop_count) AS mean_rop"


def _merge_aggregates(*sum_columns: str) -> list[Column]:
    """Return aggregate expressions that merge depth ranges and sum the sample count and ``sum_columns``."""
    sums = [expr(f"sum({name}) AS {name}") for name in ("sample_count", *sum_columns)]
    return [
        *sums,
        expr("min(min_depth) AS min_depth"),
        expr("max(max_depth) AS max_depth"),
    ]


class WellStatus(SummaryJob):
    """Tracks each well's latest sample, maximum depth and latest on-bottom timestamp."""

    columns = (WELL, "timepoint", *READINGS)

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder, partition_by_wells(spark))
        self._names = catalog.select(WELL, "well_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cast_channels(stream)

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate per well. ``max`` on a struct forces a sort, so compare only samples at the latest timepoint."""
        totals = checkpoint_snapshot(
            batch.groupBy(WELL).agg(
                expr("max(timepoint) AS last_ts"),
                expr("max(hole_depth) AS max_depth"),
                F.max(when(on_bottom(), col("timepoint"))).alias("last_on_bottom_ts"),
                expr("count(*) AS sample_count"),
            )
        )
        with_last_ts = lookup_join(
            batch, totals.select(WELL, "last_ts"), [WELL], "left"
        )
        last_samples = with_last_ts.where(
            "last_ts IS NULL OR timepoint = last_ts"
        ).select(WELL, struct("timepoint", *READINGS).alias("last_sample"))
        partials = last_samples.unionByName(
            totals.frame.drop("last_ts"), allowMissingColumns=True
        )
        return self.combine(partials).join(self._names, WELL, "left")

    def combine(self, partials: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name)
            for name in partials.columns
            if name not in (WELL, "sample_count")
        ]
        return partials.groupBy(WELL).agg(
            *max_exprs, F.sum("sample_count").alias("sample_count")
        )

    def result(self) -> DataFrame:
        fields = [
            f"last_sample.{name}"
            for name in ("timepoint AS last_ts", "hole_depth", "rop", "rsup", "rsub")
        ]
        return self.table.read().selectExpr(
            WELL, "well_name", *fields, "max_depth", "last_on_bottom_ts", "sample_count"
        )


class TrailingFootage(SummaryJob):
    """Tracks each well's depth range over a 24-hour window that slides on the hour."""

    columns = (WELL, "timepoint", "hole_depth")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, partition_by_wells_and_period(spark, "period_end", "month")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        samples = stream.where(is_finite("hole_depth")).withColumn(
            "hour", period_start("timepoint", "1 hour")
        )
        return samples.selectExpr(WELL, "hour", *_DEPTH_RANGE)

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate by hour to avoid exploding every sample into 24 windows."""
        period_ends = expr(
            "explode(sequence(hour + INTERVAL 1 HOUR, hour + INTERVAL 24 HOURS, INTERVAL 1 HOUR))"
        )
        return (
            batch.groupBy(WELL, "hour")
            .agg(*_merge_aggregates())
            .withColumn("period_end", period_ends)
            .drop("hour")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(WELL, "period_end").agg(*_merge_aggregates())

    def result(self) -> DataFrame:
        return self.table.read().withColumn("footage", expr("max_depth - min_depth"))


class DrillingSessions(SummaryJob):
    """Sessionizes drilling samples, splitting on gaps over ``gap_seconds``. Late samples can merge two sessions."""

    columns = (WELL, "timepoint", "hole_depth", "rop", "rsup")

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = OUTAGE_SECONDS
    ):
        super().__init__(spark, folder, partition_by_wells(spark))
        self._gap_seconds = gap_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        drilling = cast_channels(stream.where(col("rsup") == DRILLING))
        return drilling.selectExpr(
            WELL,
            "timepoint AS start_ts",
            "timepoint AS end_ts",
            *_DEPTH_RANGE,
            *_RATE_TOTAL,
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate into tumbling windows of ``gap_seconds``, which are too short to contain a session gap."""
        return self._spells(
            batch.withColumn(
                "spell", period_start("start_ts", f"{self._gap_seconds} seconds")
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        window = Window.partitionBy(WELL).orderBy("start_ts")
        prev_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partials.withColumn(
            "after_break",
            col("start_ts") - prev_end > seconds_interval(self._gap_seconds),
        )
        return self._spells(
            flagged.withColumn("spell", count_if("after_break").over(window))
        )

    def result(self) -> DataFrame:
        footage = "max_depth - min_depth AS footage"
        return self.table.read().selectExpr(
            WELL, "start_ts", "end_ts", "sample_count", footage, _MEAN_RATE
        )

    @staticmethod
    def _spells(partials: DataFrame) -> DataFrame:
        bounds = (expr("min(start_ts) AS start_ts"), expr("max(end_ts) AS end_ts"))
        return (
            partials.groupBy(WELL, "spell")
            .agg(*bounds, *_merge_aggregates("rop_total", "rop_count"))
            .drop("spell")
        )


class SectionProgress(SummaryJob):
    """Tracks the daily depth range and mean on-bottom ROP per well and hole section."""

    columns = (WELL, "timepoint", "hole_depth", "rop", "rsup", "rsub")
    _KEY = (*SECTION_KEY, "sample_date")

    def __init__(self, spark: SparkSession, folder: str, windows: Windows):
        super().__init__(
            spark, folder, partition_by_wells_and_period(spark, "sample_date", "month")
        )
        self._windows = checkpoint_snapshot(windows)

    def prepare(self, stream: DataFrame) -> DataFrame:
        samples = stream.where(is_finite("hole_depth")).withColumns(
            {
                "rop": when(on_bottom(), finite_or_null("rop")),
                "on_bottom_count": when(on_bottom(), 1).otherwise(0),
            }
        )
        return samples.selectExpr(
            WELL, "timepoint", "on_bottom_count", *_DEPTH_RANGE, *_RATE_TOTAL
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        return self.combine(
            section_samples(batch, self._windows).withColumn(
                "sample_date", to_date("timepoint")
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._KEY).agg(
            *_merge_aggregates("on_bottom_count", "rop_total", "rop_count")
        )

    def result(self) -> DataFrame:
        measures = (
            "sample_count",
            "min_depth",
            "max_depth",
            "on_bottom_count",
            _MEAN_RATE,
        )
        return self.table.read().selectExpr(*self._KEY, *measures)
