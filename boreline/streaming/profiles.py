"""The curve and lateral profile of wells that are still being drilled."""

from pyspark.sql import DataFrame, SparkSession

from boreline.functions.readings import is_finite, on_bottom
from boreline.modes import CURVE_LATERAL
from boreline.operators.profile import build_bounded_series, cumulative_hours
from boreline.operators.profile_totals import profile_from_totals, update_totals
from boreline.operators.samples import (
    Windows,
    drilling_samples,
    filter_wells,
    join_traces_to_windows,
    label_well,
)
from boreline.schemas import READINGS, WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import VersionedTable, partition_by_wells
from boreline.streaming.base import StreamJob, is_batch_committed


class LiveProfile(StreamJob):
    """Incrementally maintains the profile over all samples received so far.

    Partial aggregates are stored per hour and bin, so a batch smooths only the affected hours.
    A late sample can change a well's starting depth and shift every bin edge, so the qualifying
    samples are also persisted to allow a full recompute of that well.
    """

    columns = (WELL, "timepoint", *READINGS)

    def __init__(self, spark: SparkSession, folder: str, windows: Windows):
        super().__init__(spark, folder, partition_by_wells(spark))
        self._samples = VersionedTable(
            spark, f"{folder}/samples", partition_by_wells(spark)
        )
        self._totals = VersionedTable(
            spark, f"{folder}/totals", partition_by_wells(spark)
        )
        self._windows = checkpoint_snapshot(windows)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid_sample = is_finite("hole_depth") & on_bottom(
            min_diff_press=CURVE_LATERAL.min_diff_press
        )
        return stream.where(is_valid_sample)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        matched_samples = join_traces_to_windows(batch, self._windows, labels=[WELL])
        if not is_batch_committed(self._samples, batch_id):
            self._samples.append(matched_samples, batch_id=batch_id)
        affected_wells = checkpoint_snapshot(matched_samples.select(WELL).distinct())
        windows = checkpoint_snapshot(filter_wells(self._windows.frame, affected_wells))

        def read_affected_wells(table: VersionedTable) -> DataFrame:
            return filter_wells(
                table.read(table.partitions_of(affected_wells.frame)), affected_wells
            )

        history = drilling_samples(
            read_affected_wells(self._samples), windows, [CURVE_LATERAL]
        )
        series = build_bounded_series(history, [WELL])
        if not is_batch_committed(self._totals, batch_id):
            existing_totals = (
                read_affected_wells(self._totals) if self._totals.exists else None
            )
            totals = update_totals(series, CURVE_LATERAL.channels, existing_totals)
            self._totals.replace(affected_wells.for_join(), totals, batch_id=batch_id)
        bins = profile_from_totals(
            series, CURVE_LATERAL.channels, read_affected_wells(self._totals)
        )
        profile = label_well(cumulative_hours(bins, [WELL]), windows, [WELL])
        self.table.replace(affected_wells.for_join(), profile, batch_id=batch_id)
