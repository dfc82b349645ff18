"""Persist depth profiles to an append-only CSV directory or an incrementally refreshed table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from boreline.functions.clock import timestamp_ntz_lit
from boreline.modes import INTERMEDIATE
from boreline.operators.profile import curve_lateral_profile, depth_chunk
from boreline.operators.samples import filter_wells, prune_to_windows
from boreline.schemas import WELL
from boreline.sources.csv import StagedAppend, append_csv, read_csv, stage_append
from boreline.sources.files import Location
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import VersionedTable


def select_export_columns(profile: DataFrame) -> DataFrame:
    """Select the dashboard columns: depth, channels, any cumulative hours (infinity where flagged) and well name."""
    if "is_infinite" in profile.columns:
        profile = profile.withColumn(
            "cum_hours", expr("if(is_infinite, double('inf'), cum_hours)")
        )
    return profile.drop(WELL, "is_infinite")


def append_profile_csv(profile: DataFrame, output_dir: str) -> DataFrame:
    """Append the :func:`select_export_columns` output to a CSV directory and return the checkpointed profile."""
    profile = checkpoint_snapshot(_partition_and_sort(profile)).frame
    append_csv(select_export_columns(profile), output_dir)
    return profile


class ProfileArchive:
    """An append-only CSV directory of intermediate-section profiles, with one profile per well.

    Each run's wells are published atomically, and existing wells are skipped. Appends are therefore
    idempotent: an interrupted run can be retried, and repeating a completed run adds nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        numeric_fields_ddl = ", ".join(
            f"{name} double" for name in ("depth", *INTERMEDIATE.channels)
        )
        self._schema = StructType.fromDDL(
            f"{numeric_fields_ddl}, well_name string, {WELL} long"
        )
        Location(spark, folder).make_folder()

    def read(self) -> DataFrame:
        return read_csv(self._spark, self._folder, self._schema, header=False)

    def stage(self, profile: DataFrame) -> StagedAppend:
        """Stage the wells that are not yet in the archive, without publishing them."""
        new_wells = profile.join(self.read().select(WELL).distinct(), WELL, "left_anti")
        return stage_append(
            _partition_and_sort(new_wells).select(*self._schema.names), self._folder
        )

    def append(self, profile: DataFrame) -> None:
        self.stage(profile).publish()


def refresh_profiles(
    table: VersionedTable,
    traces: DataFrame,
    windows: DataFrame,
    loaded_before: datetime | None = None,
) -> None:
    """Incrementally refresh stored curve and lateral profiles with the samples loaded since the last run.

    Only wells with newly loaded samples are recomputed, and ``refreshed`` flags those written after
    the initial run. The high-water mark is committed together with the rows, so samples that
    arrive later must have a ``loaded_at`` strictly after it.
    """
    if loaded_before is not None:
        traces = traces.where(col("loaded_at") < timestamp_ntz_lit(loaded_before))
    new_samples = traces
    high_water_mark = table.progress.get("loaded_through")
    if high_water_mark is not None:
        new_samples = traces.where(
            col("loaded_at")
            > timestamp_ntz_lit(datetime.fromisoformat(high_water_mark))
        )
    changed_wells = checkpoint_snapshot(
        new_samples.groupBy(WELL).agg(F.max("loaded_at").alias("loaded_at")),
        newest=expr("string(max(loaded_at))"),
    )
    if table.exists and not changed_wells.row_count:
        return
    profile = curve_lateral_profile(
        *prune_to_windows(traces, filter_wells(windows, changed_wells))
    )
    updates = profile.withColumn("refreshed", lit(table.exists))
    table.replace(
        changed_wells.for_join().select(WELL),
        updates,
        loaded_through=changed_wells.measures["newest"],
    )


def _partition_and_sort(profile: DataFrame) -> DataFrame:
    """Repartition and sort by depth so each well's bins share one file, unless there are too many for one task."""
    return profile.repartition(WELL, depth_chunk()).sortWithinPartitions(WELL, "depth")
