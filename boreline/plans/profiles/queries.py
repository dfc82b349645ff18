"""Depth profiles, and the jobs that export and maintain them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from boreline.functions.clock import timestamp_ntz_lit
from boreline.jobs.analysis_run import run_analysis
from boreline.jobs.inputs import read_phases
from boreline.jobs.profile_store import (
    ProfileArchive,
    append_profile_csv,
    refresh_profiles,
)
from boreline.modes import CURVE_LATERAL, INTERMEDIATE
from boreline.operators import profile
from boreline.operators.phases import phase_windows
from boreline.operators.samples import filter_wells, prune_to_windows
from boreline.plans.common import (
    AS_OF,
    resolve_output_folder,
    read_traces,
    read_windows,
)
from boreline.schemas import WELL
from boreline.sources.csv import StagedAppend
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation
from boreline.sources.versioned import VersionedTable, partition_by_wells


def intermediate_profile(
    spark: SparkSession,
    data: DataLocation,
    as_of: datetime = AS_OF,
    output: str | None = None,
    max_bins: int | None = None,
) -> DataFrame:
    """Append intermediate profiles to CSV: smoothed weight on bit, rotary speed and ROP per 90 ft bin."""
    windows = read_windows(spark, data, [INTERMEDIATE], as_of)
    bins = profile.intermediate_profile(
        read_traces(spark, data), windows, max_bins=max_bins
    )
    return append_profile_csv(
        bins, resolve_output_folder(spark, output, "intermediate-profile")
    )


def curve_lateral_profile(
    spark: SparkSession,
    data: DataLocation,
    as_of: datetime = AS_OF,
    output: str | None = None,
    max_bins: int | None = None,
) -> DataFrame:
    """Append curve and lateral profiles to CSV: seven smoothed channels and drilling hours per 90 ft bin."""
    windows = read_windows(spark, data, [CURVE_LATERAL], as_of)
    bins = profile.curve_lateral_profile(
        read_traces(spark, data), windows, max_bins=max_bins
    )
    return append_profile_csv(
        bins, resolve_output_folder(spark, output, "curve-lateral-profile")
    )


def intermediate_profile_with_sliding(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the intermediate profile with sliding counted as drilling, including the sample count per bin."""
    windows = read_windows(spark, data, [INTERMEDIATE], as_of)
    return profile.intermediate_profile_with_sliding(read_traces(spark, data), windows)


def smoothed_traces(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute 90-sample rolling means over the curve and lateral at full resolution, for depth logs."""
    return profile.smoothed_traces(
        read_traces(spark, data), read_windows(spark, data, [CURVE_LATERAL], as_of)
    )


def selected_well_profile(
    spark: SparkSession,
    data: DataLocation,
    well_id: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the curve and lateral profile for one well, defaulting to the well with the most samples.

    The well and time window predicates are pushed down to the scan to skip unrelated data.
    """
    traces = read_traces(spark, data)
    well_ids = None if well_id is None else [well_id]
    windows = phase_windows(
        read_phases(spark, data, well_ids=well_ids), [CURVE_LATERAL], as_of
    )
    if well_id is None:
        snapshot = checkpoint_snapshot(windows)
        top_well_rows = (
            filter_wells(traces.groupBy(WELL).count(), snapshot)
            .orderBy(desc("count"), WELL)
            .take(1)
        )
        windows = filter_wells(snapshot.frame, [row[WELL] for row in top_well_rows])
    return profile.curve_lateral_profile(*prune_to_windows(traces, windows))


def well_analysis_run(
    spark: SparkSession,
    data: DataLocation,
    modes: tuple[str, ...] = ("int", "cl"),
    well_ids: list[int] | None = None,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write profiles and best footage for the catalog wells, and log each well's outcome or skip reason."""
    return run_analysis(
        spark,
        data,
        resolve_output_folder(spark, output, "analysis"),
        modes,
        well_ids,
        as_of,
    )


def profile_append_restart(
    spark: SparkSession,
    data: DataLocation,
    split_at: datetime = datetime(2024, 2, 1),
    as_of: datetime = AS_OF,
    output: str | None = None,
    simulate_failure: bool = True,
) -> DataFrame:
    """Build the profile archive in two runs, optionally interrupting and restarting the second, and read it back.

    The first run processes wells whose window starts before ``split_at``. With ``simulate_failure``, the second
    is interrupted at the worst-case point, with all rows staged but not yet published, and then rerun.
    """
    folder = resolve_output_folder(spark, output, "profile-archive")
    starts_before_split = col("start_ts") < timestamp_ntz_lit(split_at)

    def stage_profiles(predicate: Column) -> StagedAppend:
        windows = read_windows(spark, data, [INTERMEDIATE], as_of).where(predicate)
        bins = profile.intermediate_profile(
            *prune_to_windows(read_traces(spark, data), windows)
        )
        return ProfileArchive(spark, folder).stage(bins)

    stage_profiles(starts_before_split).publish()
    if simulate_failure:
        stage_profiles(~starts_before_split)
    stage_profiles(~starts_before_split).publish()
    return ProfileArchive(spark, folder).read()


def profile_incremental_refresh(
    spark: SparkSession,
    data: DataLocation,
    first_load_before: datetime = datetime(2024, 2, 15),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write curve and lateral profiles for the initial load, then incrementally refresh wells with newer data."""
    traces = read_traces(spark, data)
    windows = checkpoint_snapshot(
        read_windows(spark, data, [CURVE_LATERAL], as_of)
    ).frame
    table = VersionedTable(
        spark,
        resolve_output_folder(spark, output, "profiles"),
        partition_by_wells(spark),
    )
    refresh_profiles(table, traces, windows, loaded_before=first_load_before)
    refresh_profiles(table, traces, windows)
    return table.read()
