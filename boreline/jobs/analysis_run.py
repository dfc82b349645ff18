"""End-to-end analysis of a well catalog: profiles and best footage per mode, plus a per-well run log."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from boreline.functions.readings import is_finite
from boreline.jobs.concurrency import run_concurrently
from boreline.jobs.inputs import read_phases
from boreline.modes import CURVE_LATERAL, Mode, get_modes_by_name
from boreline.operators.footage import (
    BEST_COLUMNS,
    DAY_ROWS,
    NEXT_COLUMNS,
    argmax_progress,
    validate_lags,
)
from boreline.operators.phases import close_open_phase, phase_bounds, summarise_phases
from boreline.operators.profile import (
    build_bounded_series,
    cumulative_hours,
    depth_bound_aggregates,
    depth_profile,
)
from boreline.operators.samples import (
    is_drilling_sample,
    depth_samples,
    drilling_samples,
    filter_wells,
    join_traces_to_windows,
    label_well,
)
from boreline.operators.series import compute_sample_slice_stats, build_sample_series
from boreline.schemas import MODE_KEY, WELL
from boreline.sources.parquet import overwrite_table
from boreline.sources.scratch import Snapshot, checkpoint_snapshot
from boreline.sources.tables import DataLocation, read_tables


def run_analysis(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str,
    modes: Iterable[str] = ("int", "cl"),
    well_ids: Sequence[int] | None = None,
    as_of: datetime | None = None,
    lag_rows: int = DAY_ROWS,
) -> DataFrame:
    """Write ``<mode>/profile``, ``<mode>/best_footage`` and ``log`` under ``output_dir``; return the log.

    Arguments and input columns are validated before anything is written. All modes share three passes
    over the samples: slice statistics, profiles and footage. If a well cannot be analysed, the reason
    is logged as its ``outcome``.
    """
    selected_modes = get_modes_by_name(modes)
    lags = validate_lags([lag_rows])
    catalog, traces = (
        filter_wells(table, well_ids)
        for table in read_tables(spark, data, "well_info", "traces")
    )
    phase_summaries = checkpoint_snapshot(
        summarise_phases(read_phases(spark, data, well_ids=well_ids), selected_modes)
    )
    windows = phase_summaries.grown(
        phase_bounds(phase_summaries.frame).withColumn(
            "end_ts", close_open_phase(as_of)
        )
    )
    all_stats, drilling_stats = _compute_sample_stats(traces, windows, selected_modes)
    channels = list(
        dict.fromkeys(name for mode in selected_modes for name in mode.channels)
    )

    def write_profiles() -> list[DataFrame]:
        series = build_bounded_series(
            drilling_samples(traces, windows, selected_modes), MODE_KEY, drilling_stats
        )
        bins = checkpoint_snapshot(
            label_well(cumulative_hours(depth_profile(series, channels)), windows)
        ).frame
        for mode in selected_modes:
            hours_cols = ("cum_hours", "is_infinite") if mode is CURVE_LATERAL else ()
            _write_mode_results(
                bins,
                mode,
                ["depth", *mode.channels, *hours_cols, "well_name"],
                f"{output_dir}/{mode.name}/profile",
            )
        return [bins.select(*MODE_KEY, "depth")]

    def write_footage() -> list[DataFrame]:
        depth_series = build_sample_series(
            depth_samples(traces, windows), MODE_KEY, all_stats
        )
        best_footage = checkpoint_snapshot(
            argmax_progress(
                depth_series, lags, look_ahead=CURVE_LATERAL in selected_modes
            )
        ).frame
        for mode in selected_modes:
            look_ahead_cols = NEXT_COLUMNS if mode is CURVE_LATERAL else ()
            _write_mode_results(
                best_footage,
                mode,
                ["lag_rows", *BEST_COLUMNS, *look_ahead_cols],
                f"{output_dir}/{mode.name}/best_footage",
            )
        return [
            depth_series.census.frame.select(*MODE_KEY, "slice_rows"),
            best_footage.select(*MODE_KEY, "max_footage"),
        ]

    log_inputs = [
        phase_summaries.frame.select(*MODE_KEY, "is_stale", "is_complete"),
        *chain.from_iterable(run_concurrently(spark, write_profiles, write_footage)),
    ]
    return overwrite_table(
        _build_run_log(catalog, selected_modes, log_inputs), f"{output_dir}/log"
    )


def _compute_sample_stats(
    traces: DataFrame, windows: Snapshot, modes: Sequence[Mode]
) -> tuple[Snapshot, Snapshot]:
    """Compute slice statistics for all samples with a finite depth and for the drilling subset in one aggregation."""
    in_window = join_traces_to_windows(traces.where(is_finite("hole_depth")), windows)
    subset_flags = when(is_drilling_sample(modes), lit([False, True])).otherwise(
        lit([False])
    )
    combined_stats = compute_sample_slice_stats(
        in_window.withColumn("drills", explode(subset_flags)),
        [*MODE_KEY, "drills"],
        **depth_bound_aggregates(),
    )
    all_stats = combined_stats.where("NOT drills").select(
        f"* EXCEPT (drills, {', '.join(depth_bound_aggregates())})"
    )
    return all_stats, combined_stats.where("drills").select("* EXCEPT (drills)")


def _write_mode_results(
    results: DataFrame, mode: Mode, columns: Sequence[str], path: str
) -> None:
    overwrite_table(
        results.where(col("phase_mode") == mode.name).select(WELL, *columns), path
    )


def _build_run_log(
    catalog: DataFrame, modes: Sequence[Mode], log_inputs: Sequence[DataFrame]
) -> DataFrame:
    """Build one log row per well and mode. The inputs are unioned and aggregated in a single shuffle."""
    unioned = catalog.select(
        WELL, explode(lit([mode.name for mode in modes])).alias("phase_mode"), "api"
    )
    for df in log_inputs:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    outcome_sql = """CASE WHEN count(api) = 0 THEN 'no_api'
                      WHEN count(is_stale) = 0 THEN 'no_phase'
                      WHEN bool_or(is_stale) THEN 'stale'
                      WHEN NOT bool_or(is_complete) THEN 'one_phase'
                      WHEN count(slice_rows) = 0 THEN 'no_samples'
                      WHEN count(depth) = 0 THEN 'no_profile'
                      ELSE 'ok' END AS outcome"""
    return unioned.groupBy(*MODE_KEY).agg(
        expr(outcome_sql),
        expr("coalesce(sum(slice_rows), 0) AS sample_count"),
        expr("count(depth) AS profile_bins"),
        expr("max(max_footage) AS max_footage"),
    )
