"""Fleet-wide benchmarks of typical and best drilling performance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics import fleet
from boreline.modes import CURVE_LATERAL, MODES
from boreline.operators.profile import mode_profiles
from boreline.plans.common import (
    AS_OF,
    resolve_output_folder,
    read_section_windows,
    read_traces,
    read_windows,
)
from boreline.sources.parquet import overwrite_table
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation


def fleet_profile_benchmark(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the distribution of ROP, weight on bit and rotary speed across wells per 90 ft depth bin."""
    windows = read_windows(spark, data, as_of=as_of)
    return fleet.compute_profile_benchmark(
        mode_profiles(
            read_traces(spark, data), windows, MODES, fleet.BENCHMARK_CHANNELS
        )
    )


def composite_best_well(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a composite curve and lateral from the fastest well per 90 ft bin, with drilling parameters and hours."""
    windows = read_windows(spark, data, [CURVE_LATERAL], as_of)
    profiles = mode_profiles(
        read_traces(spark, data), windows, [CURVE_LATERAL], fleet.COMPOSITE_CHANNELS
    )
    return fleet.build_composite_best_well(profiles).drop("phase_mode")


def well_hours_versus_fleet(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each well's drilling hours with the hours needed for the same footage at the fleet's median ROP."""
    windows = checkpoint_snapshot(read_windows(spark, data, as_of=as_of))
    return fleet.compare_hours_to_fleet(
        mode_profiles(read_traces(spark, data), windows, MODES, ["rop"]), windows
    )


def parameter_rop_grid(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a heat map of ROP by weight on bit and rotary speed, per hole section."""
    return fleet.build_parameter_rop_grid(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )


def phase_duration_rollup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Roll up drilling duration by hole section and year, with subtotals across all years."""
    return fleet.build_phase_duration_rollup(read_section_windows(spark, data))


def channel_correlations(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute correlations between the seven sensor channels while drilling, per hole section."""
    return fleet.compute_channel_correlations(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )
