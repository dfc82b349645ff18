"""Fleet-wide benchmarks of typical and best performance, and per-well comparisons against them."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from boreline.functions.clock import interval_to_hours
from boreline.functions.depth import floor_to, hours_per_bin
from boreline.functions.readings import is_clean_sample, is_finite, on_bottom
from boreline.operators.joins import lookup_join
from boreline.operators.moments import covariance_name, compute_moments
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.samples import Windows, label_well, section_samples
from boreline.schemas import CHANNELS, MODE_KEY, WELL
from boreline.sources.scratch import checkpoint_snapshot

BENCHMARK_CHANNELS = ("rop", "wt_on_bit", "rotary")
COMPOSITE_CHANNELS = ("rop", "wt_on_bit", "rotary", "diff_press", "pump_rate")

_MODE_DEPTH_KEY = ["phase_mode", "depth"]


def compute_profile_benchmark(
    profiles: DataFrame, channels: Sequence[str] = BENCHMARK_CHANNELS
) -> DataFrame:
    """Compute the mean and percentiles of each channel across wells, per mode and depth."""
    values = checkpoint_snapshot(profiles).frame.unpivot(
        _MODE_DEPTH_KEY, list(channels), "channel", "value"
    )
    return aggregate_with_percentiles(
        values.where("value IS NOT NULL"),
        [*_MODE_DEPTH_KEY, "channel"],
        "value",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        count("*").alias("well_count"),
        avg("value").alias("mean_value"),
    )


def build_composite_best_well(profiles: DataFrame) -> DataFrame:
    """Return the fastest well and its parameters per mode and depth, with the composite's cumulative hours.

    ROP is compared to 11 digits so that means of identical readings tie. The smallest well ID breaks ties.
    """
    ranking_struct = f"struct(-rint(1e11 * ln(rop)) AS slowness, {WELL}, {', '.join(COMPOSITE_CHANNELS)})"
    fastest = (
        checkpoint_snapshot(profiles.where("rop > 0"))
        .frame.groupBy(*_MODE_DEPTH_KEY)
        .agg(expr("count(*) AS well_count"), expr(f"min({ranking_struct}) AS best"))
        .select(*_MODE_DEPTH_KEY, "well_count", "best.*")
        .drop("slowness")
    )
    cumulative_hours = F.sum(hours_per_bin(col("rop"))).over(
        Window.partitionBy("phase_mode").orderBy("depth")
    )
    return fastest.withColumn("best_cum_hours", cumulative_hours)


def compute_fleet_median_rop(bins: DataFrame) -> DataFrame:
    """Compute ``fleet_rop``, the median ROP across wells per mode and depth. Expects bins with an ROP value."""
    return aggregate_with_percentiles(bins, _MODE_DEPTH_KEY, "rop", {"fleet_rop": 0.5})


def compare_hours_to_fleet(profiles: DataFrame, windows: Windows) -> DataFrame:
    """Compare each well's drilling hours to the hours its depth bins would take at the fleet median ROP."""
    bins = checkpoint_snapshot(profiles.where("rop > 0")).frame
    hours = (
        lookup_join(bins, compute_fleet_median_rop(bins), _MODE_DEPTH_KEY)
        .groupBy(*MODE_KEY)
        .agg(
            count("*").alias("bin_count"),
            F.sum(hours_per_bin(col("rop"))).alias("well_hours"),
            F.sum(hours_per_bin(col("fleet_rop"))).alias("fleet_hours"),
        )
    )
    return label_well(hours, windows).selectExpr(
        *MODE_KEY,
        "well_name",
        "bin_count",
        "well_hours",
        "fleet_hours",
        "well_hours / fleet_hours AS hours_ratio",
    )


def build_parameter_rop_grid(
    traces: DataFrame, windows: Windows, weight_step: int = 5, rotary_step: int = 10
) -> DataFrame:
    """Compute mean and median ROP per hole section, weight-on-bit bin and rotary speed bin."""
    samples = section_samples(
        traces.where(on_bottom() & is_finite("rop", "wt_on_bit", "rotary")), windows
    )
    bin_columns = {
        "weight_from": floor_to("wt_on_bit", weight_step),
        "rotary_from": floor_to("rotary", rotary_step),
    }
    return aggregate_with_percentiles(
        samples.withColumns(bin_columns),
        ["hole_section", *bin_columns],
        "rop",
        {"median_rop": 0.5},
        count("*").alias("sample_count"),
        count_distinct(WELL).alias("well_count"),
        avg("rop").alias("mean_rop"),
    )


def build_phase_duration_rollup(windows: DataFrame) -> DataFrame:
    """Aggregate durations of completed section windows by start year and section, with ``ALL`` subtotals."""
    durations = windows.where("NOT is_open AND end_ts > start_ts").select(
        WELL,
        expr("string(year(start_ts)) AS start_year"),
        "hole_section",
        interval_to_hours(expr("end_ts - start_ts")).alias("hours"),
    )
    with_subtotals = checkpoint_snapshot(durations).frame
    for dimension in ("start_year", "hole_section"):
        with_subtotals = with_subtotals.withColumn(
            dimension, expr(f"explode(array({dimension}, 'ALL'))")
        )
    return aggregate_with_percentiles(
        with_subtotals,
        ["start_year", "hole_section"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        count("*").alias("window_count"),
        count_distinct(WELL).alias("well_count"),
        avg("hours").alias("mean_hours"),
    )


def compute_channel_correlations(traces: DataFrame, windows: Windows) -> DataFrame:
    """Compute pairwise Pearson correlations between channels over each section's clean on-bottom samples."""

    def build_pair_expr(channel_a: str, channel_b: str) -> str:
        stddev_product = f"sqrt({covariance_name(channel_a, channel_a)}) * sqrt({covariance_name(channel_b, channel_b)})"
        both_vary = (
            f"min_{channel_a} < max_{channel_a} AND min_{channel_b} < max_{channel_b}"
        )
        return f"'{channel_a}', '{channel_b}', if({both_vary}, try_divide({covariance_name(channel_a, channel_b)}, {stddev_product}), NULL)"

    pair_exprs = [
        build_pair_expr(channel_a, channel_b)
        for channel_a, channel_b in combinations(sorted(CHANNELS), 2)
    ]
    samples = section_samples(traces.where(on_bottom() & is_clean_sample()), windows)
    correlations = expr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (channel_a, channel_b, correlation)"
    )
    sections = compute_moments(samples, ["hole_section"], CHANNELS).frame.select(
        "*", correlations
    )
    return sections.select(
        "hole_section", "channel_a", "channel_b", "sample_count", "correlation"
    )
