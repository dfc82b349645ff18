"""Individual steps of the depth profile pipeline, starting from drilling samples, for both phase modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from boreline.functions import depth
from boreline.jobs import profile_store
from boreline.modes import CURVE_LATERAL, INTERMEDIATE, MODES
from boreline.operators import profile, smoothing
from boreline.operators.samples import drilling_samples
from boreline.operators.series import Series, build_sample_series
from boreline.plans.common import resolve_output_folder, read_traces, read_windows
from boreline.schemas import MODE_KEY
from boreline.sources.csv import read_csv
from boreline.sources.tables import DataLocation


def _read_drilling_samples(spark: SparkSession, data: DataLocation) -> DataFrame:
    return drilling_samples(read_traces(spark, data), read_windows(spark, data), MODES)


def _read_bounded_series(spark: SparkSession, data: DataLocation) -> Series:
    return profile.build_bounded_series(_read_drilling_samples(spark, data))


def _bin_series(series: Series) -> DataFrame:
    return profile.assign_bins(series.with_census(series.rows))


def rolling_mean(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the rolling mean rate of penetration (ROP) at each drilling sample."""
    smoothed_df = smoothing.rolling_mean(
        build_sample_series(_read_drilling_samples(spark, data), MODE_KEY), ["rop"]
    )
    return smoothed_df.select(*MODE_KEY, "sample_no", "hole_depth", "rop")


def depth_bounds(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the start and end depth of each drilling window, in whole feet."""
    bounds_df = profile.depth_bounds(_read_bounded_series(spark, data))
    return bounds_df.withColumns(
        {name: col(name).try_cast("long") for name in ("depth_in", "depth_out")}
    )


def bin_edges(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top and bottom measured depth of each full bin."""
    edges = (
        f"depth_in + {depth.STAND_FT} * (bin - 1) AS top_md",
        f"depth_in + {depth.STAND_FT} * bin AS bottom_md",
    )
    return profile.bin_edges(depth_bounds(spark, data)).selectExpr(
        *MODE_KEY, "bin", *edges
    )


def depth_bucket(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign drilling samples to depth bins, dropping samples outside all bins."""
    return _bin_series(_read_bounded_series(spark, data)).select(
        *MODE_KEY, "timepoint", "hole_depth", "bin"
    )


def fill_bin_spine(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count samples per bin, including empty bins."""
    series = _read_bounded_series(spark, data)
    filled_df = profile.fill_bin_spine(
        _bin_series(series), profile.bin_edges(profile.depth_bounds(series))
    )
    return filled_df.groupBy(*MODE_KEY, "bin").agg(
        count("hole_depth").alias("sample_count")
    )


def bin_mean(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the mean smoothed ROP per bin."""
    return profile.depth_profile(_read_bounded_series(spark, data), ["rop"])


def align_channels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return weight on bit, rotary speed and ROP per bin. The channels share bins, so no join is needed."""
    return profile.depth_profile(
        _read_bounded_series(spark, data), INTERMEDIATE.channels
    )


def depth_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the per-bin mean of each of the seven smoothed channels."""
    return profile.depth_profile(
        _read_bounded_series(spark, data), CURVE_LATERAL.channels
    )


def hours_per_bin(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each bin's drilling hours from its mean ROP. Bins with zero ROP are flagged ``is_infinite`` instead."""
    rop = col("rop")
    return bin_mean(spark, data).withColumns(
        {"hours": depth.hours_per_bin(rop), "is_infinite": rop.eqNullSafe(0)}
    )


def cumulative_hours(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute cumulative drilling hours by depth bin."""
    return profile.cumulative_hours(bin_mean(spark, data))


def append_profile_csv(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Append the intermediate profile to the CSV export and read the export back as a dashboard would."""
    folder = resolve_output_folder(spark, output, "profile-export")
    bins_df = profile.intermediate_profile(
        read_traces(spark, data), read_windows(spark, data, [INTERMEDIATE])
    )
    profile_store.append_profile_csv(bins_df, folder)
    return read_csv(
        spark, folder, profile_store.select_export_columns(bins_df).schema, header=False
    )
