"""Depth profiles: sensor channels smoothed over time, then averaged in stand-length depth bins."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from boreline.functions.depth import (
    STAND_FT,
    depth_bucket,
    hours_per_bin,
    time_depth_point,
    truncate_to_feet,
)
from boreline.functions.readings import ROTATING, SLIDING
from boreline.modes import CURVE_LATERAL, INTERMEDIATE, Mode
from boreline.operators.samples import Windows, drilling_samples, label_well
from boreline.operators.series import (
    CrossSliceAggregate,
    Series,
    aggregate_overall,
    build_sample_series,
)
from boreline.operators.smoothing import SMOOTHING_ROWS, rolling_mean
from boreline.schemas import CHANNELS, MODE_KEY, WELL
from boreline.sources.scratch import Snapshot, checkpoint_snapshot

# A corrupt first or last depth can give a well millions of empty bins, so tasks process them in chunks of this size.
CHUNK_BINS = 65_536

_log = logging.getLogger(__name__)


def depth_bound_aggregates() -> dict[str, CrossSliceAggregate]:
    """Return the aggregates that :func:`build_bounded_series` requires in the slice statistics."""
    return {
        "depth_in": aggregate_overall("min", time_depth_point()),
        "depth_out": aggregate_overall("max", time_depth_point()),
    }


def build_bounded_series(
    samples: DataFrame, keys: Sequence[str] = MODE_KEY, census: Snapshot | None = None
) -> Series:
    """Slice samples for smoothing and add each series' ``depth_in`` and ``depth_out`` to the slice statistics.

    These are the depths of the first and last sample by time, truncated to feet, not the minimum and maximum depth.
    """
    aggregates = depth_bound_aggregates()
    series = build_sample_series(samples, keys, census, **aggregates)
    return series.deriving(
        {name: truncate_to_feet(col(f"{name}.hole_depth")) for name in aggregates}
    )


def depth_bounds(series: Series) -> DataFrame:
    """Return one row with ``depth_in`` and ``depth_out`` for each series from :func:`build_bounded_series`."""
    return series.census.frame.where("rows_before = 0").select(
        *series.keys, "depth_in", "depth_out"
    )


def bin_edges(bounds: DataFrame, bin_ft: int = STAND_FT) -> DataFrame:
    """Generate one row per full ``bin`` between the depth bounds, numbered from 1, with no limit on the count."""
    bin_count = _bin_count(bin_ft)
    chunk_start = col("bin")
    chunks = bounds.where(bin_count >= 1).withColumn(
        "bin", explode(sequence(lit(1), bin_count, lit(CHUNK_BINS)))
    )
    repartitioned = chunks.repartition(
        bounds.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.withColumn(
        "bin",
        explode(sequence(chunk_start, least(chunk_start + CHUNK_BINS - 1, bin_count))),
    )


def depth_chunk(bin_ft: int = STAND_FT) -> Column:
    """Return a profile row's chunk index, at :data:`CHUNK_BINS` bins per chunk. Valid depths all fall in chunk 0."""
    return floor(col("depth") / (bin_ft * CHUNK_BINS))


def assign_bins(samples: DataFrame, bin_ft: int = STAND_FT) -> DataFrame:
    """Add ``bin`` to samples that have depth bound columns, dropping those outside all full bins."""
    binned = samples.withColumn(
        "bin", depth_bucket(col("hole_depth"), col("depth_in"), bin_ft)
    )
    return binned.where(col("bin").between(1, _bin_count(bin_ft)))


def fill_bin_spine(binned: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a null-filled row for every bin so that bins without samples still appear after aggregation."""
    return binned.unionByName(edges, allowMissingColumns=True)


def bin_mean(
    binned: DataFrame,
    channels: Sequence[str],
    keys: Sequence[str] = MODE_KEY,
    bin_ft: int = STAND_FT,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Average all channels per bin in one aggregation; ``depth`` is the footage to the bottom of the bin."""
    depth = F.expr(f"bin * double({bin_ft}) AS depth")
    return binned.groupBy(*keys, depth).agg(
        *(F.expr(f"avg({name}) AS {name}") for name in channels), *extras
    )


def depth_profile(
    series: Series,
    channels: Sequence[str],
    window_rows: int = SMOOTHING_ROWS,
    bin_ft: int = STAND_FT,
    max_bins: int | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Average each smoothed channel per full depth bin of a :func:`build_bounded_series` result, keeping empty bins.

    Samples outside all bins still contribute to smoothing. ``extras`` are additional per-bin sample aggregates.
    A corrupt end depth such as 1e15 ft produces more bins than a job can generate. Set ``max_bins`` to
    guard against this: wells that exceed it are skipped, and a warning is logged for each.
    """
    if bin_ft <= 0:
        raise ValueError(f"bin_ft must be positive, got {bin_ft}")
    bounds = depth_bounds(series)
    if max_bins is not None:
        is_within_limit = _bin_count(bin_ft) <= max_bins
        for well in bounds.where(~is_within_limit).toLocalIterator():
            _log.warning(
                "no profile for %s: it spans more than %d bins", well.asDict(), max_bins
            )
        series = series.where(is_within_limit)
        bounds = bounds.where(is_within_limit)
    passthrough_cols = [
        "hole_depth",
        "depth_in",
        "depth_out",
        *(series.rows.columns if extras else ()),
    ]
    binned = assign_bins(
        rolling_mean(series, channels, window_rows, passthrough_cols), bin_ft
    )
    return bin_mean(
        fill_bin_spine(binned, bin_edges(bounds, bin_ft)),
        channels,
        series.keys,
        bin_ft,
        extras,
    )


def cumulative_hours(
    profile: DataFrame, keys: Sequence[str] = MODE_KEY, bin_ft: int = STAND_FT
) -> DataFrame:
    """Add ``cum_hours``, the cumulative drilling time down to each bin, and ``is_infinite``.

    A bin with a null ROP adds no time and has a null total. An ROP of zero implies infinite time: from that
    bin on, bins with a non-null ROP have ``is_infinite`` set and a null total.
    """
    rop = col("rop")
    # Only bins with an ROP must share a partition. Chunk the empty bins of a corrupt depth range to avoid skew.
    partition_spec = Window.partitionBy(
        *keys, when(rop.isNull(), depth_chunk(bin_ft)).otherwise(0)
    )
    cumulative_window = partition_spec.orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_stalled = bool_or(rop == 0).over(cumulative_window)
    hours = F.sum(hours_per_bin(rop, bin_ft)).over(cumulative_window)
    return profile.withColumns(
        {
            "cum_hours": when(rop.isNotNull() & ~is_stalled, hours),
            "is_infinite": rop.isNotNull() & is_stalled,
        }
    )


def mode_profiles(
    traces: DataFrame, windows: Windows, modes: Sequence[Mode], channels: Sequence[str]
) -> DataFrame:
    """Compute unlabelled profiles of the given channels for all the modes' windows in one pass."""
    return depth_profile(
        build_bounded_series(drilling_samples(traces, windows, modes)), channels
    )


def intermediate_profile(
    traces: DataFrame,
    windows: Windows,
    window_rows: int = SMOOTHING_ROWS,
    bin_ft: int = STAND_FT,
    max_bins: int | None = None,
) -> DataFrame:
    """Compute mean weight on bit, rotary speed and rate of penetration per bin of each intermediate window."""
    windows = checkpoint_snapshot(windows)
    series = build_bounded_series(
        drilling_samples(traces, windows, [INTERMEDIATE]), [WELL]
    )
    profile = depth_profile(
        series, INTERMEDIATE.channels, window_rows, bin_ft, max_bins
    )
    return label_well(profile, windows, [WELL])


def curve_lateral_profile(
    traces: DataFrame,
    windows: Windows,
    window_rows: int = SMOOTHING_ROWS,
    bin_ft: int = STAND_FT,
    max_bins: int | None = None,
) -> DataFrame:
    """Compute all seven channel means and the cumulative hours per bin of each curve and lateral window."""
    windows = checkpoint_snapshot(windows)
    series = build_bounded_series(
        drilling_samples(traces, windows, [CURVE_LATERAL]), [WELL]
    )
    profile = depth_profile(
        series, CURVE_LATERAL.channels, window_rows, bin_ft, max_bins
    )
    return label_well(cumulative_hours(profile, [WELL], bin_ft), windows, [WELL])


def intermediate_profile_with_sliding(traces: DataFrame, windows: Windows) -> DataFrame:
    """Compute the intermediate profile including sliding samples, with bottom depth and sample counts per bin."""
    windows = checkpoint_snapshot(windows)
    series = build_bounded_series(
        drilling_samples(traces, windows, [INTERMEDIATE], rsub=(ROTATING, SLIDING))
    )
    bin_stats = {
        "bottom_md": F.expr(f"max(depth_in + bin * double({STAND_FT}))"),
        "sample_count": count("hole_depth"),
        "sliding_count": count_if(col("rsub") == SLIDING),
    }
    profile = depth_profile(
        series,
        INTERMEDIATE.channels,
        extras=[expr.alias(name) for name, expr in bin_stats.items()],
    )
    return label_well(profile, windows).select(
        WELL, "depth", *INTERMEDIATE.channels, "well_name", *bin_stats
    )


def smoothed_traces(
    traces: DataFrame, windows: Windows, window_rows: int = SMOOTHING_ROWS
) -> DataFrame:
    """Return the smoothed curve and lateral channels at full resolution."""
    series = build_sample_series(
        drilling_samples(traces, windows, [CURVE_LATERAL]), [WELL]
    )
    return rolling_mean(series, CHANNELS, window_rows).select(
        WELL, "sample_no", "timepoint", "hole_depth", *CHANNELS
    )


def _bin_count(bin_ft: int) -> Column:
    return F.expr(f"floor((depth_out - depth_in) / {bin_ft})")
