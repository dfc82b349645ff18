"""Selecting, cleaning and labelling sensor samples."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from boreline.functions.readings import (
    ROTATING,
    is_finite,
    on_bottom,
    finite_or_null_columns,
)
from boreline.modes import MODES, Mode
from boreline.operators.joins import lookup_join
from boreline.operators.series import build_sample_series
from boreline.schemas import MODE_KEY, READINGS, SECTION_KEY, SENSORS, WELL
from boreline.sources.scratch import Snapshot, checkpoint_snapshot

Windows = DataFrame | Snapshot
"""Per-well time windows. Pass a snapshot to reuse them across steps without recomputation."""


def cast_channels(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null so that missing values have a single representation."""
    return samples.withColumns(
        finite_or_null_columns(name for name in samples.columns if name in READINGS)
    )


def filter_wells(
    df: DataFrame, wells: Iterable[int] | DataFrame | Snapshot | None
) -> DataFrame:
    """Keep the given wells, or all if ``None``. Literal ids must be integers and are pushed down to the scan."""
    if wells is None:
        return df
    if isinstance(wells, DataFrame | Snapshot):
        return lookup_join(df, wells.select(WELL), [WELL], "left_semi")
    well_ids = list(wells)
    for well_id in well_ids:
        if isinstance(well_id, bool) or not isinstance(well_id, Integral):
            raise ValueError(f"a well id must be an integer, got {well_id!r}")
    return df.where(col(WELL).isin([int(well_id) for well_id in well_ids]))


def strictly_between(start: Column, end: Column) -> Column:
    """Return a predicate matching samples strictly after ``start`` and before ``end``."""
    return (col("timepoint") > start) & (col("timepoint") < end)


def join_traces_to_windows(
    traces: DataFrame, windows: Windows, labels: Sequence[str] = MODE_KEY
) -> DataFrame:
    """Join each sample to every window of its well that strictly contains it, adding the ``labels`` columns."""
    joined = lookup_join(
        traces,
        checkpoint_snapshot(windows).select(*labels, "start_ts", "end_ts"),
        [WELL],
    )
    return joined.where(strictly_between(col("start_ts"), col("end_ts"))).drop(
        "start_ts", "end_ts"
    )


def prune_to_windows(
    traces: DataFrame, windows: DataFrame
) -> tuple[DataFrame, Snapshot]:
    """Return the samples within the windows' overall well id and time ranges, and a snapshot of the windows.

    Unlike the join to the windows, this filter is pushed down to the scan, which helps when there are few windows.
    """
    snapshot = checkpoint_snapshot(
        windows,
        first_well=F.min(WELL),
        last_well=F.max(WELL),
        start=F.min("start_ts").cast("string"),
        end=F.max("end_ts").cast("string"),
    )
    start, end = (
        lit(snapshot.measures[name]).cast("timestamp_ntz") for name in ("start", "end")
    )
    is_in_well_range = col(WELL).between(
        lit(snapshot.measures["first_well"]), lit(snapshot.measures["last_well"])
    )
    return traces.where(is_in_well_range & strictly_between(start, end)), snapshot


def section_samples(traces: DataFrame, windows: Windows) -> DataFrame:
    """Label samples with the hole section being drilled at the time, one row per matching section."""
    return join_traces_to_windows(traces, windows, SECTION_KEY)


def is_drilling_sample(
    modes: Sequence[Mode], rsub: Sequence[int] = (ROTATING,)
) -> Column:
    """Return a predicate matching window samples that qualify for their mode's profile."""
    if len(modes) == 1:
        return on_bottom(rsub, modes[0].min_diff_press)
    mode_conditions = [
        (col("phase_mode") == mode.name) & on_bottom(rsub, mode.min_diff_press)
        for mode in modes
    ]
    return reduce(operator.or_, mode_conditions)


def drilling_samples(
    traces: DataFrame,
    windows: Windows,
    modes: Sequence[Mode],
    rsub: Sequence[int] = (ROTATING,),
) -> DataFrame:
    """Return the cleaned on-bottom samples with a finite depth inside the modes' windows."""
    windowed = join_traces_to_windows(traces.where(is_finite("hole_depth")), windows)
    state_cols = ["rsub"] if len(rsub) > 1 else []
    return cast_channels(
        windowed.where(is_drilling_sample(modes, rsub)).select(
            *MODE_KEY, "timepoint", *SENSORS, *state_cols
        )
    )


def depth_samples(traces: DataFrame, windows: Windows) -> DataFrame:
    """Return the time and depth of all samples with a finite depth inside the windows, regardless of rig state."""
    with_depth = traces.where(is_finite("hole_depth")).select(
        WELL, "timepoint", "hole_depth"
    )
    return join_traces_to_windows(with_depth, windows)


def label_well(
    df: DataFrame, windows: Windows, keys: Sequence[str] = MODE_KEY
) -> DataFrame:
    """Add ``well_name`` from the operations records to per-window results."""
    return df.join(
        checkpoint_snapshot(windows).for_join().select(*keys, "well_name"), list(keys)
    )


def window_samples(
    traces: DataFrame, windows: Windows, modes: Sequence[Mode] = MODES
) -> DataFrame:
    """Return the numbered, labelled samples of every window; ``in_profile`` flags those used in profiles."""
    windows = checkpoint_snapshot(windows)
    windowed = cast_channels(
        join_traces_to_windows(
            traces.where(is_finite("hole_depth")).drop("loaded_at"), windows
        )
    )
    series = build_sample_series(windowed, MODE_KEY).knowing(
        windows.select(*MODE_KEY, "well_name")
    )
    in_profile = coalesce(is_drilling_sample(modes), lit(False)).alias("in_profile")
    return series.numbered("sample_no").select(
        *MODE_KEY, "sample_no", "well_name", "timepoint", *SENSORS, in_profile
    )
