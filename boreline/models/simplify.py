"""Douglas-Peucker simplification of time-depth curves, exact for curves of any length.

A *span* is the segment between two adjacent retained points. A span that fits in one task is simplified
there. Longer spans are split by a distributed search for the maximum-error point until the pieces fit.

On a noisy curve that point is often close to an endpoint, so each search would make little progress.
After such an unbalanced split, one task receives all points near the span's ends and bounding boxes for
its middle, and keeps splitting as long as no box could contain a point with a larger error.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from boreline.functions.clock import from_micros, to_micros
from boreline.functions.readings import is_finite
from boreline.operators.joins import split_by_keys
from boreline.operators.series import slice_series
from boreline.schemas import WELL
from boreline.settings import task_rows
from boreline.sources.scratch import Snapshot, checkpoint_snapshot, write_snapshot

# Errors are compared at this many decimal places so that floating-point noise does not break ties.
DECIMALS = 6

_HOUR_MICROS = 3_600_000_000
_POINT_SCHEMA = f"{WELL} long, time long, depth double"
_SPAN_KEY = (WELL, "opening", "closing")


def simplify_depth_curves(traces: DataFrame, tolerance_ft: float = 10.0) -> DataFrame:
    """Simplify each well's time-depth curve to a polyline within ``tolerance_ft`` of every point.

    Duplicate timepoints use their maximum depth. Ties on error are resolved in favour of the earliest point.
    """
    # A point row is a quarter of the size of a sample row, so a task can hold four times as many.
    max_rows = 4 * task_rows(traces.sparkSession)
    readings = traces.where(is_finite("hole_depth")).select(
        WELL, to_micros("timepoint").alias("time"), col("hole_depth").alias("depth")
    )
    large_wells = checkpoint_snapshot(
        traces.groupBy(WELL).count().where(col("count") > max_rows)
    )
    results = []
    if large_wells.row_count:
        long_curves, readings = split_by_keys(readings, large_wells, [WELL])
        partial_results = _simplify_long_curves(
            _number_points(long_curves), tolerance_ft, max_rows
        )
        results.append(reduce(DataFrame.unionByName, partial_results).distinct())
    results.append(_simplify_groups(readings, [WELL], tolerance_ft))
    simplified = reduce(DataFrame.unionByName, results)
    return simplified.select(
        WELL, from_micros("time").alias("timepoint"), col("depth").alias("hole_depth")
    )


def _number_points(readings: DataFrame) -> DataFrame:
    points = write_snapshot(
        readings.groupBy(WELL, "time").agg(F.max("depth").alias("depth"))
    ).frame
    numbered = slice_series(
        points, [WELL], ["time"], expr(f"time div {_HOUR_MICROS}")
    ).numbered("no")
    return write_snapshot(
        numbered.select(WELL, "no", "time", "depth", "series_rows")
    ).frame


def _simplify_long_curves(
    points: DataFrame, tolerance: float, max_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames whose union contains all retained points, with duplicates."""
    is_long = expr(f"closing.no - opening.no >= {max_rows}")
    endpoints = points.where("no IN (1, series_rows)")
    yield endpoints.select(WELL, "time", "depth")

    pending = _build_spans(endpoints, [WELL])
    short_spans = []
    while True:
        spans = write_snapshot(
            pending,
            long=count_if(is_long),
            shaved=count_if(is_long & col("was_shaved")),
        )
        short_spans.append(spans.frame.where(~is_long))
        yield spans.frame.selectExpr(WELL, "inline(array(opening, closing))").drop("no")
        if not spans.measures["long"]:
            break
        pending = _split_at_max_error(
            _get_span_points(points, spans, is_long & ~col("was_shaved"), max_rows),
            tolerance,
            max_rows,
        )
        if spans.measures["shaved"]:
            unbalanced_span_points = _get_span_points(
                points, spans, is_long & col("was_shaved"), max_rows
            )
            simplified_ends = write_snapshot(
                _simplify_span_ends(unbalanced_span_points, tolerance, max_rows)
            )
            yield simplified_ends.frame.select(WELL, "time", "depth")
            pending = pending.unionByName(
                _build_spans(simplified_ends.frame.where("bounds_rest"), [WELL, "span"])
            )

    all_short_spans = write_snapshot(reduce(DataFrame.unionByName, short_spans))
    span_points = _get_span_points(
        points, all_short_spans, lit(True), max_rows
    ).selectExpr(WELL, "opening.no AS span", "time", "depth")
    yield _simplify_groups(span_points, [WELL, "span"], tolerance)


def _build_spans(endpoints: DataFrame, keys: list[str]) -> DataFrame:
    point = struct("no", "time", "depth")
    spans = endpoints.groupBy(*keys).agg(
        F.min(point).alias("opening"), F.max(point).alias("closing")
    )
    return spans.select(*_SPAN_KEY, lit(False).alias("was_shaved"))


def _get_span_points(
    points: DataFrame, spans: Snapshot, condition: Column, max_rows: int
) -> DataFrame:
    """Return the points of the matching spans, including endpoints, using a range join bucketed by ``tile``."""
    buckets = expr(
        f"explode(sequence(opening.no div {max_rows}, closing.no div {max_rows})) AS tile"
    )
    bucketed_spans = checkpoint_snapshot(
        spans.frame.where(condition).select(*_SPAN_KEY, buckets)
    )
    bucketed_points = points.withColumn("tile", expr(f"no div {max_rows}"))
    return bucketed_points.join(bucketed_spans.for_join(), [WELL, "tile"]).where(
        "no BETWEEN opening.no AND closing.no"
    )


def _split_at_max_error(
    points: DataFrame, tolerance: float, max_rows: int
) -> DataFrame:
    """Split each span that exceeds the tolerance at its maximum-error point and return the two subspans."""
    line = "opening.depth + (closing.depth - opening.depth) * (time - opening.time) / (closing.time - opening.time)"
    error = expr(f"rint(abs(depth - ({line})) * 1e{DECIMALS}) / 1e{DECIMALS}")
    return (
        points.withColumn("error", error)
        .where((col("error") > tolerance) & expr("no > opening.no AND no < closing.no"))
        .groupBy(*_SPAN_KEY)
        .agg(expr("max_by(struct(no, time, depth), struct(error, -no)) AS worst"))
        .selectExpr(
            WELL,
            "stack(2, opening, worst, worst, closing) AS (opening, closing)",
            f"least(worst.no - opening.no, closing.no - worst.no) < {max_rows // 4} AS was_shaved",
        )
    )


def _simplify_span_ends(
    points: DataFrame, tolerance: float, max_rows: int
) -> DataFrame:
    """Return the retained points near each span's ends; ``bounds_rest`` flags the remaining span's endpoints."""
    points_per_end = max_rows // 4
    is_near_end = f"least(no - opening.no, closing.no - no) < {points_per_end}"
    box_id = f"if({is_near_end}, -no, no div ((closing.no - opening.no) div {points_per_end} + 1))"
    boxes = points.groupBy(
        WELL, expr("opening.no AS span"), expr(f"{box_id} AS box")
    ).agg(
        *(expr(f"min({name}) AS {name}") for name in ("no", "time", "depth")),
        *(expr(f"max({name}) AS last_{name}") for name in ("time", "depth")),
    )
    schema = f"{_POINT_SCHEMA}, span long, no long, bounds_rest boolean"
    return boxes.groupBy(WELL, "span").applyInPandas(
        lambda span: _simplify_span_ends_local(span, tolerance), schema
    )


def _simplify_span_ends_local(boxes: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    boxes = boxes.sort_values("no")
    times = boxes["time"].to_numpy()
    depths = boxes["depth"].to_numpy()
    is_point = boxes["box"].to_numpy() < 0
    corners = [
        (t, d)
        for t in (times, boxes["last_time"].to_numpy())
        for d in (depths, boxes["last_depth"].to_numpy())
    ]
    first = 0
    last = len(boxes) - 1
    middle = np.argmin(is_point)
    end_spans = []
    while True:
        interior, line = slice(first + 1, last), (
            times[first],
            depths[first],
            times[last],
            depths[last],
        )
        error_bounds = reduce(
            np.maximum,
            (
                _compute_vertical_errors(t[interior], d[interior], *line)
                for t, d in corners
            ),
        )
        split_index = first + 1 + int(error_bounds.argmax())
        if not (error_bounds.max() > tolerance and is_point[split_index]):
            break
        end_spans.append(
            (first, split_index) if split_index < middle else (split_index, last)
        )
        first, last = (
            (split_index, last) if split_index < middle else (first, split_index)
        )
    is_remaining_endpoint = np.isin(np.arange(len(boxes)), [first, last])
    keep_mask = (
        _douglas_peucker_mask(times, depths, end_spans, tolerance)
        | is_remaining_endpoint
    )
    return boxes.assign(bounds_rest=is_remaining_endpoint).loc[
        keep_mask, [WELL, "time", "depth", "span", "no", "bounds_rest"]
    ]


def _simplify_groups(
    readings: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    """Simplify curves or spans that are known to fit in a single task."""

    def simplify(curve: pd.DataFrame) -> pd.DataFrame:
        points = curve.groupby([WELL, "time"], as_index=False)["depth"].max()
        spans = [(0, len(points) - 1)]
        return points[
            _douglas_peucker_mask(
                points["time"].to_numpy(), points["depth"].to_numpy(), spans, tolerance
            )
        ]

    return readings.groupBy(*keys).applyInPandas(simplify, _POINT_SCHEMA)


def _douglas_peucker_mask(
    times: np.ndarray,
    depths: np.ndarray,
    spans: list[tuple[int, int]],
    tolerance: float,
) -> np.ndarray:
    """Return a mask of retained points for spans given as endpoint indices. Splitting is vectorised across spans."""
    keep_mask = np.zeros(len(times), dtype=bool)
    first, last = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first, last = first[has_interior], last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(sizes.sum()) + np.repeat(first + 1 - offsets, sizes)
        line = (
            np.repeat(values[endpoint], sizes)
            for endpoint in (first, last)
            for values in (times, depths)
        )
        errors = _compute_vertical_errors(times[interior], depths[interior], *line)
        max_errors = np.maximum.reduceat(errors, offsets)
        max_positions = np.flatnonzero(errors == np.repeat(max_errors, sizes))
        needs_split = max_errors > tolerance
        split_indices = interior[
            max_positions[np.searchsorted(max_positions, offsets[needs_split])]
        ]
        keep_mask[split_indices] = True
        first, last = np.concatenate(
            [first[needs_split], split_indices]
        ), np.concatenate([split_indices, last[needs_split]])
    return keep_mask


def _compute_vertical_errors(
    times, depths, first_time, first_depth, last_time, last_depth
) -> np.ndarray:
    """Return each point's rounded vertical distance from the line through the two endpoints."""
    line = first_depth + (last_depth - first_depth) * (times - first_time) / (
        last_time - first_time
    )
    return np.abs(depths - line).round(DECIMALS)
