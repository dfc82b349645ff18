"""Hand-calculated and randomized test cases for best 24-hour footage."""

import random

import pytest

from boreline.analytics.progress import (
    compute_best_24h_footage,
    compute_days_versus_depth,
    build_footage_leaderboard,
)
from boreline.operators.footage import best_24h_footage, validate_lags, next_24h_footage
from tests.support.rows import (
    timestamp_at,
    frame,
    collect_sorted_tuples,
    make_time_windows,
)

DEPTH_SCHEMA = (
    "well_info_id long, phase_mode string, timepoint timestamp_ntz, hole_depth double"
)


def make_depth_df(spark, depths_by_well, step_seconds=1):
    rows = [
        (well, "cl", timestamp_at(step_seconds * n), depth)
        for well in depths_by_well
        for n, depth in enumerate(depths_by_well[well])
    ]
    return frame(spark, rows, DEPTH_SCHEMA)


def test_next_24h_footage_handles_ties_short_series_and_truncated_windows(spark):
    depths_by_well = {1: [0, 1, 5, 6, 7, 11, 12], 2: [0, 1, 2, 9, 9.5], 3: [0, 1]}
    assert collect_sorted_tuples(
        next_24h_footage(make_depth_df(spark, depths_by_well), lag_rows=2)
    ) == [
        (1, "cl", 2, 5, 0, 5, 7, 2, False),
        (2, "cl", 2, 8, 1, 9, 9.5, 0.5, True),
    ]


def test_lag_defaults_to_86400_rows(spark):
    samples_df = spark.range(200_000).selectExpr(
        "1L AS well_info_id",
        "'int' AS phase_mode",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS timepoint",
        "double(id + greatest(least(id, 150000) - 100000, 0)) AS hole_depth",
    )
    assert collect_sorted_tuples(best_24h_footage(samples_df)) == [
        (1, "int", 86_400, 136_400, 63_600, 200_000)
    ]


def test_lags_span_multiple_blocks(strained):
    rng = random.Random(2)
    depths_by_well = {
        well: [n + rng.randrange(30) for n in range(rng.randrange(20, 700))]
        for well in range(25)
    }
    expected = []
    for well, depths in depths_by_well.items():
        for lag in (lag for lag in (3, 40) if lag < len(depths)):
            _, end = min(
                (depths[n - lag] - depths[n], n) for n in range(lag, len(depths))
            )
            next_depth = depths[min(end + lag, len(depths) - 1)]
            best_window = (
                depths[end] - depths[end - lag],
                depths[end - lag],
                depths[end],
            )
            expected.append(
                (
                    well,
                    "cl",
                    lag,
                    *best_window,
                    next_depth,
                    next_depth - depths[end],
                    end + lag >= len(depths),
                )
            )
    assert (
        collect_sorted_tuples(
            next_24h_footage(
                make_depth_df(strained, depths_by_well, step_seconds=70),
                lag_rows=[40, 3],
            )
        )
        == expected
    )


@pytest.mark.parametrize("lag_rows", [0, -5, 1.5, "120", True, []])
def test_lag_must_be_positive_integer(lag_rows):
    with pytest.raises(ValueError, match="lag_rows"):
        validate_lags(lag_rows)


def test_time_based_24h_footage_matches_brute_force(spark):
    rng = random.Random(3)
    day_seconds = 86_400
    rows = []
    expected = []
    for well in range(60):
        step_seconds = rng.choice([600, 1800, 7000, 43_200])
        ticks = rng.choices(range(400), k=rng.randrange(1, 300))
        readings = [
            (step_seconds * tick, float(tick // 2 + rng.randrange(12)))
            for tick in ticks
        ]
        rows += [
            (well, "cl", timestamp_at(second), depth) for second, depth in readings
        ]
        depth_by_second = dict(sorted(readings))
        window_starts = {
            end: min(
                second for second in depth_by_second if second >= end - day_seconds
            )
            for end in depth_by_second
        }
        _, end = min(
            (depth_by_second[window_start] - depth_by_second[end], end)
            for end, window_start in window_starts.items()
        )
        start = window_starts[end]
        next_end = max(
            second for second in depth_by_second if second <= end + day_seconds
        )
        depth_metrics = (
            depth_by_second[start],
            depth_by_second[end],
            depth_by_second[next_end] - depth_by_second[end],
        )
        expected.append(
            (
                well,
                "cl",
                depth_by_second[end] - depth_by_second[start],
                timestamp_at(start),
                timestamp_at(end),
                *depth_metrics,
            )
        )
    assert (
        collect_sorted_tuples(
            compute_best_24h_footage(frame(spark, rows, DEPTH_SCHEMA))
        )
        == expected
    )


def test_footage_record_must_exceed_all_strictly_earlier_results(spark):
    day_and_footage_by_well = {
        1: (3, 500),
        2: (5, 500),
        3: (1, 100),
        4: (40, 400),
        5: (45, 900),
        6: (45, 800),
    }
    rows = [
        (well, "cl", footage, timestamp_at(days=day))
        for well, (day, footage) in day_and_footage_by_well.items()
    ]
    best_footage_df = frame(
        spark,
        rows,
        "well_info_id long, phase_mode string, max_footage double, to_ts timestamp_ntz",
    )
    leaderboard_df = build_footage_leaderboard(
        best_footage_df,
        make_time_windows(spark, "cl", *day_and_footage_by_well),
        places=2,
    )
    expected = [(1, 1, True), (2, 2, False), (5, 1, True), (6, 2, True)]
    assert (
        collect_sorted_tuples(leaderboard_df, "well_info_id", "place", "is_record")
        == expected
    )


def test_forward_fills_depth_for_days_without_samples(spark):
    hours_and_depths = [(-1, 999), (24, 100), (47.9, 300), (96, 250), (120, 340)]
    traces_df = frame(
        spark,
        [
            (1, None, timestamp_at(hours=hours), depth)
            for hours, depth in hours_and_depths
        ],
        DEPTH_SCHEMA,
    )
    curve_df = compute_days_versus_depth(
        traces_df, frame(spark, [(1, None, None, timestamp_at(), None)], "well_info")
    ).drop("well_info_id")
    assert collect_sorted_tuples(curve_df) == [
        (2, 2, 300, 200),
        (3, 0, 300, 0),
        (4, 0, 300, 0),
        (5, 1, 300, 0),
        (6, 1, 340, 40),
    ]
