"""Tests for smoothing and depth binning, covering hand-computed cases and invariants."""

import math
import random
import re

import pytest

from boreline.analytics.fleet import build_composite_best_well
from boreline.jobs.profile_store import append_profile_csv
from boreline.modes import CURVE_LATERAL
from boreline.operators.profile import (
    cumulative_hours,
    curve_lateral_profile,
    intermediate_profile,
    mode_profiles,
    smoothed_traces,
)
from boreline.operators.series import build_sample_series
from boreline.operators.smoothing import rolling_mean
from boreline.schemas import CHANNELS
from boreline.settings import TASK_ROWS
from tests.support.compare import assert_same_rows
from tests.support.plans import find_plan_nodes, get_formatted_plan
from tests.support.rows import frame, sample, collect_sorted_tuples, make_time_windows


def build_small_profile(spark, wells, bin_ft=10, max_bins=None):
    """Build a profile from ``{well: [(depth, rop), ...]}`` using a two-sample rolling mean and ``bin_ft`` bins."""
    rows = [
        sample(n, depth, well, rop=rop)
        for well, points in wells.items()
        for n, (depth, rop) in enumerate(points)
    ]
    return curve_lateral_profile(
        frame(spark, rows, "traces"),
        make_time_windows(spark, "cl", *wells),
        2,
        bin_ft,
        max_bins,
    )


def test_bins_are_right_inclusive_and_empty_bins_are_preserved(spark):
    depths = [100, 104, 110, 115, 118, 120, 135, 140, 143]
    rops = [10, 20, 30, None, 60, 20, 40, 100, 500]
    profile_df = build_small_profile(spark, {1: list(zip(depths, rops, strict=True))})
    expected = [(10, 20, 0.5), (20, 40, 0.75), (30, None, None), (40, 50, 0.95)]
    assert collect_sorted_tuples(profile_df, "depth", "rop", "cum_hours") == expected


def test_wells_without_a_full_bin_are_skipped_without_error(spark):
    wells = {
        1: [(100.9, 1), (105, 1), (109.9, 1)],
        2: [(200, 1), (500, 1), (150, 1)],
        3: [(1e300, 1), (100, 1)],
        5: [],
        6: [(100.9, 4), (1e300, 4), (110, 6)],
    }
    assert collect_sorted_tuples(
        build_small_profile(spark, wells), "well_info_id", "depth", "rop"
    ) == [(6, 10, 5)]


def test_corrupt_last_depth_generates_all_bins_without_changing_valid_bins(
    spark, tmp_path
):
    valid_points = [(1000 + 45 * n, 50 + n) for n in range(23)]
    profile_df = append_profile_csv(
        build_small_profile(
            spark, {1: valid_points, 2: [*valid_points, (1e8, None)]}, bin_ft=90
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(profile_df.groupBy("well_info_id").count()) == [
        (1, 11),
        (2, (10**8 - 1000) // 90),
    ]
    non_null_dfs = [
        profile_df.where(f"well_info_id = {well} AND rop IS NOT NULL")
        for well in (1, 2)
    ]
    assert collect_sorted_tuples(
        non_null_dfs[0], "depth", "rop", "cum_hours"
    ) == collect_sorted_tuples(non_null_dfs[1], "depth", "rop", "cum_hours")
    assert len(list(tmp_path.rglob("*.csv"))) > 2


def test_depths_beyond_int64_range_are_binned(spark):
    assert build_small_profile(spark, {1: [(1e19, 1), (1e19 + 2048, 1)]}).count() == 204


def test_wells_exceeding_max_bins_are_skipped_and_logged(spark, caplog):
    wells = {
        3: [(100, 1), (1e15, 1)],
        4: [(-1e300, 1), (1e300, 1)],
        6: [(100, 4), (110, 6)],
    }
    assert collect_sorted_tuples(
        build_small_profile(spark, wells, max_bins=1000), "well_info_id", "depth"
    ) == [(6, 10)]
    assert all(f"'well_info_id': {well}," in caplog.text for well in (3, 4))


def test_equal_readings_tie_regardless_of_earlier_values_and_resolve_to_lowest_well_id(
    spark,
):
    rng = random.Random(2)
    rows = [
        sample(
            n, n / (1 + well / 7), well, rop=150.1 if n >= 200 else rng.uniform(0, 3000)
        )
        for well in range(1, 7)
        for n in range(900)
    ]
    profile_df = mode_profiles(
        frame(spark, rows, "traces"),
        make_time_windows(spark, "cl", *range(1, 7)),
        [CURVE_LATERAL],
        CHANNELS,
    )
    assert collect_sorted_tuples(
        build_composite_best_well(profile_df).where("depth = 450"),
        "well_count",
        "well_info_id",
    ) == [(6, 1)]


def test_zero_rop_makes_subsequent_cumulative_hours_infinite(spark):
    bins_df = frame(
        spark,
        [(1, 10, 20), (1, 20, 0), (1, 30, None), (1, 40, 50)],
        "well long, depth double, rop double",
    )
    hours_df = cumulative_hours(bins_df, keys=["well"], bin_ft=10)
    expected = [(10, 0.5, False), (20, None, True), (30, None, False), (40, None, True)]
    assert (
        collect_sorted_tuples(hours_df, "depth", "cum_hours", "is_infinite") == expected
    )


@pytest.mark.parametrize("window_rows", [1, 7, 90, 101])
def test_value_affects_only_rolling_windows_that_contain_it(strained, window_rows):
    rops = (
        [0.1 * n for n in range(100)]
        + [1e300]
        + [0.0] * 100
        + [math.nan]
        + [2.5] * 100
        + [math.inf, 1.0]
    )
    traces_df = frame(
        strained, [sample(200 * n, n, rop=rop) for n, rop in enumerate(rops)], "traces"
    )
    smoothed_rows = collect_sorted_tuples(
        smoothed_traces(traces_df, make_time_windows(strained, "cl", 1), window_rows),
        "sample_no",
        "rop",
        "rotary",
    )
    assert len(smoothed_rows) == len(rops)
    for sample_no, rop, rotary in smoothed_rows:
        mean = (
            math.fsum(rops[sample_no - window_rows : sample_no]) / window_rows
            if sample_no >= window_rows
            else math.nan
        )
        assert rop == (
            pytest.approx(mean, rel=1e-14, abs=0) if math.isfinite(mean) else None
        )
        assert rotary == (70 if sample_no >= window_rows else None)


def test_diff_press_threshold_applies_only_to_curve_lateral_profile(spark):
    diff_pressures = [250, 100, math.nan, 100.1]
    traces_df = frame(
        spark,
        [
            sample(n, 10 * n, diff_press=pressure)
            for n, pressure in enumerate(diff_pressures)
        ],
        "traces",
    )
    intermediate_df = intermediate_profile(
        traces_df, make_time_windows(spark, "int", 1), window_rows=1, bin_ft=10
    )
    curve_lateral_df = curve_lateral_profile(
        traces_df, make_time_windows(spark, "cl", 1), window_rows=1, bin_ft=10
    )
    assert collect_sorted_tuples(intermediate_df, "depth", "rop") == [
        (10, 100),
        (20, 100),
        (30, 100),
    ]
    assert collect_sorted_tuples(curve_lateral_df, "depth", "rop") == [
        (10, None),
        (20, None),
        (30, 100),
    ]


def test_profile_is_independent_of_other_wells_and_row_order(spark):
    rng = random.Random(1)
    rows = [
        sample(30 * (n // 3), n / 2, rng.choice([1, 1, 2]), rop=rng.uniform(0, 300))
        for n in range(2000)
    ]
    all_wells_df = curve_lateral_profile(
        frame(spark, rows, "traces"), make_time_windows(spark, "cl", 1, 2)
    )
    single_well_rows = [row for row in reversed(rows) if row["well_info_id"] == 1]
    single_well_df = curve_lateral_profile(
        frame(spark, single_well_rows, "traces").repartition(5),
        make_time_windows(spark, "cl", 1),
    )
    assert_same_rows(
        single_well_df.toArrow(), all_wells_df.where("well_info_id = 1").toArrow()
    )


@pytest.mark.parametrize("options", [{"window_rows": 0}, {"bin_ft": 0}])
def test_window_and_bin_sizes_must_be_positive(spark, options):
    with pytest.raises(ValueError):
        intermediate_profile(
            frame(spark, [], "traces"), make_time_windows(spark, "int", 1), **options
        )


@pytest.mark.parametrize("window_rows", [1, 2, 7, 90, 101])
def test_array_based_rolling_mean_exactly_matches_window_based_result(
    spark, window_rows
):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set(TASK_ROWS, "64")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rops = [{150: None, 300: 1e300}.get(n, rng.uniform(0, 300)) for n in range(500)]
    rows = [
        sample(200 * n, n, well, rop=rop)
        for well in (1, 2)
        for n, rop in enumerate(rops)
    ]
    series = build_sample_series(frame(session, rows, "traces"), ["well_info_id"])
    array_means_df = rolling_mean(series, ["rop"], window_rows, keeping=["hole_depth"])
    assert collect_sorted_tuples(array_means_df) == collect_sorted_tuples(
        rolling_mean(series, ["rop"], window_rows), *array_means_df.columns
    )


def test_profile_smoothing_uses_enough_partitions_and_no_window_operator(small_tasks):
    traces_df = frame(small_tasks, [sample(600 * n, n) for n in range(1200)], "traces")
    plan = get_formatted_plan(
        mode_profiles(
            traces_df, make_time_windows(small_tasks, "cl", 1), [CURVE_LATERAL], ["rop"]
        )
    )
    (shuffle,) = find_plan_nodes(plan, "Exchange", "hole_depth")
    assert int(re.search(r"hashpartitioning\(.*, (\d+)\)", shuffle)[1]) >= 12
    assert not find_plan_nodes(plan, "Window", "hole_depth")
