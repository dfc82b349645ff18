"""Tests for time accounting and sensor quality checks, using hand-computed cases that span hourly slices."""

import math
import re
from collections import Counter

import pytest

from boreline.analytics.activity import (
    compute_connection_times,
    rig_state_hours,
    compute_section_performance,
)
from boreline.analytics.lost_time import build_slide_sheet
from boreline.analytics.run_sensors import (
    summarize_run_sensors,
    compute_specific_energy,
)
from boreline.analytics.sensor_quality import (
    find_depth_reversals,
    fill_dropouts,
    find_frozen_sensor_runs,
    find_trace_gaps,
)
from tests.support.plans import find_plan_nodes, capture_saved_plans
from tests.support.rows import (
    timestamp_at,
    frame,
    sample,
    collect_sorted_tuples,
    make_time_windows,
)

RIG_STATE_CODES = {
    "R": (1, 1),
    "S": (1, 2),
    "c": (2, 0),
    "w": (3, 0),
    "t": (4, 0),
    "?": (None, None),
}


def make_state_timeline(spark, states):
    """Build one sample per :data:`RIG_STATE_CODES` key in ``states``, spaced 15 minutes and 10 ft apart."""
    codes = [RIG_STATE_CODES[state] for state in states]
    return frame(
        spark,
        [
            sample(900 * n, 10 * n, rsup=rsup, rsub=rsub)
            for n, (rsup, rsub) in enumerate(codes)
        ],
        "traces",
    )


def test_sample_duration_extends_to_next_sample_across_midnight_but_not_outages(spark):
    rows = [
        sample(86_000, 1),
        sample(86_900, 1, rsup=2),
        sample(86_900, 1, rsup=3),
        sample(87_260, 1, rsup=5),
    ]
    hours_df = rig_state_hours(frame(spark, [*rows, sample(88_160.5, 1)], "traces"))
    assert collect_sorted_tuples(
        hours_df.selectExpr("day(sample_date)", "activity", "total_hours")
    ) == [
        (1, "rotating", 0.25),
        (2, "circulating", 0.1),
        (2, "connection", 0),
        (2, "other", 0),
        (2, "rotating", 0),
    ]


def test_connections_are_bounded_by_drilling_and_exclude_trips(spark):
    connections_df = compute_connection_times(
        make_state_timeline(spark, "cRwc?ccwSwRctcRcRc")
    )
    assert collect_sorted_tuples(
        connections_df, "connection_no", "start_ts", "pause_seconds", "hole_depth"
    ) == [
        (1, timestamp_at(1800), 5400, 20),
        (2, timestamp_at(13_500), 900, 150),
    ]


def test_pause_does_not_end_slide(spark):
    slides_df = build_slide_sheet(make_state_timeline(spark, "RSScSSRRS"))
    assert collect_sorted_tuples(
        slides_df, "slide_no", "start_depth", "end_depth", "hours"
    ) == [(1, 10, 60, 0.75), (2, 80, 80, 0)]


def test_section_metrics_attribute_each_interval_to_its_first_sample(spark):
    metrics_df = compute_section_performance(
        make_state_timeline(spark, "RRRScR"),
        make_time_windows(spark, "CURVE", 1, column="hole_section"),
    )
    assert collect_sorted_tuples(metrics_df) == [(1, "CURVE", 40, 40, 40, 40, 32, 25)]


def test_gaps_exceed_threshold_and_report_max_depth_at_each_boundary(spark):
    readings = [
        (0, 5),
        (900, 7),
        (900, 9),
        (1800.5, None),
        (1800.5, 8),
        (1800.5, 6),
        (9000, math.nan),
    ]
    gaps_df = find_trace_gaps(
        frame(spark, [sample(*reading) for reading in readings], "traces")
    )
    assert collect_sorted_tuples(
        gaps_df, "gap_seconds", "depth_before", "depth_after"
    ) == [(900.5, 9, 8), (7199.5, 8, None)]


def test_frozen_run_ends_on_missing_value_but_not_on_pause(spark):
    torques = [1.0] * 10 + [math.nan] + [1.0] * 9 + [2.0] * 5 + [None] + [2.0] * 5
    rows = [
        sample(500 * n, n, ctor=torque, rsup=1 if torque else 2)
        for n, torque in enumerate(torques)
    ]
    runs_df = find_frozen_sensor_runs(frame(spark, rows, "traces"), ["ctor"])
    assert collect_sorted_tuples(
        runs_df, "start_ts", "stuck_value", "sample_count"
    ) == [(timestamp_at(0), 1, 10), (timestamp_at(10_000), 2, 10)]


def test_reversal_continues_while_running_max_exceeds_depth_by_over_two_feet(spark):
    depths = [100, 98, 90, 95, None, 97.9, 98, 97, 120, 110]
    episodes_df = find_depth_reversals(
        frame(
            spark, [sample(2000 * n, depth) for n, depth in enumerate(depths)], "traces"
        )
    )
    expected = [(1, 3, 100, 10), (2, 1, 100, 3), (3, 1, 120, 10)]
    assert (
        collect_sorted_tuples(
            episodes_df, "episode_no", "sample_count", "peak_depth", "max_setback"
        )
        == expected
    )


def test_forward_fill_does_not_propagate_imputed_values(spark):
    readings = [
        (0, None),
        (2699, 40),
        (2700, 50),
        (3000, -999.25),
        (3600, math.inf),
        (3600.5, None),
    ]
    filled_df = fill_dropouts(
        frame(spark, [sample(second, 1, rop=rop) for second, rop in readings], "traces")
    )
    expected = [
        (1, None, 0),
        (2, 40, 0),
        (3, 50, 0),
        (4, 50, 1),
        (5, 50, 1),
        (6, None, 0),
    ]
    assert (
        collect_sorted_tuples(filled_df, "sample_no", "rop", "filled_count") == expected
    )


def test_bha_run_includes_end_depth_and_excludes_start_depth(spark):
    traces_df = frame(
        spark,
        [sample(n, depth) for n, depth in enumerate([90, 100, 180, 181, 5000])],
        "traces",
    )
    schema = "well_uid string, bha_id string, md_start double, md_end double, well_info_id long"
    runs_df = frame(
        spark,
        [("u", "a", 90, 180, 1), ("u", "b", 99.5, 1e300, 1), ("u", "c", 181, 4000, 1)],
        schema,
    )
    assert collect_sorted_tuples(
        summarize_run_sensors(traces_df, runs_df), "bha_id", "sample_count"
    ) == [("a", 2), ("b", 4)]

    expected_energy = pytest.approx(
        1000 * (25 + 120 * math.pi * 70 * 8 / 100) / (math.pi * 8.5**2 / 4)
    )
    stands_df = compute_specific_energy(
        traces_df, runs_df, frame(spark, [("a", "u", 8.5), ("b", "u", 0.0)], "bha")
    )
    assert collect_sorted_tuples(
        stands_df, "bha_id", "depth_from", "median_energy"
    ) == [("a", 90, expected_energy), ("a", 180, expected_energy)]


def test_forward_fill_scales_partition_count_with_input_size(small_tasks):
    rows = [sample(600 * n, n, rop=n if n % 6 else None) for n in range(1200)]
    filled_df = fill_dropouts(frame(small_tasks, rows, "traces"))
    actual = collect_sorted_tuples(
        filled_df.selectExpr("sample_no", "rop", "spark_partition_id()")
    )
    assert [rop for _, rop, _ in actual] == [None] + [
        n if n % 6 else n - 1 for n in range(1, 1200)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 300


def test_forward_fill_uses_last_valid_value_per_channel_across_hour_boundary(spark):
    rows = [
        sample(3000, 1, rop=70, ctor=1),
        sample(3000, 2, rop=60, ctor=2),
        sample(3599, 3, rop=-999.25, ctor=3),
        sample(3601, 4, rop=None, ctor=None),
    ]
    assert collect_sorted_tuples(
        fill_dropouts(frame(spark, rows, "traces")), "sample_no", "rop", "ctor"
    )[-1] == (4, 60, 3)


def test_frozen_run_detection_uses_enough_partitions_and_prunes_unused_columns(
    small_tasks,
):
    rows = [sample(600 * n, n, ctor=n // 600) for n in range(1200)]
    with capture_saved_plans() as plans:
        runs_df = find_frozen_sensor_runs(frame(small_tasks, rows, "traces"), ["ctor"])
    (shuffle,) = find_plan_nodes("\n\n".join(plans), "Exchange", "ctor")
    assert (
        int(re.search(r"hashpartitioning\(.*, (\d+)\)", shuffle)[1]) >= 12
        and "rotary" not in shuffle
    )
    assert collect_sorted_tuples(runs_df, "stuck_value", "sample_count") == [
        (0, 600),
        (1, 600),
    ]
