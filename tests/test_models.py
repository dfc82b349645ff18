"""Tests for fitted models and iterative algorithms on inputs with known results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from boreline.analytics.activity import stratified_sample
from boreline.models.alignment import align_to_fleet
from boreline.models.anomalies import find_anomalies
from boreline.models.clipping import sigma_clip_rop
from boreline.models.forecast import forecast_section_finish
from boreline.models.parameters import recommend_parameters, fit_rop_response
from boreline.models.prediction import classify_rig_state, predict_rop, predict_run_rop
from boreline.models.similarity import cluster_drilling_regimes
from boreline.models.simplify import simplify_depth_curves
from boreline.models.zones import segment_rop_zones
from boreline.schemas import CHANNELS
from tests.support import brute_force
from tests.support.rows import (
    timestamp_at,
    frame,
    sample,
    collect_sorted_tuples,
    make_time_windows,
)

PROFILE_SCHEMA = "well_info_id long, phase_mode string, depth double, rop double"


def make_profile_df(spark, rops_by_well):
    rows = [
        (well, "int", 90.0 * n, rop)
        for well, rops in rops_by_well.items()
        for n, rop in enumerate(rops, start=1)
    ]
    return frame(spark, rows, PROFILE_SCHEMA)


def make_lateral_windows(spark, *wells):
    return make_time_windows(spark, "LATERAL", *wells, column="hole_section")


def test_sigma_clipping_matches_brute_force_for_single_and_multiple_tasks(
    spark, strained
):
    rops_by_well = {
        "on the limit": [0.1] * 9 + [0.7],
        "equal": [0.3] * 50,
        "spiky": [100 + n / 7 for n in range(200)] + [400, 5000, -999.25],
        "endless": [n / 100 for n in range(100)] + [100.0**n for n in range(1, 14)],
    }
    expected = []
    for name, values in rops_by_well.items():
        inliers, iterations = brute_force.clip(values)
        expected.append(
            (
                name,
                len(values),
                len(inliers),
                iterations,
                np.mean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert [row[3] for row in expected] == [0, 0, 2, 10]
    for session in (spark, strained):
        samples_df = frame(
            session,
            [(name, rop) for name in rops_by_well for rop in rops_by_well[name]],
            "name string, rop double",
        )
        brute_force.assert_matches_rows(
            sigma_clip_rop(samples_df, ["name"]).toPandas(), expected
        )


def test_rop_zones_split_at_change_points_and_break_ties_by_shallowest_split(spark):
    rops_by_well = {
        1: [50] * 4 + [None] + [150] * 3 + [90] * 5,
        2: [80, 80.1] * 5,
        3: [1, 500, 1, 500, 1],
        4: [0, 0, 0, 9, 0, 0, 0],
    }
    assert collect_sorted_tuples(
        segment_rop_zones(make_profile_df(spark, rops_by_well)),
        "well_info_id",
        "zone_no",
        "first_depth",
        "bin_count",
    ) == [
        (1, 1, 90, 4),
        (1, 2, 540, 3),
        (1, 3, 810, 5),
        (2, 1, 90, 10),
        (3, 1, 90, 5),
        (4, 1, 90, 3),
        (4, 2, 360, 4),
    ]


def test_depth_shifted_profile_aligns_with_zero_cost(spark):
    baseline_rops = [10, 50, 20, 70, 70]
    aligned_df = align_to_fleet(
        make_profile_df(
            spark, {1: baseline_rops, 2: baseline_rops, 3: [10, 10, 50, 20, 70]}
        ),
        batch_bins=4,
    )
    (_, _, baseline_shift), _, (_, cost, shift) = collect_sorted_tuples(
        aligned_df, "well_info_id", "alignment_cost", "mean_shift_ft"
    )
    assert (baseline_shift, cost, shift) == (0, 0, 60)


def test_simplification_is_exact_for_curves_exceeding_task_row_limit(strained):
    rng = np.random.default_rng(7)
    steps = np.arange(700)
    curves = {
        1: np.cumsum(rng.choice([0, 0, 1, 9], 700)).astype(float),
        2: np.where(steps % 2, 5000 - 3.0 * steps, steps),
        3: np.where(steps % 2, 2000 + 3.0 * steps, steps),
        4: np.full(700, 55.5),
        5: np.array([1.0]),
    }
    rows = [
        sample(100 * n, depth, well)
        for well in curves
        for n, depth in enumerate(curves[well])
    ]
    traces_df = frame(strained, rows, "traces")
    expected = [
        (well, timestamp_at(100 * n), depths[n])
        for well, depths in curves.items()
        for n in brute_force.simplify_douglas_peucker(
            100_000_000 * steps[: len(depths)], depths
        )
    ]
    assert collect_sorted_tuples(simplify_depth_curves(traces_df)) == expected


def make_power_law_samples(count, well=1, first_second=0):
    rng = random.Random(first_second)
    drilling_params = [
        (rng.uniform(10, 40), rng.uniform(40, 120)) for _ in range(count)
    ]
    return [
        sample(
            first_second + n,
            5000,
            well,
            wt_on_bit=wob,
            rotary=rpm,
            rop=0.5 * wob**0.9 * rpm**0.6,
        )
        for n, (wob, rpm) in enumerate(drilling_params)
    ]


def test_rop_response_recovers_exponents_unless_features_are_constant_or_collinear(
    spark,
):
    constant_rows = [
        row | {"rotary": 70.1} for row in make_power_law_samples(30, well=2)
    ]
    collinear_rows = [
        row | {"rotary": 3 * row["wt_on_bit"]}
        for row in make_power_law_samples(30, well=3)
    ]
    traces_df = frame(
        spark,
        make_power_law_samples(30)
        + constant_rows
        + collinear_rows
        + make_power_law_samples(29, well=4),
        "traces",
    )
    fitted_row, *unfitted_rows = collect_sorted_tuples(
        fit_rop_response(traces_df, make_lateral_windows(spark, 1, 2, 3, 4)).drop(
            "hole_section"
        )
    )
    assert fitted_row == pytest.approx((1, 30, math.log(0.5), 0.9, 0.6, 1.0))
    assert unfitted_rows == [
        (2, 30, None, None, None, None),
        (3, 30, None, None, None, None),
    ]


def test_rop_predictions_are_accurate_without_target_leakage(spark):
    train_rows = make_power_law_samples(200)
    test_rows = make_power_law_samples(50, first_second=1000)
    predictions, relabelled_predictions = (
        collect_sorted_tuples(
            predict_rop(frame(spark, train_rows + rows, "traces"), timestamp_at(1000)),
            "sample_no",
            "predicted_rop",
        )
        for rows in (test_rows, [row | {"rop": 1.0} for row in test_rows])
    )
    assert [rop for _, rop in predictions] == pytest.approx(
        [row["rop"] for row in test_rows], rel=0.1
    )
    assert dict(predictions) == pytest.approx(dict(relabelled_predictions))


def test_predictions_are_null_without_training_data(spark):
    traces_df = frame(spark, make_power_law_samples(1), "traces")
    assert collect_sorted_tuples(
        predict_rop(traces_df, timestamp_at(0)), "predicted_rop"
    ) == [(None,)]
    assert collect_sorted_tuples(
        classify_rig_state(traces_df, timestamp_at(0)), "activity", "predicted_activity"
    ) == [("rotating", None)]
    documents_df = frame(
        spark,
        [("u", [{"_id": "a", "effectiveROP": {"section": {"curve": 40.0}}}])],
        "bha_docs",
    )
    bha_df = frame(spark, [("a", "u", 8.5)], "bha")
    wellbore_df = frame(spark, [("u", "U 1H", timestamp_at())], "wellbore")
    assert collect_sorted_tuples(
        predict_run_rop(bha_df, documents_df, wellbore_df, timestamp_at())
    ) == [("a", "curve", 8.5, 40.0, None)]


def test_anomaly_scores_are_unit_invariant_and_require_invertible_covariance(spark):
    rng = random.Random(8)
    rows = [
        sample(n, 10, **{name: rng.uniform(90, 110) for name in CHANNELS})
        for n in range(300)
    ]
    rows[7]["ctor"] = 400
    traces_df = frame(spark, rows, "traces")
    windows_df = make_lateral_windows(spark, 1)
    ((anomaly_ts, score),) = collect_sorted_tuples(
        find_anomalies(traces_df, windows_df), "timepoint", "score"
    )
    rescaled_df = traces_df.withColumns(
        {"pressure": col("pressure") * 6894.76, "rop": col("rop") + 1e9}
    )
    assert anomaly_ts == timestamp_at(7) and collect_sorted_tuples(
        find_anomalies(rescaled_df, windows_df), "score"
    ) == [(pytest.approx(score),)]
    for degenerate_col in (lit(70.1), expr("2 * rop - pressure")):
        assert (
            find_anomalies(
                traces_df.withColumn("rotary", degenerate_col), windows_df
            ).count()
            == 0
        )


@pytest.mark.parametrize("spike", [9_999_999, 1e11])
def test_two_channel_spike_does_not_mask_anomalies_in_section(spark, spike):
    rng = random.Random(10)
    rows = [
        sample(n, 10, **{name: rng.uniform(9, 11) for name in CHANNELS})
        for n in range(5000)
    ]
    rows[3] |= {"ctor": spike, "wt_on_bit": spike}
    rows[9] |= {"ctor": 20}
    actual = collect_sorted_tuples(
        find_anomalies(frame(spark, rows, "traces"), make_lateral_windows(spark, 1)),
        "timepoint",
        "score",
    )
    readings = np.array([[row[name] for name in CHANNELS] for row in rows])
    expected_scores = len(rows) * np.square(
        np.linalg.qr(readings - readings.mean(axis=0)).Q
    ).sum(axis=1)
    assert actual == [
        (timestamp_at(n), pytest.approx(expected_scores[n], rel=1e-4)) for n in (3, 9)
    ]


@pytest.mark.parametrize(
    "levels", [[1.0] * 300 + [2.0, 3.0, 3.001, 900.0], [5.0] * 9, [2.0, 1.0, 2.0]]
)
def test_low_cardinality_bins_get_one_regime_per_value_ordered_by_rop(spark, levels):
    schema = ", ".join(
        ["well_info_id long", *(f"{name} double" for name in ("depth", *CHANNELS))]
    )
    bins_df = frame(
        spark,
        [(1, 90.0 * n, *[level] * 6, 70.1) for n, level in enumerate(levels)],
        schema,
    )
    actual = collect_sorted_tuples(
        cluster_drilling_regimes(bins_df), "depth", "regime", "distance"
    )
    assert [regime for _, regime, _ in actual] == [
        1 + sorted(set(levels)).index(level) for level in levels
    ]
    assert max(distance for _, _, distance in actual) < 1e-9


def test_regimes_are_independent_of_input_partitioning(spark):
    channel_exprs = [
        f"double(hash(id, {n}) % 100) AS {name}" for n, name in enumerate(CHANNELS)
    ]
    bins_df = spark.range(400).selectExpr(
        "id % 7 AS well_info_id", "double(id) AS depth", *channel_exprs
    )
    original_rows, repartitioned_rows = (
        collect_sorted_tuples(cluster_drilling_regimes(df), "depth", "regime")
        for df in (bins_df, bins_df.repartition(3))
    )
    assert original_rows == repartitioned_rows


def test_stratified_sample_is_deterministic_and_uniform(spark):
    traces_df = frame(
        spark,
        [sample(1000 * n, n, well) for well in range(600) for n in range(10)],
        "traces",
    )
    sampled_rows = collect_sorted_tuples(
        stratified_sample(traces_df, size=3), "well_info_id", "hole_depth"
    )
    assert sampled_rows == collect_sorted_tuples(
        stratified_sample(traces_df.repartition(3), size=3),
        "well_info_id",
        "hole_depth",
    )
    assert np.bincount(
        [int(depth) for _, depth in sampled_rows]
    ) / 600 == pytest.approx([0.3] * 10, abs=0.06)


def test_forecasts_for_held_out_wells_outperform_median_baseline(spark):
    rng = random.Random(9)
    rop_by_well = {well: rng.uniform(50, 150) for well in range(40)}
    durations = {well: rng.gauss(8000, 300) / rop for well, rop in rop_by_well.items()}
    observed_hours = {
        well: hours if well < 25 else 0.6 * hours for well, hours in durations.items()
    }
    traces = [
        sample(900 * n, 9000 + rop_by_well[well] * n / 4, well)
        for well, hours in observed_hours.items()
        for n in range(int(4 * hours))
    ]
    windows = [
        (well, "LATERAL", timestamp_at(), timestamp_at(hours=hours), well >= 25)
        for well, hours in observed_hours.items()
    ]
    windows += [
        (50, "LATERAL", timestamp_at(), timestamp_at(hours=1), True),
        (51, "CURVE", timestamp_at(), timestamp_at(hours=1), True),
    ]
    windows += [
        (52, "LATERAL", timestamp_at(), timestamp_at(hours=9), True),
        (0, "CURVE", timestamp_at(hours=-9), timestamp_at(hours=-1), True),
    ]
    catalog = [
        {
            "well_info_id": well,
            "rig_release": timestamp_at(hours=5) if well == 52 else None,
        }
        for well in range(53)
    ]
    schema = "well_info_id long, hole_section string, start_ts timestamp_ntz, end_ts timestamp_ntz, is_open boolean"
    tables = (
        frame(spark, traces, "traces"),
        frame(spark, windows, schema),
        frame(spark, catalog, "well_info"),
    )
    forecast_df = forecast_section_finish(*tables)

    *in_progress_rows, no_samples_row, no_history_row = collect_sorted_tuples(
        forecast_df, "well_info_id", "basis", "forecast_end_ts"
    )
    assert [row[:2] for row in in_progress_rows] == [
        (well, "footage") for well in range(25, 40)
    ]
    assert no_samples_row[:2] == (50, "duration") and no_history_row == (
        51,
        "unknown",
        None,
    )
    median_duration = np.median([durations[well] for well in range(25)])
    errors = [
        abs((end - timestamp_at()).total_seconds() / 3600 - durations[well])
        for well, _, end in in_progress_rows
    ]
    assert np.mean(errors) < 0.4 * np.mean(
        [abs(median_duration - durations[well]) for well in range(25, 40)]
    )


def make_constant_samples(well, rop, wob, count=10):
    return [sample(n, 9100, well, rop=rop, wt_on_bit=wob) for n in range(count)]


@pytest.mark.parametrize(("follower_rop", "hours_saved"), [(100, 5), (25, -10)])
def test_recommendations_ignore_outliers_and_sparse_data_and_are_evaluated_on_held_out_wells(
    spark, follower_rop, hours_saved
):
    train_rows = (
        make_constant_samples(1, 40, 20, count=500)
        + make_constant_samples(2, 50, 20)
        + make_constant_samples(3, 120, 38)
    )
    noise_rows = [
        sample(99, 9100, 2, rop=1e6, wt_on_bit=1e4),
        sample(0, 9499, 5, rop=900, wt_on_bit=5),
    ]
    held_out_rows = make_constant_samples(4, follower_rop, 36) + make_constant_samples(
        8, 50, 21
    )
    recommendations_df = recommend_parameters(
        frame(spark, train_rows + noise_rows + held_out_rows, "traces"),
        make_lateral_windows(spark, 1, 2, 3, 4, 5, 8),
    )
    assert collect_sorted_tuples(
        recommendations_df,
        "depth_from",
        "wt_on_bit",
        "expected_rop",
        "usual_rop",
        "well_count",
    ) == [(9000, (38 + 2 * 26) / 3, (120 + 2 * 70) / 3, 70, 3)]
    assert collect_sorted_tuples(
        recommendations_df, "held_out_wells", "followers", "hours_saved"
    ) == [(2, 1, hours_saved)]
