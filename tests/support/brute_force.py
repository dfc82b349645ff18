"""Brute-force reference implementations and accuracy checks for queries that cannot be expressed in SQL.

Each check takes the query result as a pandas DataFrame and the database containing its input tables.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from boreline.schemas import CHANNELS, SENSORS, WELL
from tests.support.compare import assert_same_rows

CHANNELS = list(CHANNELS)
IS_CLEAN = f"-999.25 NOT IN ({', '.join(SENSORS)})"
TRAIN_BEFORE = pd.Timestamp("2024-02-10")


def assert_matches_rows(result, expected_rows):
    actual = pa.Table.from_pandas(result, preserve_index=False)
    expected_records = [
        dict(zip(result.columns, row, strict=True)) for row in expected_rows
    ]
    assert len(expected_records) == len(result)
    if expected_records:
        assert_same_rows(actual, pa.Table.from_pylist(expected_records, actual.schema))


def rename_columns(result, database):
    metrics = [
        "Footage Drilled",
        "Average ROP",
        "Rotating ROP",
        "Sliding ROP",
        "Effective ROP",
        "Sliding Percentage",
    ]
    sections = ("Overall", "Surface", "Intermediate", "Curve", "Lateral")
    metric_labels = [
        f"{section} {metric}" for section in sections for metric in metrics
    ]
    depth_labels = ["Start Depth (MD)", "End Depth (MD)"]
    id_labels = [
        "Well Name",
        "Well ID",
        "BHA Name",
        "Hole Size",
        *depth_labels,
        "Sections Drilled",
    ]
    assert list(result.columns) == [
        *id_labels,
        "Total Footage Drilled",
        *metric_labels[1:],
    ]
    expected = database.frame("project_columns")
    assert len(result) == len(expected)
    np.testing.assert_allclose(
        result.select_dtypes("number").sum(), expected.select_dtypes("number").sum()
    )


def clip(values, max_passes=10):
    """Sigma-clip in exact arithmetic; return the retained values and the number of passes that removed outliers."""
    values = [Fraction(value) for value in values]
    for pass_count in range(max_passes):
        mean = sum(values) / len(values)
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return [float(value) for value in values], pass_count
        values = inliers
    return [float(value) for value in values], max_passes


def rop_sigma_clipping(result, database):
    expected = []
    rop_samples = database.frame("section_samples", "on_bottom AND rop IS NOT NULL")
    for key, samples in rop_samples.groupby([WELL, "hole_section"]):
        inliers, pass_count = clip(samples["rop"])
        expected.append(
            (
                *key,
                len(samples),
                len(inliers),
                pass_count,
                np.mean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert_matches_rows(result, expected)


def profile_change_points(result, database):
    def compute_sse(bins):
        return np.square(bins[:, 1] - bins[:, 1].mean()).sum()

    rows = []
    for well, bins in (
        database.frame("intermediate_profile", "rop IS NOT NULL")
        .sort_values("depth")
        .groupby(WELL)
    ):
        zones = [bins[["depth", "rop"]].to_numpy()]
        while len(zones) < 6:
            splits = [
                (
                    compute_sse(zone)
                    - compute_sse(zone[:split_idx])
                    - compute_sse(zone[split_idx:]),
                    zone_idx,
                    split_idx,
                )
                for zone_idx, zone in enumerate(zones)
                for split_idx in range(3, len(zone) - 2)
            ]
            gain, zone_idx, split_idx = max(
                splits, key=lambda split: split[0], default=(0, 0, 0)
            )
            if gain <= 1:
                break
            zones[zone_idx : zone_idx + 1] = [
                zones[zone_idx][:split_idx],
                zones[zone_idx][split_idx:],
            ]
        rows += [
            (well, n, zone[0, 0], zone[-1, 0], len(zone), zone[:, 1].mean())
            for n, zone in enumerate(zones, 1)
        ]
    assert_matches_rows(result, rows)


def profile_depth_alignment(result, database):
    bins = database.frame("intermediate_profile", "rop IS NOT NULL").sort_values(
        "depth"
    )
    fleet_profile = list(bins.groupby("depth")["rop"].median().items())
    assert sorted(result[WELL]) == sorted(bins[WELL].unique())
    for actual in result.itertuples():
        well_profile = bins.loc[
            bins[WELL] == actual.well_info_id, ["depth", "rop"]
        ].to_numpy()
        # Dynamic time warping: each cell stores its minimum cost and the total shift and length of every optimal path.
        dtw = {(-1, -1): (0.0, {(0.0, 0)})}
        for i, (depth, rop) in enumerate(well_profile):
            for j, (fleet_depth, fleet_rop) in enumerate(fleet_profile):
                predecessors = [
                    dtw[cell]
                    for cell in ((i - 1, j - 1), (i - 1, j), (i, j - 1))
                    if cell in dtw
                ]
                min_cost = min(cost for cost, _ in predecessors)
                paths = {
                    path
                    for cost, cell_paths in predecessors
                    if cost <= min_cost + 1e-7
                    for path in cell_paths
                }
                extended_paths = {
                    (shift + depth - fleet_depth, n + 1) for shift, n in paths
                }
                dtw[i, j] = (min_cost + abs(rop - fleet_rop), extended_paths)
        cost, paths = dtw[len(well_profile) - 1, len(fleet_profile) - 1]
        assert actual.bin_count == len(well_profile)
        assert math.isclose(actual.alignment_cost, cost, abs_tol=1e-7)
        assert any(
            math.isclose(actual.mean_shift_ft, shift / n, abs_tol=1e-7)
            for shift, n in paths
        )


def simplify_douglas_peucker(micros, depths, tolerance=10):
    """Return the indices retained by the Douglas-Peucker algorithm, splitting one segment at a time."""
    retained_indices = {0, len(micros) - 1}
    segments = [(0, len(micros) - 1)]
    while segments:
        start, end = segments.pop()
        if end - start > 1:
            interior = slice(start + 1, end)
            line = np.interp(
                micros[interior] - micros[start],
                [0, micros[end] - micros[start]],
                depths[[start, end]],
            )
            errors = np.abs(depths[interior] - line).round(6)
            if errors.max() > tolerance:
                split_idx = start + 1 + int(errors.argmax())
                retained_indices.add(split_idx)
                segments += [(start, split_idx), (split_idx, end)]
    return sorted(retained_indices)


def depth_curve_simplify(result, database):
    expected = []
    for well, samples in database.frame("filter_not_null").groupby(WELL):
        points = samples.groupby("timepoint")["hole_depth"].max()
        indices = simplify_douglas_peucker(
            points.index.to_numpy("datetime64[us]").astype("int64"), points.to_numpy()
        )
        expected += [
            (well, timestamp, depth)
            for timestamp, depth in points.iloc[indices].items()
        ]
    assert_matches_rows(result, expected)


def channel_quantiles_approx(result, database):
    samples = (
        database.frame("section_samples", "on_bottom")
        .melt("hole_section", CHANNELS, "channel")
        .dropna()
    )
    groups = {
        key: np.sort(values)
        for key, values in samples.groupby(["hole_section", "channel"])["value"]
    }
    assert sorted(
        zip(result["hole_section"], result["channel"], strict=True)
    ) == sorted(groups)
    for actual in result.itertuples():
        values = groups[actual.hole_section, actual.channel]
        assert actual.value_count == len(values)
        assert actual.p05 <= actual.p50 <= actual.p95
        for quantile, estimate in (
            (0.05, actual.p05),
            (0.5, actual.p50),
            (0.95, actual.p95),
        ):
            ranks = 1 + np.flatnonzero(values == estimate)
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def rop_summary_rollup_approx(result, database):
    samples = database.frame("cast_channels", "rsup = 1 AND rsub = 1 AND rop > 0")
    rop_by_period = {
        (period_kind, period.start_time.date()): np.sort(values)
        for period_kind, frequency in (("day", "D"), ("week", "W-SUN"), ("month", "M"))
        for period, values in samples.groupby(
            samples["timepoint"].dt.to_period(frequency)
        )["rop"]
    }
    assert sorted(
        zip(result["period_kind"], result["period_start"], strict=True)
    ) == sorted(rop_by_period)
    for actual in result.itertuples():
        values = rop_by_period[actual.period_kind, actual.period_start]
        assert actual.value_count == len(values)
        for decile, estimate in ((5, actual.p50_rop), (9, actual.p90_rop)):
            assert (
                abs(estimate / values[math.ceil(decile * len(values) / 10) - 1] - 1)
                <= 0.02
            )


def trace_coverage_approx(result, database):
    samples = database.frame("cast_channels")
    samples = samples.assign(
        second=samples["timepoint"].dt.floor("s"), foot=np.floor(samples["hole_depth"])
    )
    samples_by_period = {
        str(month): rows
        for month, rows in samples.groupby(samples["timepoint"].dt.to_period("M"))
    }
    samples_by_period["ALL"] = samples
    assert sorted(result["period_label"]) == sorted(samples_by_period)
    for actual in result.itertuples():
        rows = samples_by_period[actual.period_label]
        assert actual.row_count == len(rows)
        for estimate, unit in (
            (actual.well_seconds, "second"),
            (actual.well_feet, "foot"),
        ):
            exact_count = len(rows[[WELL, unit]].dropna().drop_duplicates())
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def traces_stratified_sample(result, database):
    columns = ["timepoint", "hole_depth", "rop", "wt_on_bit", "rotary"]
    samples = database.frame("cast_channels", "rsup = 1 AND rsub IN (1, 2)")
    strata = dict(
        iter(
            samples.groupby([WELL, samples["rsub"].map({1: "rotating", 2: "sliding"})])
        )
    )
    draws_by_stratum = dict(
        iter(result.sort_values("draw_no").groupby([WELL, "activity"]))
    )
    assert draws_by_stratum.keys() == strata.keys()
    for key, stratum in strata.items():
        draws = draws_by_stratum[key]
        assert list(draws["draw_no"]) == list(range(1, min(200, len(stratum)) + 1))
        assert (
            draws["timepoint"].is_monotonic_increasing
            and (draws["stratum_size"] == len(stratum)).all()
        )
        draw_counts, stratum_counts = (
            pd.util.hash_pandas_object(df[columns], index=False).value_counts()
            for df in (draws, stratum)
        )
        assert (
            draw_counts <= stratum_counts.reindex(draw_counts.index, fill_value=0)
        ).all()
        timestamps = np.sort(stratum["timepoint"])
        ecdfs = [
            np.searchsorted(np.sort(df["timepoint"]), timestamps, "right") / len(df)
            for df in (draws, stratum)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 1 / 200


def compute_z_scores(values):
    return (
        (values - values.mean()) / values.std(ddof=0).where(values.nunique() > 1)
    ).fillna(0.0)


def nearest(points, k):
    """Return ``(id, rank, neighbour, distance)`` rows from an exhaustive k-NN search over ``{id: point}``."""
    rows = []
    for point_id, point in points.items():
        neighbours = sorted(
            (math.dist(point, other), other_id)
            for other_id, other in points.items()
            if other_id != point_id
        )
        rows += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbours[:k], start=1)
        ]
    return rows


def similar_wells_approx(result, database):
    features = compute_z_scores(
        database.frame("curve_lateral_profile").groupby(WELL)[CHANNELS].mean().dropna()
    )
    assert_matches_rows(
        result, nearest(dict(zip(features.index, features.to_numpy(), strict=True)), 5)
    )


def drilling_regime_clusters(result, database):
    bins = database.frame("curve_lateral_profile").dropna(subset=CHANNELS)
    assert len(result) == len(bins)
    if bins.empty:
        return
    bins = bins.merge(result, on=[WELL, "depth"], validate="1:1")
    features = compute_z_scores(bins[CHANNELS])
    centroids = features.groupby(bins["regime"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids["rop"].is_monotonic_increasing
    )
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(bins)), bins["regime"] - 1]
    np.testing.assert_allclose(bins["distance"], assigned_distances, atol=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (
        np.square(assigned_distances).sum()
        <= 0.6 * np.square(features.to_numpy()).sum()
    )


def sensor_anomaly_scores(result, database):
    expected = []
    for _, samples in database.frame(
        "section_samples", "on_bottom AND is_clean"
    ).groupby("hole_section"):
        centred = (samples[CHANNELS] - samples[CHANNELS].mean()).to_numpy()
        scores = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(np.cov(centred.T, ddof=0)), centred
        )
        scored_df = samples[[WELL, "hole_section", "timepoint", "hole_depth"]].assign(
            score=scores
        )
        expected += scored_df[scores > 24.32].itertuples(index=False)
    assert_matches_rows(result, expected)


def _renumber_samples(samples, *columns):
    samples = samples.sort_values([WELL, "sample_no"])
    return samples.assign(sample_no=samples.groupby(WELL).cumcount() + 1)[
        [WELL, "sample_no", *columns]
    ]


def rop_prediction(result, database):
    samples = database.frame(
        "order_samples", f"rsup = 1 AND rsub = 1 AND rop > 0 AND {IS_CLEAN}"
    )
    is_training = samples["timepoint"] < TRAIN_BEFORE
    expected = _renumber_samples(samples[~is_training], "timepoint", "rop")
    assert_matches_rows(
        result.drop(columns="predicted_rop"), expected.itertuples(index=False)
    )
    if len(result):
        assert (
            np.isfinite(result["predicted_rop"]).all()
            and (result["predicted_rop"] >= 0).all()
        )
        baseline_mae = (
            (result["rop"] - samples.loc[is_training, "rop"].mean()).abs().mean()
        )
        assert (
            result["rop"] - result["predicted_rop"]
        ).abs().mean() <= 0.7 * baseline_mae


def rig_state_classifier(result, database):
    samples = database.frame("order_samples", IS_CLEAN)
    state_labels = {(1, 1): "rotating", (1, 2): "sliding"}
    states = zip(samples["rsup"], samples["rsub"], strict=True)
    samples["activity"] = [
        None if math.isnan(sum(state)) else state_labels.get(state, "other")
        for state in states
    ]
    is_training = samples["activity"].notna() & (samples["timepoint"] < TRAIN_BEFORE)
    expected = _renumber_samples(samples[~is_training], "timepoint", "activity")
    assert_matches_rows(
        result.drop(columns="predicted_activity"), expected.itertuples(index=False)
    )
    assert result["predicted_activity"].isin(["rotating", "sliding", "other"]).all()
    for activity, rows in result.groupby("activity"):
        assert (rows["predicted_activity"] == activity).mean() >= 0.8


def bha_rop_prediction(result, database):
    runs = database.frame("scan_relational", "isfinite(hole_size) AND hole_size > 0")
    metrics = database.frame(
        "bha_section_metrics", "effective_rop > 0 AND hole_section <> 'all'"
    )
    examples = (
        metrics.groupby(["bha_id", "hole_section"], as_index=False)["effective_rop"]
        .mean()
        .merge(runs)
    )
    recent_runs = database.frame("join_wellbore_bha", "updated_at >= '2024-01-01'")
    is_held_out = examples["well_uid"].isin(recent_runs["well_uid"])
    actual = result.drop(columns="predicted_rop")
    assert_matches_rows(
        actual, examples.loc[is_held_out, actual.columns].itertuples(index=False)
    )
    assert (
        np.isfinite(result["predicted_rop"]).all()
        and (result["predicted_rop"] >= 0).all()
    )
    if (~is_held_out).sum() >= 500:
        baseline_mae = (
            (
                result["effective_rop"]
                - examples.loc[~is_held_out, "effective_rop"].mean()
            )
            .abs()
            .mean()
        )
        assert (
            result["effective_rop"] - result["predicted_rop"]
        ).abs().mean() <= 0.8 * baseline_mae


def open_phase_finish_forecast(result, database):
    windows = database.frame("section_windows").merge(database.frame("scan_wells"))
    is_latest = windows["start_ts"] == windows.groupby(WELL)["start_ts"].transform(
        "max"
    )
    is_released = windows["rig_release"] <= windows["end_ts"]
    is_active = (
        windows["is_open"] & (windows["start_ts"] < windows["end_ts"]) & ~is_released
    )
    key_columns = [WELL, "hole_section", "start_ts"]
    assert_matches_rows(
        result[key_columns],
        windows.loc[is_latest & is_active, key_columns].itertuples(index=False),
    )
    forecasts = result[result["basis"] != "unknown"]
    assert (forecasts["remaining_hours"] > 0).all()
    assert (forecasts["forecast_end_ts"] > pd.Timestamp("2024-03-01")).all()
