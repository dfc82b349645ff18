"""Tests for operators that distribute skewed groups across tasks, checked against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from boreline.analytics.record_audits import cluster_well_identities
from boreline.operators.components import connected_components
from boreline.operators.joins import lookup_join, shuffle_join
from boreline.operators.neighbours import find_nearest_neighbours
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.series import build_sample_series
from boreline.settings import BROADCAST_BYTES, TASK_ROWS, task_rows
from tests.support import brute_force
from tests.support.plans import get_formatted_plan, capture_saved_plans
from tests.support.rows import timestamp_at, frame, collect_sorted_tuples

DEPTH_SCHEMA = "well_info_id long, timepoint timestamp_ntz, hole_depth double"

SKEWED_DATASETS = {
    "long record": [(1, timestamp_at(100 * n), float(n % 17)) for n in range(1500)],
    "burst": [(1, timestamp_at(n / 1000), float(n % 17)) for n in range(1500)],
    "stuck clock": [
        (1, timestamp_at(5), float(n) if n % 9 else None) for n in range(1500)
    ],
    "copies": [(1, timestamp_at(5), 3.0)] * 1500,
}


@pytest.mark.parametrize("crowd", SKEWED_DATASETS)
def test_skewed_series_preserves_order_and_bounds_partition_size(strained, crowd):
    rows = SKEWED_DATASETS[crowd] + [
        (well, timestamp_at(hours=n - 3), 1.0) for well in (1, 2) for n in range(9)
    ]
    samples_df = frame(strained, rows, DEPTH_SCHEMA)
    series = build_sample_series(samples_df, ["well_info_id"])
    slices = series.slices()
    blocks = series.blocks(look_back=10, look_ahead=5)
    for chunks, max_rows in (
        (slices, task_rows(strained)),
        (blocks, 4 * task_rows(strained)),
    ):
        assert (
            max(Counter(collect_sorted_tuples(chunks.rows, *chunks.partition)).values())
            <= max_rows
        )

    lag_lead_cols = [
        expr(f"lag(hole_depth, {offset}) {blocks.over}") for offset in (10, -5)
    ]
    actual_df = blocks.rows.select(
        "well_info_id", blocks.position, "hole_depth", *lag_lead_cols, "is_own"
    ).where("is_own")
    expected = []
    for well in (1, 2):
        depths = dict(
            enumerate(
                (
                    depth
                    for sample_well, _, depth in collect_sorted_tuples(samples_df)
                    if sample_well == well
                ),
                start=1,
            )
        )
        expected += [
            (well, n, depth, depths.get(n - 10), depths.get(n + 5), True)
            for n, depth in depths.items()
        ]
    assert collect_sorted_tuples(actual_df) == expected


def test_rows_are_shuffled_once_when_slice_counts_are_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "64")
    session.conf.set(BROADCAST_BYTES, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    row_counts = {0: 200, 1: 100} | dict.fromkeys(range(2, 300), 4)
    rows = [
        (well, timestamp_at((100 if well < 2 else 2000) * n), float(n))
        for well in row_counts
        for n in range(row_counts[well])
    ]
    series = build_sample_series(frame(session, rows, DEPTH_SCHEMA), ["well_info_id"])
    blocks = series.where(~col("well_info_id").isin(1, 2)).blocks(look_back=3)
    lagged_df = blocks.rows.select(
        "*",
        blocks.position.alias("no"),
        expr(f"lag(hole_depth, 3) {blocks.over} AS lagged"),
    )

    assert collect_sorted_tuples(
        lagged_df.where("is_own"), "well_info_id", "no", "lagged"
    ) == [
        (well, n + 1, n - 3 if n >= 3 else None)
        for well in row_counts
        if well not in (1, 2)
        for n in range(row_counts[well])
    ]
    assert (
        len(
            [
                node
                for node in get_formatted_plan(lagged_df).split("\n\n")
                if ") Exchange" in node and "hole_depth" in node
            ]
        )
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_distributes_hot_keys_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "64")
    session.conf.set(BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS well"
    )
    lookup_df = frame(
        session,
        [(7, "Busy"), (7, "Twin"), (10, "Quiet"), (None, "Lost")],
        "well long, name string",
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["well"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "well", how)
    )
    partition_sizes = Counter(
        collect_sorted_tuples(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_lookup_table_is_broadcast_after_pruning_unmatched_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(5000).selectExpr("id AS well", "-id AS fact")
    joined_df = lookup_join(
        session.range(90).selectExpr("id % 3 AS well"), lookup_df, ["well"]
    )
    assert "BroadcastHashJoin" in get_formatted_plan(joined_df)
    assert Counter(collect_sorted_tuples(joined_df)) == {
        (0, 0): 30,
        (1, -1): 30,
        (2, -2): 30,
    }


def test_percentiles_of_large_groups_are_exact(strained):
    rng = random.Random(4)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(901)],
        "narrow": [1000 + rng.random() * 1e-6 for _ in range(400)],
        "tied": [0.0, -0.0] * 150 + [-1e300, 7.0],
        "pair": [-2.0, 1e9],
        "single": [3.5],
    }
    values_df = frame(
        strained,
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    fractions = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.999, "most": 1.0}
    actual = collect_sorted_tuples(
        aggregate_with_percentiles(values_df, ["name"], "x", fractions, F.count("*"))
    )
    assert [row[:2] for row in actual] == sorted(
        (name, len(values)) for name, values in groups.items()
    )
    for name, _, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile(groups[name], list(fractions.values())), rel=1e-12
        )


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = list(range(120))
    random.Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (500, 200),
    ]
    nodes_df = frame(
        spark, [(node,) for node in [*chain, *range(200, 400), 500, 999]], "node long"
    )
    nodes_by_component = {}
    components_df = connected_components(
        nodes_df, frame(spark, edges, "node long, other long")
    )
    for node, component in collect_sorted_tuples(components_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain),
        [*range(200, 400), 500],
        [999],
    ]


@pytest.mark.parametrize(
    "count, cell_points", [(1, 1024), (4, 1024), (40, 3), (400, 40)]
)
def test_nearest_neighbours_are_exact_with_duplicates_and_constant_dimension(
    spark, count, cell_points
):
    rng = random.Random(6)
    points = {
        n: [0.5, 0.5, 0.0] if n % 3 == 0 else [rng.gauss(0, 1), rng.expovariate(1), 0.0]
        for n in range(count)
    }
    neighbours_df = find_nearest_neighbours(
        frame(spark, points.items(), "id long, point array<double>"), 3, 5, cell_points
    )
    brute_force.assert_matches_rows(
        neighbours_df.toPandas(), brute_force.nearest(points, 5)
    )


def test_nearest_neighbours_have_high_recall_across_many_cells(spark):
    points = np.random.default_rng(7).normal(size=(4000, 7))
    points_df = frame(spark, enumerate(points.tolist()), "id long, point array<double>")
    neighbours_pdf = find_nearest_neighbours(points_df, 7, 5, cell_points=64).toPandas()
    kth_distances = np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points]
    )
    assert len(neighbours_pdf) == 5 * len(points)
    assert (
        neighbours_pdf["distance"] <= kth_distances[neighbours_pdf["id"]] + 1e-9
    ).mean() >= 0.95


def test_well_identity_clustering_does_not_broadcast(spark):
    catalog_df = frame(
        spark,
        [{"well_info_id": 1, "api": "90-001-00001", "well_name": "TBD"}],
        "well_info",
    )
    header_df = frame(spark, [("w", "Ash 1H", "9000100001")], "well_header")
    wellbore_df = frame(spark, [("u", "ASH #1H", None), ("v", "TBD", None)], "wellbore")
    with capture_saved_plans() as plans:
        clusters_df = cluster_well_identities(catalog_df, header_df, wellbore_df)
    assert collect_sorted_tuples(clusters_df, "record_id", "cluster_size") == [
        ("1", 3),
        ("u", 3),
        ("v", 1),
        ("w", 3),
    ]
    assert "Broadcast" not in "".join([*plans, get_formatted_plan(clusters_df)])


def test_shuffle_join_distributes_hot_keys_without_broadcasting_lookup_table(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 7) AS node"
    )
    lookup_df = session.range(2000).selectExpr("id AS node", "-id AS leader")
    joined_df = shuffle_join(skewed_df, lookup_df, ["node"], "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "node", "left")
    )
    assert (
        max(
            Counter(
                collect_sorted_tuples(joined_df.select(spark_partition_id()))
            ).values()
        )
        < 1000
    )
