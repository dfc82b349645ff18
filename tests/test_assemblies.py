"""Tests for the bottom-hole assembly (BHA) performance report and its exports."""

import csv
import math

import pytest

from boreline.jobs.reports import write_report_csv
from boreline.operators.assemblies import REPORT_LABELS, build_bha_report
from boreline.plans.assemblies.queries import bha_report_all_sizes
from tests.support.rows import timestamp_at, frame, collect_sorted_tuples, write_tables


def make_run_record(run_id, **fields):
    return {"_id": run_id, "name": f"run {run_id}", **fields}


TABLES = {
    "wellbore": [
        ("old", "Old 1H", timestamp_at(days=1)),
        ("new", "New 2H", timestamp_at(days=9)),
        ("never", "Never 3H", None),
    ],
    "bha": [
        ("a", "new", 8.5),
        ("b", "new", 8.75),
        ("low", "new", 6.75),
        ("high", "new", 12.25),
        ("unsized", "new", None),
        ("nan", "new", math.nan),
        ("c", "old", 8.5),
        ("d", "never", 8.5),
    ],
    "bha_docs": [
        (
            "new",
            [
                make_run_record(
                    "a", name='8.5", "fast"\nCañón', sections=["curve", "lateral"]
                ),
                None,
                make_run_record("low"),
            ],
        ),
        (
            "new",
            [
                make_run_record("high"),
                make_run_record("unsized"),
                make_run_record("nan"),
            ],
        ),
        (
            "old",
            [
                make_run_record("b"),
                make_run_record(
                    "c", avgRop={"section": {"all": math.nan, "curve": 80.0}}
                ),
                make_run_record("c"),
            ],
        ),
        ("never", [make_run_record("d")]),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    return [frame(spark, rows, table_name) for table_name, rows in TABLES.items()]


def test_applies_limit_before_joining_run_records(tables):
    assert collect_sorted_tuples(
        build_bha_report(*tables, 6.75, 12.25, limit=2), "well_uid", "hole_size"
    ) == [("new", 8.5)]


def test_joins_run_records_on_id_only_and_preserves_duplicates(tables):
    report_df = build_bha_report(*tables, 6.75, 12.25, limit=3)
    assert collect_sorted_tuples(
        report_df, "well_uid", "hole_size", "overall_avg_rop", "curve_avg_rop"
    ) == [
        ("new", 8.5, None, None),
        ("new", 8.75, None, None),
        ("old", 8.5, None, None),
        ("old", 8.5, None, 80.0),
    ]


def test_report_without_limit_includes_wells_with_null_updated_at(tables):
    assert (
        build_bha_report(*tables, 6.75, 12.25, limit=None)
        .where("well_uid = 'never'")
        .count()
        == 1
    )


@pytest.mark.parametrize("bound", ["8.5", "1 OR 1 = 1", None, math.nan, True])
def test_rejects_non_numeric_bounds(tables, bound):
    with pytest.raises(ValueError, match="must be a number"):
        build_bha_report(*tables, bound, 12.25)


def test_csv_export_overwrites_output_and_uses_standard_quoting(tables, tmp_path):
    write_report_csv(build_bha_report(*tables, 0, 99), str(tmp_path))
    write_report_csv(build_bha_report(*tables, 6.75, 12.25, limit=1), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, row = csv.reader(csv_file)
    assert header == list(REPORT_LABELS.values()) and len(header) == 37
    assert row[:7] == [
        "New 2H",
        "new",
        '8.5", "fast"\nCañón',
        "8.5",
        "",
        "",
        '["curve","lateral"]',
    ]


def test_saved_report_is_partitioned_by_hole_size(spark, tmp_path):
    report_df = bha_report_all_sizes(
        spark, write_tables(tmp_path / "in", **TABLES), output=tmp_path / "out"
    )
    assert collect_sorted_tuples(report_df.where("hole_size IS NULL"), "bha_id") == [
        ("nan",),
        ("unsized",),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/bha-report-all/hole_size=8.75")),
        "bha_id",
    ) == [("b",)]
