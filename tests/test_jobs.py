"""Tests for batch job outputs, idempotency and failure recovery."""

import csv
import math
import re

import pytest
from pyspark.sql.functions import concat, expr, lit

from boreline.cli import main
from boreline.jobs.analysis_run import run_analysis
from boreline.jobs.extract import extract_tables, build_sample_predicates
from boreline.jobs.profile_store import (
    ProfileArchive,
    append_profile_csv,
    refresh_profiles,
)
from boreline.jobs.sample_loads import upsert_samples, validate_and_load_samples
from boreline.operators.profile import curve_lateral_profile
from boreline.plans.assemblies.queries import bha_report
from boreline.plans.common import AS_OF, resolve_output_folder
from boreline.plans.profiles.queries import selected_well_profile
from boreline.plans.samples.queries import window_samples
from boreline.sources.requests import iter_key_filters
from boreline.sources.tables import MissingColumnError
from boreline.sources.versioned import (
    VersionedTable,
    partition_by_wells,
    partition_by_wells_and_period,
)
from tests.support.faults import fail_before_publish
from tests.support.plans import find_plan_nodes, get_formatted_plan, capture_saved_plans
from tests.support.rows import (
    timestamp_at,
    frame,
    sample,
    collect_sorted_tuples,
    make_time_windows,
    write_tables,
)

DAY_PARTITION_EXPR = "to_date(timepoint)"
PROFILE_SCHEMA = "well_info_id long, depth double, wt_on_bit double, rotary double, rop double, well_name string"


def test_validated_load_cleans_only_accepted_rows(spark, tmp_path):
    rows = [
        sample(0, 10, rop=math.inf),
        sample(1, math.inf),
        sample(2, None, well=9, rop=math.inf),
    ]
    traces_df = frame(spark, rows, "traces")
    wells_df = frame(spark, [{"well_info_id": 1}], "well_info")
    for _ in range(2):
        assert collect_sorted_tuples(
            validate_and_load_samples(traces_df, wells_df, str(tmp_path)),
            "outcome",
            "hole_depth",
            "rop",
        ) == [
            ("accepted", 10, None),
            ("no_depth", math.inf, 100),
            ("unknown_well", None, math.inf),
        ]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), DAY_PARTITION_EXPR)

    original_df = frame(spark, [sample(0, 10), sample(90_000, 20)], "traces")
    corrections_df = frame(
        spark,
        [sample(0, 11, rop=None, loaded_at=timestamp_at(days=9)), sample(1, 12)],
        "traces",
    )
    upsert_samples(open_table(), original_df)
    untouched_files = open_table().read({"2024-01-02"}).inputFiles()
    with fail_before_publish(tmp_path):
        upsert_samples(open_table(), corrections_df)
    assert collect_sorted_tuples(open_table().read(), "hole_depth", "rop") == [
        (10, 100),
        (20, 100),
    ]

    for batch_df in (corrections_df, corrections_df):
        upsert_samples(open_table(), batch_df)
    assert open_table().read({"2024-01-02"}).inputFiles() == untouched_files != []
    upsert_samples(open_table(), original_df)
    assert collect_sorted_tuples(open_table().read(), "hole_depth", "rop") == [
        (11, None),
        (12, 100),
        (20, 100),
    ]


def test_compacts_appends_and_lists_unused_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("boreline.sources.versioned.MAX_FOLDERS", 2)
    table = VersionedTable(spark, str(tmp_path), DAY_PARTITION_EXPR)
    for depth in (10, 20, 30):
        table.append(frame(spark, [sample(depth, depth)], "traces"))
    assert (
        collect_sorted_tuples(table.read(), "hole_depth") == [(10,), (20,), (30,)]
        and len(table.read().inputFiles()) == 1
    )
    assert collect_sorted_tuples(
        spark.read.parquet(*table.unused_folders()), "hole_depth"
    ) == [(10,), (20,)]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path), DAY_PARTITION_EXPR).read()


def test_archive_append_is_atomic_and_idempotent(spark, tmp_path):
    bins_df = frame(
        spark,
        [
            (well, 90.0 * n, 1.0, None, 3.0, f" W,{well} ")
            for well in (1, 2)
            for n in (1, 2)
        ],
        PROFILE_SCHEMA,
    )
    archive = ProfileArchive(spark, str(tmp_path))
    archive.append(bins_df.where("well_info_id = 1"))
    with fail_before_publish(tmp_path):
        archive.append(bins_df)
    assert collect_sorted_tuples(archive.read(), "well_info_id") == [(1,), (1,)]
    for _ in range(2):
        archive.append(bins_df)
        assert collect_sorted_tuples(
            archive.read(), *bins_df.columns
        ) == collect_sorted_tuples(bins_df)


def test_profile_csv_omits_header_and_ids_and_preserves_infinite_hours(spark, tmp_path):
    traces_df = frame(
        spark, [sample(0, 0), sample(1, 90, rop=45), sample(2, 180, rop=0)], "traces"
    )
    append_profile_csv(
        curve_lateral_profile(
            traces_df, make_time_windows(spark, "cl", 1), window_rows=1
        ),
        str(tmp_path),
    )
    lines = [
        line
        for part_file in tmp_path.rglob("*.csv")
        for line in part_file.read_text().splitlines()
    ]
    channel_values = ["25.0", "70.0", "250.0", "2400.0", "600.0", "8.0"]
    assert list(csv.reader(lines)) == [
        ["90.0", *channel_values, "45.0", "2.0", "Well 1"],
        ["180.0", *channel_values, "0.0", "Infinity", "Well 1"],
    ]


def test_refresh_replaces_only_wells_with_new_samples(spark, tmp_path):
    def refresh(rows):
        table = VersionedTable(spark, str(tmp_path), partition_by_wells(spark))
        refresh_profiles(
            table, frame(spark, rows, "traces"), make_time_windows(spark, "cl", 1, 2, 3)
        )
        return collect_sorted_tuples(table.read(), "well_info_id", "depth", "refreshed")

    initial_rows = [sample(n, 100 * n, well) for well in (1, 2) for n in range(2)]
    assert refresh(initial_rows) == [(1, 90, False), (2, 90, False)]
    # Omit well 1 from subsequent inputs, so its bin is preserved only if it is not recomputed.
    updated_rows = initial_rows[2:] + [
        sample(500, 50, well=2),
        sample(500, 0, well=3),
        sample(501, 90, well=3),
    ]
    with fail_before_publish(tmp_path):
        refresh(updated_rows)
    assert (
        refresh(updated_rows)
        == refresh(updated_rows)
        == [(1, 90, False), (3, 90, True)]
    )


def test_analysis_run_rejects_invalid_input_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="modes"):
        run_analysis(spark, input_dir, str(output_dir), modes=["int", "vertical"])
    frame(spark, [], "job_phase").drop("code2").write.parquet(
        str(input_dir / "job_phase.parquet"), mode="overwrite"
    )
    with pytest.raises(MissingColumnError, match="code2"):
        run_analysis(spark, input_dir, str(output_dir))
    assert not output_dir.exists()


def test_unknown_well_returns_empty_profile(spark, data_root):
    assert selected_well_profile(spark, data_root / "sf0.001", well_id=-1).count() == 0


@pytest.mark.parametrize("well_id", ["1007", 1007.0, True])
def test_rejects_non_integer_well_id(spark, data_root, well_id):
    with pytest.raises(ValueError, match="must be an integer"):
        selected_well_profile(spark, data_root / "sf0.001", well_id=well_id)


def test_pushes_down_per_well_time_predicates(spark, data_root):
    traces_df = spark.read.parquet(str(data_root / "sf0.001" / "traces.parquet"))
    windows_df = make_time_windows(spark, "cl", *range(1000, 1250))
    windows_df = windows_df.withColumn(
        "end_ts", expr("timestampadd(HOUR, well_info_id, timestamp_ntz'2024')")
    )
    filtered_dfs = [
        traces_df.where(predicate) for predicate in build_sample_predicates(windows_df)
    ]
    for first_well_id, plan in zip(
        (1000, 1100, 1200), map(get_formatted_plan, filtered_dfs), strict=True
    ):
        assert f"EqualTo(well_info_id,{first_well_id})" in plan
        assert (
            f"LessThan(timepoint,{timestamp_at(hours=first_well_id):%Y-%m-%dT%H:%M})"
            in plan
        )
    expected_df = traces_df.join(windows_df, "well_info_id").where("timepoint < end_ts")
    assert sum(df.count() for df in filtered_dfs) == expected_df.count() > 0


def test_pushes_down_filters_for_large_key_sets(spark, tmp_path):
    keys_df = spark.range(10_000).select(
        "id", concat("id", lit("'\\${x}é")).alias("uid")
    )
    keys_df.write.parquet(str(tmp_path / "keys"))
    lookup_keys_df = keys_df.where("id % 2 = 0").select("uid")
    filtered_dfs = [
        spark.read.parquet(str(tmp_path / "keys")).where(predicate)
        for predicate in iter_key_filters("uid", lookup_keys_df)
    ]
    assert all("In(uid, [" in get_formatted_plan(df) for df in filtered_dfs)
    assert sorted(row.id for df in filtered_dfs for row in df.collect()) == list(
        range(0, 10_000, 2)
    )


def test_late_sample_rewrites_only_affected_partition(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), partition_by_wells_and_period(spark, "timepoint", "week")
    )
    initial_rows = [
        sample(days * 86_400, 10, well)
        for well in range(0, 640, 32)
        for days in (0, 10)
    ]
    upsert_samples(table, frame(spark, initial_rows, "traces"))
    files_before = set(table.read().inputFiles())
    upsert_samples(table, frame(spark, [sample(5, 11, well=70)], "traces"))
    assert (
        len(files_before) == 20
        and len(files_before - set(table.read().inputFiles())) == 1
    )


def test_analysis_run_scans_samples_three_times_and_phases_once(spark, tmp_path):
    with capture_saved_plans() as plans:
        run_analysis(
            spark,
            write_tables(tmp_path, traces=[sample(0, 1)]),
            str(tmp_path / "out"),
            as_of=AS_OF,
        )
    scanned_tables = re.findall(
        rf"{re.escape(str(tmp_path))}/(\w+)\.parquet", "".join(plans)
    )
    assert (scanned_tables.count("traces"), scanned_tables.count("job_phase")) == (3, 1)


def test_logs_default_output_folder(spark, caplog):
    assert resolve_output_folder(spark, None, "report") in caplog.text


def test_cli_leaves_no_uncommitted_archive_runs(spark, data_root, tmp_path):
    main(
        [
            "profile_append_restart",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert [path.name[:4] for path in (tmp_path / "profile-archive").iterdir()] == [
        "run="
    ] * 2


def test_extract_preserves_source_duplicates_and_adds_none_for_overlapping_windows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("boreline.jobs.extract.MAX_FILE_REQUESTS", 0)
    phases = [("INTERMEDIATE", 0, 20), ("CURVE", 10, 25), ("LATERAL", 25, 30)]
    input_dir = write_tables(
        tmp_path / "in",
        well_info=[{"well_info_id": 1, "api": "a"}],
        well_header=[("w", "Well 1", "a")],
        well_job=[("j", "w", "DRILLING - ORIGINAL")],
        job_phase=[
            ("j", section, "DRILL", "DRILL", timestamp_at(start), timestamp_at(end))
            for section, start, end in phases
        ],
        traces=[sample(second, second) for second in (0, 5, 10, 15, 15, 20, 29, 30)],
    )
    extract_tables(spark, input_dir, str(tmp_path), as_of=AS_OF)
    extracted_df = spark.read.parquet(str(tmp_path / "traces.parquet"))
    assert collect_sorted_tuples(extracted_df, "hole_depth") == [
        (5,),
        (10,),
        (15,),
        (15,),
        (20,),
        (29,),
    ]


def test_upsert_shuffles_and_sorts_once_and_splits_large_partition(
    small_tasks, tmp_path
):
    table = VersionedTable(
        small_tasks,
        str(tmp_path),
        partition_by_wells_and_period(small_tasks, "timepoint", "week"),
    )
    upsert_samples(
        table, frame(small_tasks, [sample(600 * n, n) for n in range(600)], "traces")
    )
    corrections = [
        sample(600 * n, -n, loaded_at=timestamp_at(days=9)) for n in range(0, 600, 2)
    ]
    with capture_saved_plans() as plans:
        upsert_samples(table, frame(small_tasks, corrections, "traces"))
    assert [
        len(find_plan_nodes("\n\n".join(plans), node_type, "rotary"))
        for node_type in ("Exchange", "Sort")
    ] == [1, 1]
    assert collect_sorted_tuples(table.read(), "timepoint", "hole_depth") == [
        (timestamp_at(600 * n), n if n % 2 else -n) for n in range(600)
    ]
    assert len(table.read().inputFiles()) > 3
