"""Tests for late-arriving data handling and restart recovery in streaming jobs."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from boreline.operators.profile import curve_lateral_profile
from boreline.operators.series import Series
from boreline.settings import BATCH_BYTES
from boreline.streaming.alerts import PressureAlerts
from boreline.streaming.assemblies import LiveAssemblyReport
from boreline.streaming.ingest import SampleIngest
from boreline.streaming.profiles import LiveProfile
from boreline.streaming.progress import DrillingSessions, WellStatus
from boreline.streaming.replay import read_stream, replay
from tests.support.compare import assert_same_rows
from tests.support.plans import find_plan_nodes, capture_saved_plans
from tests.support.rows import (
    timestamp_at,
    frame,
    sample,
    collect_sorted_tuples,
    make_time_windows,
    write_parquet_file,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a file to the landing directory and runs a job on the available data."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, rows, table="traces"):
        write_parquet_file(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", table, rows
        )
        return job.catch_up(read_stream(spark, table, str(landing_dir)))

    return write_and_process


def test_replay_preserves_well_partition_column(spark, tmp_path):
    traces_df = frame(spark, [sample(0, 1, well_id) for well_id in (1, 2)], "traces")
    traces_df.write.partitionBy("well_info_id").parquet(
        str(tmp_path / "traces.parquet")
    )
    assert collect_sorted_tuples(
        replay(spark, tmp_path, DrillingSessions(spark, str(tmp_path))), "well_info_id"
    ) == [(1,), (2,)]


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "1")
    rows = [sample(600 * n, n) for n in range(12)]
    frame(session, rows, "traces").repartitionByRange(6, "timepoint").write.parquet(
        str(tmp_path / "traces.parquet")
    )
    job = DrillingSessions(session, str(tmp_path / "job"))
    assert collect_sorted_tuples(
        replay(session, tmp_path, job), "sample_count", "footage"
    ) == [(12, 11)]
    assert job.table.progress["batch_id"] == 5


@pytest.mark.parametrize("kind", [LiveProfile, DrillingSessions])
def test_batch_does_not_read_or_rewrite_inactive_well_partitions(
    spark, tmp_path, deliver, kind
):
    job = kind(
        spark,
        str(tmp_path),
        *(
            [make_time_windows(spark, "cl", *range(1280))]
            if kind is LiveProfile
            else []
        ),
    )
    files_before = set(
        deliver(
            job,
            [sample(n, 100 * n, well_id) for well_id in range(1280) for n in range(2)],
        ).inputFiles()
    )
    # Corrupt the partitions with no active wells so that any read of them fails.
    for path in set(tmp_path.glob("*/data/*/*/*.parquet")) - set(
        tmp_path.glob("*/data/*/partition=19/*")
    ):
        path.write_bytes(b"corrupted for the test")
    files_after = set(
        deliver(
            job, [sample(2, 200, well_id) for well_id in range(1240, 1280)]
        ).inputFiles()
    )
    assert len(files_before) == 20 and len(files_before - files_after) == 1


def test_running_query_processes_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = DrillingSessions(spark, str(tmp_path / "job"))
    query = job.start(
        read_stream(spark, "traces", str(tmp_path / "landing")), every="1 second"
    )
    try:
        for file_number in (1, 2):
            write_parquet_file(
                tmp_path / "upload", "traces", [sample(file_number, file_number)]
            )
            (tmp_path / "upload").rename(
                tmp_path / "landing" / f"{file_number}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "sample_count") == [(2,)]


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, deliver):
    class FailAfterWriteJob(WellStatus):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise OSError("stopped for the test")

    well_info_df = frame(spark, [], "well_info")
    with pytest.raises(Exception, match="stopped for the test"):
        deliver(FailAfterWriteJob(spark, str(tmp_path), well_info_df), [sample(50, 10)])
    status_df = deliver(WellStatus(spark, str(tmp_path), well_info_df), [sample(5, 30)])
    assert collect_sorted_tuples(
        status_df, "last_ts", "hole_depth", "max_depth", "sample_count"
    ) == [(timestamp_at(50), 10, 30, 2)]


def test_ingest_drops_late_duplicates_and_keeps_corrections(spark, tmp_path, deliver):
    job = SampleIngest(spark, str(tmp_path))
    deliver(job, [sample(0, 10, rop=None)])
    late_rows = [
        sample(0, 10, rop=float("nan"), loaded_at=timestamp_at(days=300)),
        sample(0, 20),
    ]
    assert collect_sorted_tuples(
        deliver(job, late_rows), "reading_count", "timepoint_count", "mean_depth"
    ) == [(2, 1, 15)]


def test_late_sample_merges_adjacent_sessions(spark, tmp_path, deliver):
    job = DrillingSessions(spark, str(tmp_path))
    assert (
        deliver(job, [sample(0, 10), sample(1800, 30), sample(2700.5, 40)]).count() == 3
    )
    sessions = collect_sorted_tuples(
        deliver(job, [sample(900, None, rop=40)]).drop("well_info_id")
    )
    assert sessions == [
        (timestamp_at(0), timestamp_at(1800), 3, 20, 80),
        (timestamp_at(2700.5), timestamp_at(2700.5), 1, 0, 100),
    ]


def test_later_samples_retract_alert(spark, tmp_path, deliver):
    job = PressureAlerts(spark, str(tmp_path))
    alerts_df = deliver(
        job,
        [
            sample(n, 10, diff_press=pressure)
            for n, pressure in enumerate([110, 900, 110, 110])
        ],
    )
    assert collect_sorted_tuples(alerts_df, "max_diff_press", "peak_ts") == [
        (900, timestamp_at(1))
    ]
    assert deliver(job, [sample(9, 10, diff_press=890)] * 3).count() == 0


def test_late_first_sample_shifts_all_depth_bins(spark, tmp_path, deliver):
    job = LiveProfile(spark, str(tmp_path), make_time_windows(spark, "cl", 1, 2))
    assert (
        deliver(
            job,
            [sample(10 + n, 100 * n, well_id) for well_id in (1, 2) for n in range(3)],
        ).count()
        == 4
    )
    assert collect_sorted_tuples(
        deliver(job, [sample(0, 105)]), "well_info_id", "depth"
    ) == [(1, 90), (2, 90), (2, 180)]


def test_late_upsert_does_not_restore_deleted_document(spark, tmp_path, deliver):
    job = LiveAssemblyReport(
        spark, str(tmp_path), frame(spark, [("a", "u", 8.5)], "bha"), 6.75, 12.25
    )
    document_json = '{"bha": [], "bha": [{"_id": "a"}]}'
    assert (
        deliver(
            job, [(1, timestamp_at(1), "u", "upsert", document_json)], "bha_doc_changes"
        ).count()
        == 1
    )
    # The truncated JSON is synthetic test data.
    delete_then_malformed_upsert = [
        (3, timestamp_at(3), "u", "delete", None),
        (4, timestamp_at(4), "u", "upsert", "{"),
    ]
    assert deliver(job, delete_then_malformed_upsert, "bha_doc_changes").count() == 0
    assert (
        deliver(
            job, [(2, timestamp_at(2), "u", "upsert", document_json)], "bha_doc_changes"
        ).count()
        == 0
    )
    assert collect_sorted_tuples(job.quarantined(), "change_id") == [(4,)]


def test_ingest_shuffles_incoming_readings_once(spark, tmp_path):
    job = SampleIngest(spark, str(tmp_path))
    job.apply(
        frame(spark, [sample(0, 10, rop=0.0, loaded_at=timestamp_at(99))], "traces"), 0
    )
    incoming_rows = [
        sample(0, 10, rop=-0.0),
        sample(1, 20, loaded_at=timestamp_at(99)),
        sample(1, 20),
    ]
    with capture_saved_plans() as plans:
        job.apply(frame(spark, incoming_rows, "traces"), 1)
    assert len(find_plan_nodes("\n\n".join(plans), "Exchange", "rotary")) == 1
    assert collect_sorted_tuples(job.table.read(), "hole_depth", "loaded_at") == [
        (10, timestamp_at(99)),
        (20, timestamp_at(61)),
    ]


def test_ingest_splits_duplicates_and_skewed_timestamps_across_tasks(
    small_tasks, tmp_path
):
    job = SampleIngest(small_tasks, str(tmp_path))
    rows = [sample(5, n) for n in range(601)] + [
        sample(4000, 300, rop=signed_zero) for signed_zero in (0.0, -0.0)
    ] * 100
    for batch_id, batch_rows in enumerate((rows, rows[::20])):
        job.apply(frame(small_tasks, batch_rows, "traces"), batch_id)
    assert collect_sorted_tuples(
        job.result(), "reading_count", "timepoint_count", "mean_depth"
    ) == [(602, 2, 300)]
    assert len(job.table.read().inputFiles()) > 3


def test_batch_recomputes_smoothing_only_for_affected_hours(spark, tmp_path):
    windows_df = make_time_windows(spark, "cl", 1)
    job = LiveProfile(spark, str(tmp_path), windows_df)
    historical_rows = [sample(120 * n, n, rop=n * n % 211) for n in range(3000)]
    incoming_rows = [sample(120 * 1019 + 1, 1019, rop=5000), sample(120 * 3000, 3100)]
    job.apply(frame(spark, historical_rows, "traces"), 0)
    with patch.object(
        Series, "blocks", autospec=True, side_effect=Series.blocks
    ) as blocks_spy:
        job.apply(frame(spark, incoming_rows, "traces"), 1)
    # At 30 samples per hour, expect seven hours around the late sample and three before the new one.
    assert sum(call.args[0].rows.count() for call in blocks_spy.call_args_list) == 302
    expected_df = curve_lateral_profile(
        frame(spark, historical_rows + incoming_rows, "traces"), windows_df
    )
    assert_same_rows(job.result().toArrow(), expected_df.toArrow())


def test_well_status_compares_full_rows_only_at_latest_timepoint(spark, tmp_path):
    job = WellStatus(spark, str(tmp_path), frame(spark, [], "well_info"))
    rows = [sample(n, n) for n in range(500)] + [
        sample(500, depth, rsup=2) for depth in (7, None, 9)
    ]
    with patch.object(job, "combine", side_effect=job.combine) as combine_spy:
        job.apply(job.prepare(frame(spark, rows, "traces")), 0)
    assert max(call.args[0].count() for call in combine_spy.call_args_list) == 4
    status_rows = collect_sorted_tuples(
        job.result(),
        "last_ts",
        "hole_depth",
        "max_depth",
        "last_on_bottom_ts",
        "sample_count",
    )
    assert status_rows == [(timestamp_at(500), 9, 499, timestamp_at(499), 503)]
