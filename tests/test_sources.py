"""Tests for table sources, CSV round trips and scratch storage."""

import json
import math
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boreline.schemas import TABLE_SCHEMAS
from boreline.settings import BROADCAST_BYTES
from boreline.sources.csv import append_csv, read_csv, write_csv
from boreline.sources.scratch import (
    CHECKPOINT_DIR,
    checkpoint_snapshot,
    get_shared_folder,
    write_snapshot,
)
from boreline.sources.tables import MissingColumnError, Source, read_table, stream_table
from tests.support.plans import get_formatted_plan
from tests.support.rows import timestamp_at, frame, collect_sorted_tuples


def test_read_table_casts_numeric_types_and_drops_extra_columns(spark, tmp_path):
    schema = "note string, HOLE_SIZE decimal(6, 3), well_uid string, bha_id long"
    frame(spark, [("x", Decimal("8.750"), "u", 7)], schema).write.parquet(
        str(tmp_path / "bha.parquet")
    )
    runs_df = read_table(spark, tmp_path, "bha")
    assert runs_df.schema == TABLE_SCHEMAS["bha"] and collect_sorted_tuples(
        runs_df
    ) == [("7", "u", 8.75)]


def test_missing_column_raises_even_after_successful_read(spark, tmp_path):
    runs_df = frame(spark, [("1", "u", 8.5)], "bha")
    runs_df.write.parquet(str(tmp_path / "bha.parquet"))
    assert read_table(spark, tmp_path, "bha").count() == 1
    runs_df.drop("hole_size").write.parquet(
        str(tmp_path / "bha.parquet"), mode="overwrite"
    )
    with pytest.raises(MissingColumnError, match="bha lacks the column.*hole_size"):
        read_table(spark, tmp_path, "bha")


def test_reads_documents_from_json_export(spark, tmp_path):
    document = {
        "wellUid": "u",
        "extra": 1,
        "bha": [{"_id": "a", "avgRop": {"section": {"all": 90}}}],
    }
    (tmp_path / "export.json").write_text(json.dumps(document))
    source = Source("json", {"path": str(tmp_path)}, renames={"wellUid": "uid"})
    documents_df = read_table(spark, {"bha_docs": source}, "bha_docs")
    assert collect_sorted_tuples(
        documents_df.selectExpr("uid", "bha[0].avgRop.section.all", "bha[0].mdEnd")
    ) == [("u", 90.0, None)]


def test_filters_are_pushed_down_to_jdbc_source(spark, tmp_path):
    # Spark's bundled Derby runs embedded and in memory, so no server or port is needed.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:equipment;create=true"
    schema = "id int, wellUid string, holeSize double, seen timestamp_ntz"
    runs_df = frame(
        spark, [(1, "u", 8.5, timestamp_at()), (2, "u", 17.5, timestamp_at())], schema
    )
    runs_df.write.jdbc(url, "runs")
    source = Source.jdbc(
        url,
        "runs",
        renames={"id": "bha_id", "wellUid": "well_uid", "holeSize": "hole_size"},
    )
    filtered_df = read_table(spark, {"bha": source}, "bha").where("hole_size < 12.25")
    assert collect_sorted_tuples(filtered_df) == [("1", "u", 8.5)]
    assert "LessThan(holeSize,12.25)" in get_formatted_plan(filtered_df)


def test_jdbc_source_prefers_timestamp_ntz():
    assert (
        Source("jdbc", {"url": "jdbc:example"}).read_options["preferTimestampNTZ"]
        == "true"
    )


def test_stream_table_rejects_non_file_source(spark):
    with pytest.raises(ValueError, match="only files"):
        stream_table(spark, {"traces": Source.jdbc("jdbc:example", "traces")}, "traces")


def test_source_repr_does_not_expose_credentials():
    # The password is a dummy test value.
    assert "not-a-real-password" not in repr(
        Source.jdbc("jdbc:example", "runs", password="not-a-real-password")
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\r\n\",\\#'aé井", min_size=1), min_size=30, max_size=60))
@example(
    [
        " padded ",
        "two\r\nlines",
        "\r",
        '"',
        '""',
        "#first",
        "NULL",
        "NaN",
        "back\\",
        None,
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    schema = "first string, id int, sections array<string>, hours double, last string"
    df = frame(
        spark,
        [
            (text, n, [text], math.inf if n else 0.1, text)
            for n, text in enumerate(texts)
        ],
        schema,
    )
    write_csv(df, output_dir)
    assert collect_sorted_tuples(
        read_csv(spark, output_dir, df.schema)
    ) == collect_sorted_tuples(df)


def test_append_csv_preserves_existing_rows(spark, tmp_path):
    df = frame(spark, [(90.0, "A"), (180.0, "")], "depth double, name string")
    append_csv(df, str(tmp_path))
    append_csv(df.where("depth = 90"), str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema, header=False)
    ) == [(90, "A"), (90, "A"), (180, None)]


@pytest.mark.parametrize("save", [checkpoint_snapshot, write_snapshot])
def test_measured_snapshot_size_determines_join_strategy(spark, save):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for length, expected_join in (
        (1, "BroadcastHashJoin"),
        (500, "ShuffledHashJoin"),
        (5000, "SortMergeJoin"),
    ):
        notes_df = session.range(5).selectExpr(
            "id", f"struct(repeat('x', {length}) AS text) AS note"
        )
        snapshot = save(notes_df, top=F.max("id"))
        assert (snapshot.row_count, snapshot.measures) == (5, {"top": 4})
        assert expected_join in get_formatted_plan(
            session.range(99).join(snapshot.for_join(), "id")
        )


def test_superseded_snapshot_is_deleted(spark):
    old_snapshot = write_snapshot(spark.range(3))
    new_snapshot = old_snapshot.superseded_by(old_snapshot.frame.where("id > 0"))
    assert collect_sorted_tuples(new_snapshot.frame) == [(1,), (2,)]
    assert new_snapshot.own_folder.exists() and not old_snapshot.own_folder.exists()


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf={CHECKPOINT_DIR: checkpoint_dir})


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_stub_session("yarn"))
