"""Tests for parsing, loading and merging performance documents. The malformed JSON is synthetic test data."""

import json

import pytest

from boreline.jobs.document_loads import DocumentStore, load_documents
from boreline.operators.assemblies import explode_runs, flatten_metrics
from boreline.sources.documents import parse_documents
from boreline.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.rows import timestamp_at, frame, collect_sorted_tuples

VALID_DOCUMENTS = [
    "{}",
    ' {\n"bha" : null } ',
    '{"bha": []}',
    '{"\\u0062ha": [1, "x", null, []]}',
    '{"x": {"bha": 3}}',
]
INVALID_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    '"{}"',
    '{"bha": 3}',
    '{"bha": "[]"}',
    '{"bha": {}}',
    '{"bha": [',
]
INVALID_DOCUMENTS += [
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{},1]",
    "{'bha': []}",
    '{"bha": [NaN]}',
    '{"bha": [],}',
]


def make_upsert_change(change_id, uid, *run_ids, day=1):
    doc_json = json.dumps({"bha": [{"_id": run_id} for run_id in run_ids]})
    return (change_id, timestamp_at(days=day), uid, "upsert", doc_json)


def test_valid_document_is_single_json_object_with_optional_bha_array(spark):
    raw_df = frame(
        spark,
        [(doc_json,) for doc_json in VALID_DOCUMENTS + INVALID_DOCUMENTS],
        "doc_json string",
    )
    validity_by_json = dict(
        collect_sorted_tuples(parse_documents(raw_df), "doc_json", "is_valid")
    )
    assert validity_by_json == {
        doc_json: doc_json in VALID_DOCUMENTS
        for doc_json in VALID_DOCUMENTS + INVALID_DOCUMENTS
    }


def test_type_mismatches_become_null_and_valid_fields_are_preserved(spark, tmp_path):
    mistyped_run = {"_id": 5, "name": "kept", "mdStart": "12.5", "mdEnd": 3}
    mistyped_run |= {"avgRop": [], "slidingROP": {"section": {"all": True}}}
    valid_metrics_run = {
        "avgRop": {"section": {"all": 1.5e2}},
        "_id": "b",
        "name": {"a": 1},
        "mdStart": -0.25,
    }
    doc_json = json.dumps({"bha": [7, mistyped_run, None, valid_metrics_run]})
    changes_df = frame(
        spark, [(1, timestamp_at(), "u", "upsert", doc_json)] * 2, "bha_doc_changes"
    )
    loaded_df = load_documents(changes_df, str(tmp_path))
    assert collect_sorted_tuples(
        loaded_df,
        "record_no",
        "bha_id",
        "bha_name",
        "md_start",
        "md_end",
        "avg_rop",
        "sliding_rop",
    ) == [
        (2, None, "kept", None, 3.0, None, None),
        (4, "b", None, -0.25, None, 150.0, None),
    ]


def test_quarantines_rejected_json_unchanged(spark, tmp_path):
    changes = [
        make_upsert_change(1, "u"),
        (2, timestamp_at(), "u", "upsert", '{"bha": [{'),
        (3, timestamp_at(), "u", "delete", None),
    ]
    loaded_df = load_documents(frame(spark, changes, "bha_doc_changes"), str(tmp_path))
    assert collect_sorted_tuples(loaded_df, "change_id", "outcome") == [
        (1, "empty"),
        (2, "rejected"),
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (2, "u", '{"bha": [{')
    ]


def test_json_round_trip_preserves_all_metrics(spark, data_root):
    documents_df = read_table(spark, data_root / "sf0.001", "bha_docs")
    parsed_df = parse_documents(
        documents_df.selectExpr("uid", "to_json(struct(bha)) AS doc_json")
    ).select("uid", "bha")
    assert_same_rows(
        *(
            flatten_metrics(explode_runs(df)).toArrow()
            for df in (parsed_df, documents_df)
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = DocumentStore(spark, str(tmp_path))
    documents = [
        ("kept", [{"_id": "k"}]),
        ("kept", None),
        ("gone", []),
        ("new", []),
        (None, []),
    ]
    seeded_store.seed(frame(spark, documents, "bha_docs"))
    return seeded_store


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(
    spark, tmp_path, store
):
    deletes = [
        (5, timestamp_at(days=5), "gone", "delete", None),
        (7, timestamp_at(), None, "delete", None),
    ]
    initial_changes = [*deletes, make_upsert_change(6, "new", "a", "b", day=5)]
    late_changes = [
        make_upsert_change(9, "gone", "revived", day=4),
        make_upsert_change(4, "new", "older", day=5),
        make_upsert_change(8, "added", "c"),
    ]
    store.apply(frame(spark, initial_changes, "bha_doc_changes"))
    reopened_store = DocumentStore(spark, str(tmp_path))
    for changes in (late_changes, initial_changes + late_changes):
        reopened_store.apply(frame(spark, changes, "bha_doc_changes"))
        summary = collect_sorted_tuples(
            reopened_store.summary(), "uid", "change_id", "document_count", "run_count"
        )
        assert summary == [("added", 8, 1, 1), ("kept", None, 2, 1), ("new", 6, 1, 2)]
        assert collect_sorted_tuples(reopened_store.quarantine.read(), "change_id") == [
            (7,)
        ]


def test_applies_change_with_duplicate_json_keys_using_last_value(
    spark, tmp_path, store
):
    doc_json = '{"x": 1, "x": 2, "bha": [{"_id": "first", "_id": "last"}]}'
    changes_df = frame(
        spark,
        [
            make_upsert_change(1, "new", "older"),
            (2, timestamp_at(days=2), "new", "upsert", doc_json),
        ],
        "bha_doc_changes",
    )
    assert collect_sorted_tuples(
        load_documents(changes_df, str(tmp_path / "load")), "outcome", "bha_id"
    )[0] == ("ok", "last")
    store.apply(changes_df)
    assert collect_sorted_tuples(
        store.documents().where("uid = 'new'"), "change_id", "bha._id"
    ) == [(2, ["last"])]
