import hashlib

import duckdb
import pytest
from pyspark.sql.functions import lit

from boreline.llm import exact_dedup, queries
from boreline.llm.exact_dedup import (
    DigestCollisionError,
    find_exact_duplicates,
    merge_runs,
)
from boreline.llm.selection import filter_kept_documents
from tests.llm.support import index_by_id, documents, lower_ascii, generate_text
from tests.support.compare import assert_same_rows
from tests.support.plans import get_formatted_plan

TEXTS = [
    None,
    "",
    " ",
    "Abc",
    "aBC",
    "abc ",
    "Éa",
    "éa",
    "ÉA",
    "İ",
    generate_text(0, 30_000),
    *["Same"] * 40,
    "same",
]


def test_query_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_root}/sf0.01/documents.parquet'"
    )
    expected = connection.sql(queries.EXACT_DEDUP_SQL).to_arrow_table()
    assert_same_rows(
        queries.exact_dedup(spark, str(data_root / "sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_multi_level_merge_matches_brute_force(spark, keep, choose):
    actual = index_by_id(
        find_exact_duplicates(
            documents(spark, enumerate(TEXTS), partitions=7), keep, fan_in=2
        )
    )
    for doc_id, text in enumerate(map(lower_ascii, TEXTS)):
        group = [
            other_id
            for other_id, other_text in enumerate(TEXTS)
            if lower_ascii(other_text) == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert actual[doc_id][:5] == (
            doc_id,
            choose(group),
            len(group),
            doc_id == choose(group),
            digest,
        )


def test_each_merge_level_uses_one_shuffle_and_sort_aggregation_without_udfs(spark):
    key_expr = "struct(id AS doc_id, 0 AS text_hash) AS row_key"
    other_exprs = [
        f"id AS {name}" for name in ("row_no", "run", "digest", "length", "second_hash")
    ]
    entries = spark.range(9).repartition(2).selectExpr(key_expr, *other_exprs)
    plan = get_formatted_plan(
        merge_runs(entries, run_count=64, keep="smallest", fan_in=4)
    )
    assert (plan.count("hashpartitioning("), plan.count(") SortAggregate")) == (3, 6)
    assert "Python" not in plan and "Arrow" not in plan


def test_distinguishes_texts_with_colliding_digests(spark, monkeypatch):
    original = exact_dedup._identity
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda text: [lit(b"0").alias("digest"), *original(text)[1:]],
    )
    actual = index_by_id(
        find_exact_duplicates(documents(spark, enumerate(["ab", "cd", "AB", "efg"])))
    )
    assert [actual[doc_id].keep_id for doc_id in range(4)] == [0, 1, 0, 3]


def test_raises_when_distinct_texts_collide_on_all_hashes(spark, monkeypatch):
    constant_identity = [
        lit(b"0").alias("digest"),
        lit(0).alias("length"),
        lit(0).alias("second_hash"),
    ]
    monkeypatch.setattr(exact_dedup, "_identity", lambda text: constant_identity)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, enumerate(["ab", "cd"])))


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(strained):
    docs = documents(
        strained,
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (1, "b"),
            (None, "c"),
            (None, "c"),
            (2, None),
        ],
    )
    duplicate_groups = find_exact_duplicates(docs)
    assert sorted(row.group_size for row in duplicate_groups.collect()) == [
        1,
        1,
        2,
        2,
        3,
        3,
        3,
    ]
    deduplicated = [
        (row.doc_id, row.text)
        for row in filter_kept_documents(docs, duplicate_groups).collect()
    ]
    assert sorted(deduplicated, key=str) == [(1, "a"), (1, "b"), (2, None), (None, "c")]
