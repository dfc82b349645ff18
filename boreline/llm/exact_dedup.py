"""Exact deduplication by a tree merge of sorted digest runs, in pure Spark SQL.

Each input partition becomes a run of SHA-256 digests. Every shuffle merges ``fan_in`` adjacent runs
into one, as in a binomial reduction, until a single run remains. Runs are always partitioned by digest
across all tasks, so the root of the tree has the same parallelism as its leaves, and a text contributes
at most ``fan_in`` entries to a merge regardless of its duplicate count.

To guard against hash collisions, entries merge at each level only if their length and a second,
independent hash also match, and the texts in each final group are compared before any is dropped.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from boreline.llm.columns import ascii_lower, id_sort_key, row_key, sanitize_text
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot

_DEDUP_KEY = ["digest", "length", "second_hash"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and second hash."""


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lowercasing.

    Returns ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``, ``kept``,
    ``text_sha256`` and ``row_key``. Null and empty texts form one group. Duplicate rows are all counted,
    and exactly one row per group is kept. A null id is kept only if every id in its group is null.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = documents.select(row_key(), sanitize_text().alias("text")).withColumn(
        "text", ascii_lower(col("text"))
    )
    digests = texts.select(
        "row_key",
        monotonically_increasing_id().alias("row_no"),
        spark_partition_id().alias("run"),
        *_identity(col("text")),
    )
    entries = write_snapshot(digests, last_run=F.max("run"))
    merged = merge_runs(
        entries.frame, (entries.measures["last_run"] or 0) + 1, keep, fan_in
    )
    duplicate_groups = write_snapshot(merged.where("group_size > 1"))
    _check_digest_collisions(texts, entries.frame, duplicate_groups)

    is_unique = col("group_size").isNull()
    return lookup_join(entries.frame, duplicate_groups, _DEDUP_KEY, "left").select(
        "row_key.doc_id",
        when(is_unique, col("row_key.doc_id"))
        .otherwise(col("keeper.id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row_no") == col("keeper.row_no"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def merge_runs(entries: DataFrame, run_count: int, keep: str, fan_in: int) -> DataFrame:
    """Merge the numbered runs level by level into one entry per text, with its ``keeper`` and ``group_size``.

    ``keeper`` identifies the row to keep. It is a struct, so Spark uses sort-based aggregation: each level
    sorts its runs by digest, shuffles them, and merges adjacent equal keys in one streaming pass.
    """
    doc_id = col("row_key.doc_id")
    tie_breakers = ("row_key.text_hash", "row_no")
    if keep == "smallest":
        agg_func = F.min
        sort_key = id_sort_key(doc_id, *tie_breakers)
    else:
        agg_func = F.max
        sort_key = struct(doc_id.alias("id"), *tie_breakers)
    runs = entries.select(
        "run",
        *_DEDUP_KEY,
        sort_key.alias("keeper"),
        lit(1).cast("long").alias("group_size"),
    )
    while True:
        grouped = runs.groupBy(F.expr(f"run div {fan_in}").alias("run"), *_DEDUP_KEY)
        runs = grouped.agg(
            agg_func("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
        run_count = math.ceil(run_count / fan_in)
        if run_count == 1:
            return runs.drop("run")


def _identity(text: Column) -> list[Column]:
    key_exprs = unhex(sha2(text, 256)), octet_length(text), xxhash64(text)
    return [expr.alias(name) for expr, name in zip(key_exprs, _DEDUP_KEY, strict=True)]


def _check_digest_collisions(
    texts: DataFrame, entries: DataFrame, groups: Snapshot
) -> None:
    """Raise unless the number of distinct texts in the duplicate groups equals the number of groups."""
    if not groups.row_count:
        return
    member_keys = lookup_join(entries, groups, _DEDUP_KEY, "left_semi").select(
        "row_key"
    )
    distinct_count = (
        lookup_join(texts, write_snapshot(member_keys), ["row_key"], "left_semi")
        .select("text")
        .distinct()
        .count()
    )
    if distinct_count != groups.row_count:
        raise DigestCollisionError(
            f"{groups.row_count} groups of equal digests hold {distinct_count} different texts"
        )
