"""Fixity audit of replicated WARC files using Merkle trees.

The leaves of a file's tree are its record hashes. Each internal node hashes the ordered contents of an
offset range, so the trees of two replicas stay aligned even where corruption has destroyed record
boundaries. The audit compares the roots and descends only into mismatched branches.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_xor,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from boreline.llm.warc import iter_extents, open_archive
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot

_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "node": pa.int64(),
        "length": pa.int64(),
        "hash": pa.binary(),
        "sound": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_MAX_BATCH_ROWS = 4096


def list_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the WARC files in each replica's folder as ``replica``, ``file``, ``path`` and ``size``."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    file_name = substring_index("path", "/", -1).alias("file")
    listings = [
        reader.load(folder).select(
            lit(replica).alias("replica"), file_name, "_metadata.file_path", "length"
        )
        for replica, folder in folders.items()
    ]
    return reduce(DataFrame.union, listings).toDF("replica", "file", "path", "size")


def audit_replicas(
    copies: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 1 << 16,
    fan_out: int = 32,
    span_bytes: int = 1 << 27,
) -> DataFrame:
    """Locate damaged records in ``copies``, a file listing as returned by :func:`list_replica_files`.

    Returns ``file``, ``replica``, ``finding``, ``offset``, ``length``, ``record_id``, ``target_uri`` and
    ``repair_from``, a replica with a valid copy of the record at that offset. The findings are:

    - ``intact``: this copy contains every record of the file and nothing else, and gets only this row;
    - ``reordered``: all copies of the file contain exactly those records, but in different orders;
    - ``corrupt``: the bytes cannot be parsed as a record, or do not match the record's own digest;
    - ``differs``: a valid record differs from the majority version, with ties broken by ``replicas`` order;
    - ``missing``: another replica has a record here that this one lacks, as in a lost or truncated file.

    Records that were only shifted by inserted or deleted bytes are matched by hash and not reported as damaged.
    Rows with a null file name or path, or from an unlisted replica, are ignored, and duplicates count once.
    Files are read in splits of ``span_bytes``, so a large file is hashed in parallel.
    """
    valid_copies = copies.where(col("replica").isin(list(replicas))).dropna(
        subset=["file", "path"]
    )
    files = valid_copies.groupBy("replica", "file").agg(
        F.min("path").alias("path"), F.max("size").alias("size")
    )
    files = write_snapshot(files.fillna({"size": 0}), total=F.sum("size"))
    leaves = write_snapshot(_hash_records(files, span_bytes), last=F.max("node"))

    levels = [leaves.frame]
    widths = []
    bytes_per_node = 0
    while bytes_per_node <= (leaves.measures["last"] or 0):
        widths.append(fan_out if widths else range_bytes)
        bytes_per_node = max(bytes_per_node, 1) * widths[-1]
        levels.append(write_snapshot(_build_parent_level(levels[-1], widths[-1])).frame)

    candidates = levels.pop()
    while levels:
        mismatched = write_snapshot(
            _find_mismatched_nodes(candidates, len(replicas))
        ).select("file", "node AS parent")
        children = levels.pop().withColumn("parent", expr(f"node div {widths.pop()}"))
        candidates = lookup_join(children, mismatched, ["file", "parent"], "left_semi")

    shifted = write_snapshot(_find_shifted_records(candidates))
    findings = write_snapshot(
        _judge(lookup_join(candidates, shifted, ["file", "hash"], "left"), replicas)
    ).frame
    return findings.unionByName(
        _report_undamaged_files(files.frame, findings, shifted.frame),
        allowMissingColumns=True,
    )


def _hash_records(files: Snapshot, span_bytes: int) -> DataFrame:
    """Hash every record to produce the Merkle tree leaves. A leaf's ``node`` is its byte offset."""
    spans = files.frame.withColumn(
        "begin", expr(f"explode(sequence(0L, greatest(size - 1, 0), {span_bytes}))")
    )
    spans = spans.withColumn(
        "end", expr(f"if(begin + {span_bytes} < size, begin + {span_bytes}, NULL)")
    )
    parallelism = files.frame.sparkSession.sparkContext.defaultParallelism
    partition_count = max(2 * parallelism, (files.measures["total"] or 0) // span_bytes)
    return spans.repartition(partition_count).mapInArrow(
        _scan_spans, from_arrow_schema(_LEAF_SCHEMA)
    )


def _scan_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for span in (span for batch in batches for span in batch.to_pylist()):
        with open_archive(span["path"]) as source:
            leaves = (
                span
                | {
                    "node": extent.offset,
                    "length": extent.length,
                    "hash": extent.sha256,
                    "sound": extent.sound,
                }
                | {
                    "record_id": extent.fields.get("warc-record-id"),
                    "target_uri": extent.fields.get("warc-target-uri"),
                }
                for extent in iter_extents(
                    source, span["path"].endswith(".gz"), span["begin"], span["end"]
                )
            )
            while rows := list(islice(leaves, _MAX_BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(rows, _LEAF_SCHEMA)


def _build_parent_level(nodes: DataFrame, width: int) -> DataFrame:
    """Build the next tree level, where each parent hashes its children's positions and hashes in order."""
    children = sort_array(collect_list(struct("node", "hash")))
    grouped = nodes.groupBy("replica", "file", expr(f"node div {width} AS parent"))
    hashed = grouped.agg(
        unhex(sha2(to_json(children), 256)).alias("hash"),
        bool_and("sound").alias("sound"),
    )
    return hashed.withColumnRenamed("parent", "node")


def _find_mismatched_nodes(nodes: DataFrame, replica_count: int) -> DataFrame:
    """Find nodes that are missing from a replica, differ in hash, or cover a record that fails its digest check."""
    is_consistent = (
        (count("*") == replica_count)
        & (F.min("hash") == F.max("hash"))
        & bool_and("sound")
    )
    return (
        nodes.groupBy("file", "node")
        .agg(is_consistent.alias("agree"))
        .where("NOT agree")
        .drop("agree")
    )


def _find_shifted_records(leaves: DataFrame) -> DataFrame:
    """Find valid records with equal counts but different offsets in the replicas that have them (``holders``)."""
    per_replica = (
        leaves.where("sound")
        .groupBy("file", "hash", "replica")
        .agg(count("*").alias("copies"), bit_xor(xxhash64("node")).alias("places"))
    )
    is_shifted = expr(
        "min(copies) = max(copies) AND min(places) < max(places) AS is_shifted"
    )
    records = per_replica.groupBy("file", "hash").agg(
        collect_set("replica").alias("holders"), is_shifted
    )
    return records.where("is_shifted").drop("is_shifted")


def _report_undamaged_files(
    files: DataFrame, findings: DataFrame, shifted: DataFrame
) -> DataFrame:
    """Mark each copy without findings ``intact``, or ``reordered`` if its file has shifts that no damage explains."""
    reordered = (
        shifted.select("file").distinct().subtract(findings.select("file").distinct())
    )
    undamaged = lookup_join(
        files,
        findings.select("file", "replica").distinct(),
        ["file", "replica"],
        "left_anti",
    )
    classified = lookup_join(
        undamaged, reordered.withColumn("finding", lit("reordered")), ["file"], "left"
    )
    return classified.selectExpr(
        "file", "replica", "coalesce(finding, 'intact') AS finding"
    )


def _judge(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each replica's record at an offset with the reference version, chosen by majority vote.

    A shifted record is included only if some replica lacks it, using its offset in one of its ``holders``.
    """
    replica_names = array(*map(lit, replicas))
    version = struct(
        "replica", "length", "hash", "sound", "record_id", "target_uri", "holders"
    )
    eligible = leaves.where(
        f"holders IS NULL OR (size(holders) < {len(replicas)} AND replica = array_min(holders))"
    )
    by_offset = eligible.groupBy("file", col("node").alias("offset")).agg(
        collect_set(version).alias("versions")
    )

    def build_rank_key(candidate: Column) -> Column:
        votes = size(F.filter("versions", lambda v: v["hash"] == candidate["hash"]))
        return struct(
            votes,
            -array_position(replica_names, candidate["replica"]),
            candidate.alias("version"),
        )

    expected = array_max(
        transform(F.filter("versions", lambda v: v["sound"]), build_rank_key)
    )["version"]
    actual = get(F.filter("versions", lambda v: v["replica"] == col("replica")), 0)
    compared = (
        by_offset.withColumn("right", expected)
        .withColumn("replica", explode(replica_names))
        .withColumn("held", actual)
    )
    return compared.selectExpr(
        "file",
        "replica",
        """CASE WHEN held IS NULL THEN if(right IS NULL OR array_contains(right.holders, replica), NULL, 'missing')
                WHEN NOT held.sound THEN 'corrupt'
                WHEN held.hash <> right.hash THEN 'differs' END AS finding""",
        "offset",
        "coalesce(held.length, right.length) AS length",
        "coalesce(right.record_id, held.record_id) AS record_id",
        "coalesce(right.target_uri, held.target_uri) AS target_uri",
        "right.replica AS repair_from",
    ).where("finding IS NOT NULL")
