"""Substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so the first occurrence of any
window-length span contains a complete block. Only these blocks are indexed.

1. Probe the index with every block-length sliding window. A hit marks both the probe and the block.
2. Extend each hit left and right to the full windows around it. An extension is a duplicate if an earlier
   hit extends to the same words. Extensions are grouped by a 128-bit digest of their words rather than
   compared pairwise, so the cost is linear in the number of occurrences of a span.
3. Merge overlapping duplicate extensions into maximal spans and remove them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, size

from boreline.llm.arrays import (
    split_batches,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from boreline.llm.columns import sanitize_text
from boreline.llm.parcels import shuffle_records, unpack_records, pack_records
from boreline.llm.word_spans import WordSpans
from boreline.operators.joins import lookup_join
from boreline.settings import task_rows
from boreline.sources.scratch import Snapshot, write_snapshot

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("start", "<i4"), ("rank", "<i8")])
_EXTENSION_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("rank", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
    ]
)
_BLOCKS, _PROBES, _EXTENSIONS, _SETTLED = range(4)

_MAX_BATCH_BYTES = 1 << 21
_BYTES_PER_INDEX = 1 << 27
_HOT_HASH_THRESHOLD = 4
_ADDED_COLUMNS_DDL = "text string, n_words long, n_removed long, repeats array<struct<start: long, length: long>>"


def remove_duplicate_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs at an earlier start position.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the same text. All windows are
    evaluated against the original input. Returns ``doc_id``, the remaining ``text`` with its whitespace
    preserved, ``n_words``, ``n_removed`` and ``repeats``, which lists the zero-based ``start`` and the
    ``length`` of each removed span, in words.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document: neither counts as earlier, and both get the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("rank"),
        F.hash("text").alias("variant"),
        sanitize_text().alias("text"),
    )
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(min_buckets, math.ceil(total_bytes / _BYTES_PER_INDEX))
    map_fn = partial(_emit_anchors, window, buckets)
    hits = _encode_marks(
        shuffle_records(texts, map_fn, buckets, _probe_index, "rank long, start int")
    )

    buckets = max(
        min_buckets,
        math.ceil(64 * (hits.measures["stretches"] or 0) / task_rows(spark)),
    )
    map_fn = partial(_emit_extensions, window, buckets)
    schema = "rank long, variant int, start int"
    duplicates = _encode_marks(
        shuffle_records(
            lookup_join(texts, hits, ["rank"]),
            map_fn,
            buckets,
            _match_extensions,
            schema,
        )
    )

    marked_texts = lookup_join(texts, duplicates, ["rank", "variant"], "left")
    return marked_texts.mapInArrow(
        partial(_remove_marked_spans, window),
        f"{texts.select('doc_id').schema.toDDL()}, {_ADDED_COLUMNS_DDL}",
    )


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _emit_anchors(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit block and probe anchors, bucketed by hash.

    To avoid bucket skew, a hash that is frequent within its batch is treated as a hit without an index
    lookup, and is sent to the index at most once as a block and once as a probe per batch.
    """
    block_length = _block_length(window)
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        words = WordSpans(batch["text"])
        row_indices, starts = words.windows(block_length)
        hashes = words.rolling_hashes(row_indices, starts, block_length)
        anchors = np.empty(len(hashes), _ANCHOR_DTYPE)
        anchors["hash"], anchors["start"], anchors["rank"] = (
            hashes,
            starts,
            batch["rank"].to_numpy()[row_indices],
        )
        bucket_ids = (hashes >> np.uint64(32)).astype(np.uint32) % buckets

        slots = anchors["hash"] % (8 * len(hashes) + 1)
        is_hot = np.bincount(slots)[slots] >= _HOT_HASH_THRESHOLD
        yield pack_records(_SETTLED, anchors[is_hot], anchors["rank"][is_hot] % buckets)
        is_block = starts % block_length == 0
        for kind, kind_mask in ((_BLOCKS, is_block), (_PROBES, ~is_block)):
            hot_indices = np.flatnonzero(kind_mask & is_hot)
            emit_mask = kind_mask & ~is_hot
            emit_mask[
                hot_indices[np.unique(hashes[hot_indices], return_index=True)[1]]
            ] = True
            yield pack_records(kind, anchors.compress(emit_mask), bucket_ids[emit_mask])


def _probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one bucket's blocks in memory and stream its probes against them. Blocks sharing a hash are also hits."""
    blocks = np.empty(0, _ANCHOR_DTYPE)
    hash_ids = np.empty(0, int)
    was_hit = np.empty(0, bool)
    for kind, chunks in unpack_records(batches, _ANCHOR_DTYPE):
        if kind == _BLOCKS:
            blocks = np.concatenate(list(chunks))
            index, hash_ids, counts = np.unique(
                blocks["hash"], return_inverse=True, return_counts=True
            )
            was_hit = counts > 1
        elif kind == _SETTLED:
            yield from map(_to_position_batch, chunks)
        elif len(blocks):
            for probes in chunks:
                candidate_ids = np.searchsorted(index[:-1], probes["hash"])
                is_hit = index[candidate_ids] == probes["hash"]
                was_hit[candidate_ids[is_hit]] = True
                yield _to_position_batch(probes[is_hit])
    yield _to_position_batch(blocks[was_hit[hash_ids]])


def _emit_extensions(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend anchor hits to full windows and emit them.

    Duplicates within a batch are resolved map-side, so only the earliest occurrence is shuffled by digest.
    """
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        words = WordSpans(batch["text"])
        hit_rows, hit_starts = _decode_marks(batch["marks"], words.counts)
        hits_before = lengths_to_offsets(
            np.bincount(
                words.firsts[hit_rows] + hit_starts, minlength=words.counts.sum()
            )
        )
        row_indices, starts = words.windows(window)
        flat_starts = words.firsts[row_indices] + starts
        is_anchored = (
            hits_before[flat_starts + _block_length(window)] > hits_before[flat_starts]
        )
        row_indices = row_indices[is_anchored]
        starts = starts[is_anchored]

        extensions = np.empty(len(starts), _EXTENSION_DTYPE)
        extensions["high"], extensions["low"] = words.digests(
            row_indices, starts, window
        )
        extensions["start"] = starts
        for name in ("rank", "variant"):
            extensions[name] = batch[name].to_numpy()[row_indices]
        is_duplicate = _has_earlier_duplicate(extensions)
        duplicates = extensions[is_duplicate]
        candidates = extensions[~is_duplicate]
        duplicates["high"] = duplicates["low"] = 0
        yield pack_records(_SETTLED, duplicates, duplicates["rank"] % buckets)
        yield pack_records(
            _EXTENSIONS, candidates, candidates["low"] % np.uint64(buckets)
        )


def _match_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, chunks in unpack_records(batches, _EXTENSION_DTYPE):
        if kind == _SETTLED:
            yield from map(_to_position_batch, chunks)
        else:
            extensions = np.concatenate(list(chunks))
            yield _to_position_batch(extensions[_has_earlier_duplicate(extensions)])


def _has_earlier_duplicate(extensions: np.ndarray) -> np.ndarray:
    order = np.lexsort([extensions[name] for name in reversed(_EXTENSION_DTYPE.names)])
    high, low, *position_keys = (
        extensions[name][order] for name in _EXTENSION_DTYPE.names
    )
    dense_ranks = np.cumsum(run_start_mask(high, low, *position_keys))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = dense_ranks > np.maximum.accumulate(
        dense_ranks * run_start_mask(high, low)
    )
    return is_duplicate


def _remove_marked_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        words = WordSpans(batch["text"])
        row_indices, starts = _decode_marks(batch["marks"], words.counts - window + 1)
        is_span_start = run_start_mask(row_indices) | (
            np.diff(starts, prepend=0) > window
        )
        row_indices, starts, lengths = (
            row_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + window - starts[is_span_start],
        )
        spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.without(row_indices, starts, lengths),
                "n_words": words.counts,
                "n_removed": np.bincount(row_indices, lengths, len(batch)).astype(
                    np.int64
                ),
                "repeats": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
                    spans,
                ),
            }
        )


def _to_position_batch(records: np.ndarray) -> pa.RecordBatch:
    names = [
        name for name in ("rank", "variant", "start") if name in records.dtype.names
    ]
    return pa.record_batch({name: records[name] for name in names})


def _encode_marks(positions: DataFrame) -> Snapshot:
    """Encode each document's ``start`` positions as ``marks``: flattened (index, bitmap) pairs of 64-word segments."""
    keys = positions.drop("start").columns
    by_segment = positions.groupBy(*keys, expr("start div 64 AS stretch"))
    bitmaps = by_segment.agg(expr("bit_or(shiftleft(1L, start % 64)) AS bits"))
    marks = bitmaps.groupBy(*keys).agg(
        expr("flatten(sort_array(collect_list(array(stretch, bits)))) AS marks")
    )
    return write_snapshot(marks, stretches=F.sum(size("marks") / 2))


def _decode_marks(marks: pa.Array, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``marks`` into ordered row indices and word positions, keeping positions below each row's limit."""
    values, offsets = flatten_lists(marks)
    segment_indices, bit_indices = np.divmod(
        np.flatnonzero(
            np.unpackbits(values[1::2].copy().view(np.uint8), bitorder="little")
        ),
        64,
    )
    row_indices = lengths_to_parent_indices(np.diff(offsets) // 2)[segment_indices]
    starts = values[::2][segment_indices] * 64 + bit_indices
    in_bounds = starts < limits[row_indices]
    return row_indices[in_bounds], starts[in_bounds]
