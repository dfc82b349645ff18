"""Shuffle per-word records as compressed binary payloads, which are much smaller than Spark rows.

Records are numpy structured arrays whose fields include ``rank``, the document's index in the corpus, and
``start``, the word's offset in the document. Each payload (the ``parcel`` column) holds records of one
``kind`` for one ``bucket``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from boreline.llm.arrays import run_start_mask
from boreline.llm.memory import BatchFunction


def shuffle_records(
    df: DataFrame,
    map_fn: BatchFunction,
    num_buckets: int,
    reduce_fn: BatchFunction,
    schema: str,
) -> DataFrame:
    """Build payloads with ``map_fn``, then pass each bucket's payloads to one ``reduce_fn`` call, sorted by kind.

    The map output may depend on which rows share a batch. Input rows are therefore sorted by ``rank`` and
    ``variant``, so that a task retried after an executor loss produces identical payloads.
    """
    payloads = df.sortWithinPartitions("rank", "variant").mapInArrow(
        map_fn, "bucket int, kind int, parcel binary"
    )
    return (
        payloads.repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("kind")
        .mapInArrow(reduce_fn, schema)
    )


def pack_records(
    kind: int, records: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Compress records into one payload per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    records = records.take(order)
    bucket_ids = bucket_ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "kind": np.full(len(bucket_starts), kind, np.int32),
            "parcel": pa.array(
                map(_compress, np.split(records, bucket_starts)[1:]), pa.binary()
            ),
        }
    )


def unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each kind with an iterator that lazily decompresses its payloads into record arrays."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["kind"].to_pylist(), batch["parcel"], strict=True)
    )
    for kind, group in groupby(rows, itemgetter(0)):
        yield kind, (_decompress(payload.as_buffer(), dtype) for _, payload in group)


def _compress(records: np.ndarray) -> bytes:
    """Delta-encode ``rank`` and ``start``, transpose the records into byte planes and compress with Zstandard."""
    deltas = records.copy()
    deltas["rank"][1:] -= records["rank"][:-1]
    deltas["start"][1:] -= records["start"][:-1] * (deltas["rank"][1:] == 0)
    return zstandard.compress(
        deltas.view(np.uint8).reshape(len(deltas), -1).T.tobytes(), 1
    )


def _decompress(payload: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    records = byte_planes.T.copy().ravel().view(dtype)
    records["rank"] = np.cumsum(records["rank"])
    run_starts = np.flatnonzero(run_start_mask(records["rank"]))
    prefix_sums = np.cumsum(records["start"])
    base_offsets = prefix_sums[run_starts] - records["start"][run_starts]
    records["start"] = prefix_sums - np.repeat(
        base_offsets, np.diff(run_starts, append=len(records))
    )
    return records
