"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, STOC 2002) and exact tiled comparison.

A tile holds distinct fingerprints with the same popcount. Each pair of tiles is compared exhaustively by
Hamming distance (XOR and popcount), unless their popcounts differ by more than the radius, which rules
out a match.

This pruning only halves a quadratic cost, so fingerprints are first hashed into buckets of bounded size
(the ``shelf`` column) and tiles are only compared within a bucket. Bucketing loses no matches: however
the bits are split into blocks, fingerprints that differ in at most ``radius`` bits differ in at most
``radius`` blocks, and each combination of blocks has its own set of buckets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from boreline.llm.arrays import (
    count_bits_by_group,
    split_batches,
    flatten_lists,
    lengths_to_parent_indices,
    concat_ranges,
)
from boreline.llm.columns import id_sort_key, row_key, sanitize_text
from boreline.llm.components import label_components, find_local_components
from boreline.llm.memory import with_memory_release
from boreline.llm.word_spans import WordSpans
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_BATCH_SIZE = 1 << 19


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    shelf_size: int = 8192,
    tile_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the component's smallest id),
    ``kept`` and ``row_key``. A text with no words has fingerprint zero and is matched like any other.
    Exactly one row per component is kept, even if the input has duplicate rows. ``component_id`` is null
    only if every id in the component is null. ``shelf_size`` (the target bucket size) and ``tile_size``
    control how work is distributed and do not affect the result.
    """
    fingerprints = write_snapshot(
        compute_fingerprints(documents, shingle_words).withColumn(
            "row_no", monotonically_increasing_id()
        )
    ).frame
    row_label = id_sort_key(col("row_key.doc_id"), "row_key.text_hash", "row_no")
    by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = write_snapshot(
        by_fingerprint.agg(F.min(row_label).alias("label"), count("*").alias("copies"))
    )
    edges = link_fingerprints(
        nodes.select("node AS fingerprint"), radius, shelf_size, tile_size
    )
    labels = label_components(nodes.frame, edges).selectExpr(
        "node AS fingerprint", "label"
    )

    label = coalesce("label", row_label)
    return lookup_join(
        fingerprints, write_snapshot(labels), ["fingerprint"], "left"
    ).select(
        "row_key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        label["id"].alias("component_id"),
        (label["row_no"] == col("row_no")).alias("kept"),
        "row_key",
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of each document.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is
    ASCII-lowercased before shingling, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    texts = documents.select(row_key(), sanitize_text().alias("text"))
    schema = texts.select("row_key").schema.toDDL() + ", fingerprint long"
    return texts.mapInArrow(
        with_memory_release(partial(_simhash_batches, shingle_words)), schema
    )


def _simhash_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_SIZE):
        words = WordSpans(pc.ascii_lower(batch["text"]))
        shingle_lengths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        row_indices = lengths_to_parent_indices(shingle_counts)
        shingles = words.joined(
            row_indices,
            concat_ranges(np.zeros_like(shingle_counts), shingle_counts),
            shingle_lengths[row_indices],
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
            "<u8",
            len(row_indices),
        )
        bit_counts = count_bits_by_group(
            hashes.view(np.uint8).reshape(-1, 8), row_indices, len(batch)
        )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "fingerprint": majority_bits.view("<i8").ravel(),
            }
        )


def link_fingerprints(
    distinct_fingerprints: Snapshot, radius: int, shelf_size: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that form the same connected components as all pairs within ``radius``.

    Large groups of near-duplicates cause bucket skew. Skewed buckets are split into more tiles so that
    their tile pairs are distributed across tasks.
    """
    num_buckets = max(1, math.ceil(distinct_fingerprints.row_count / shelf_size))
    bucket_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), num_buckets)
        + mask_index * num_buckets
        for mask_index, mask in enumerate(build_bucket_masks(num_buckets, radius))
    ]
    bucketed = distinct_fingerprints.frame.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array(*bucket_ids)).alias("shelf"),
    )
    oversized_groups = (
        bucketed.groupBy("shelf", "ones").count().where(col("count") > tile_size)
    )
    skewed_buckets = oversized_groups.groupBy("shelf").agg(
        ceil(F.max("count") / tile_size).alias("parts")
    )
    bucketed = lookup_join(bucketed, skewed_buckets, ["shelf"], "left").fillna(
        {"parts": 1}
    )
    by_tile = bucketed.groupBy(
        "shelf", "ones", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
    )
    tiles = write_snapshot(by_tile.agg(collect_list("fingerprint").alias("tile"))).frame

    probe_tiles = (
        tiles.withColumn("gap", explode(sequence(lit(0), lit(radius))))
        .withColumn(
            "visited", expr("explode(sequence(if(gap = 0, part, 0), parts - 1))")
        )
        .selectExpr("shelf", "ones + gap AS ones", "visited AS part", "tile AS visitor")
    )
    tile_pairs = probe_tiles.join(
        tiles.hint("merge"), ["shelf", "ones", "part"]
    ).select("tile", "visitor")
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius), "node long, other long"
    )


def build_bucket_masks(num_buckets: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Uses the fewest masks that still retain enough bits to distinguish ``num_buckets`` buckets.
    """
    for blocks_per_mask in range(_FINGERPRINT_BITS - radius + 1):
        blocks = np.array_split(
            np.left_shift(1, np.arange(_FINGERPRINT_BITS)),
            max(1, blocks_per_mask + radius),
        )
        if 2 ** (blocks_per_mask * _FINGERPRINT_BITS // len(blocks)) >= num_buckets:
            break
    return [
        sum(int(block.sum()) for block in mask_blocks)
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "tile", _MAX_BATCH_SIZE):
        tiles, probe_tiles = (
            np.split(values, offsets[1:-1])
            for values, offsets in map(flatten_lists, batch.columns)
        )
        edges = [
            _find_spanning_links(tile, probe_tile, radius)
            for tile, probe_tile in zip(tiles, probe_tiles, strict=True)
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])


def _find_spanning_links(
    tile: np.ndarray, probe_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array of edges from each matched fingerprint to the smallest one in its local component."""
    is_match = np.bitwise_count((tile[:, None] ^ probe_tile).view(np.uint64)) <= radius
    tile_indices, probe_indices = np.divmod(np.flatnonzero(is_match), len(probe_tile))
    if not len(tile_indices):
        return np.empty((2, 0), np.int64)
    nodes, node_ids = np.unique(np.concatenate([tile, probe_tile]), return_inverse=True)
    roots = nodes[
        find_local_components(
            len(nodes), node_ids[tile_indices], node_ids[len(tile) + probe_indices]
        )
    ]
    return np.stack([nodes, roots])[:, nodes != roots]
