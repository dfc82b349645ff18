"""Near-duplicate detection for embeddings with a pivot-permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest reference points (pivots), in order, and added to the posting
list of each. Vectors that share enough pivots form candidate pairs, which are verified by cosine
similarity. A pair is counted only in its first shared list, ordered by one vector's permutation, so
pairs never need to be collected or deduplicated.

Pivots are seeded Gaussian points, ranked by inner product. The probability of retrieving a pair therefore
depends only on its angle, not on the rest of the data: at a cosine similarity of 0.9, recall is at least
0.98 with the default sizes. Pivots sampled from the data would concentrate in large near-duplicate clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from boreline.llm.arrays import flatten_lists
from boreline.llm.components import label_components, find_local_components
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot

_MAX_BATCH_ELEMENTS = 1 << 20
_MAX_PIVOTS = 1 << 16


@dataclass(frozen=True)
class PivotIndex:
    """Indexes a vector by its ``nearest`` out of ``pivots`` points. Candidates share at least ``min_shared``.

    The size settings only affect partitioning. A task compares two tiles of a posting list, each of about
    ``tile_size`` vectors. If the average list length would exceed ``max_list``, lists are subpartitioned
    by a second pivot, which every candidate pair also shares.
    """

    pivots: int = 4096
    nearest: int = 12
    min_shared: int = 2
    seed: int = 0
    tile_size: int = 512
    max_list: int = 4096

    def __post_init__(self) -> None:
        if not 2 <= self.min_shared <= self.nearest <= min(self.pivots, 255):
            raise ValueError("2 <= min_shared <= nearest <= min(pivots, 255) must hold")

    @classmethod
    def sized_for(cls, vector_count: int) -> "PivotIndex":
        """Create an index with enough pivots that each pivot pair's posting list holds a few hundred vectors."""
        return cls(
            pivots=min(max(math.isqrt(vector_count) // 2, cls.pivots), _MAX_PIVOTS)
        )

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each row's nearest pivots, nearest first."""
        pivot_matrix = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.pivots), np.float32
        )
        results = []
        for chunk in np.array_split(
            vectors, len(vectors) * self.pivots // _MAX_BATCH_ELEMENTS + 1
        ):
            distances = -_rescale_vectors(chunk).astype(np.float32) @ pivot_matrix
            top_k = np.argpartition(distances, self.nearest - 1)[:, : self.nearest]
            results.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
                )
            )
        return np.concatenate(results)


def find_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, index: PivotIndex | None = None
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows matched directly), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether that is the row's own id). Vectors that
    are null, empty or zero, or contain a null or non-finite value, never match. Neither do vectors of
    different dimensions. Duplicate rows match each other, and ``component_id`` is null only if every id
    in the component is null.
    """
    index = index or PivotIndex.sized_for(embeddings.count())
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    vectors = embeddings.select("vec_id", when(is_valid, vector).alias("vector"))
    by_vector = vectors.where("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.min("vec_id").alias("label"), count("*").alias("copies")
    )
    indexed = write_snapshot(
        _with_pivots(distinct_vectors, index).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    edges = write_snapshot(_search_posting_lists(indexed, threshold, index)).frame
    degrees = write_snapshot(
        edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    )
    nodes = indexed.frame.select("node", "label", "copies", _content_key())
    components = lookup_join(label_components(nodes, edges), degrees, ["node"], "left")
    vector_results = write_snapshot(
        components.selectExpr(
            "content", "label", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
    )

    component_id = coalesce("label", "vec_id")
    return lookup_join(
        vectors.select("vec_id", _content_key()), vector_results, ["content"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _content_key() -> Column:
    """Build a 128-bit vector hash, used as the join key between input rows and per-vector results."""
    hashes = xxhash64("vector").alias("first"), xxhash64(
        reverse("vector"), size("vector")
    ).alias("second")
    return struct(*hashes).alias("content")


def _with_pivots(df: DataFrame, index: PivotIndex) -> DataFrame:
    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["vector"])
            lengths = np.diff(offsets)
            pivot_ids = np.empty((len(batch), index.nearest), np.int32)
            for length in np.unique(lengths):
                row_indices = np.flatnonzero(lengths == length)
                pivot_ids[row_indices] = index.permutations(
                    values[offsets[row_indices, None] + np.arange(length)]
                )
            pivot_offsets = np.arange(len(batch) + 1) * index.nearest
            yield batch.append_column(
                "pivots", pa.ListArray.from_arrays(pivot_offsets, pivot_ids.ravel())
            )

    return df.mapInArrow(add_permutations, df.schema.toDDL() + ", pivots array<int>")


def _search_posting_lists(
    indexed: Snapshot, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return edges from ``node`` to an ``other`` in its component, with a partial match count in ``partners``."""
    key_length = (
        1 if indexed.row_count * index.nearest <= index.max_list * index.pivots else 2
    )
    keys_sql = ", ".join(
        f"struct(least(pivots[{ranks[0]}], pivots[{ranks[-1]}]) AS pivot, "
        f"greatest(pivots[{ranks[0]}], pivots[{ranks[-1]}]) AS second_pivot, {ranks[-1]} AS rank)"
        for ranks in combinations(range(index.nearest), key_length)
    )
    postings = indexed.frame.drop("label").selectExpr(
        "*", "size(vector) AS length", f"inline(array({keys_sql}))"
    )
    list_key = ["length", "pivot", "second_pivot"]
    list_sizes = postings.groupBy(*list_key).count().where("count > 1")
    tile_counts = write_snapshot(
        list_sizes.select(
            *list_key, ceil(col("count") / index.tile_size).alias("tiles")
        )
    )
    tiled = lookup_join(postings, tile_counts, list_key).selectExpr(
        "*",
        "pmod(xxhash64(node), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS met",
    )
    tile_pairs = tiled.withColumns(
        {"low": least("tile", "met"), "high": greatest("tile", "met")}
    ).drop("tiles", "met")

    def search_tile_pair(group: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(
            group,
            *_find_candidate_pairs(group, key_length, index.min_shared),
            threshold,
        )

    return tile_pairs.groupBy(*list_key, "low", "high").applyInArrow(
        search_tile_pair, "node long, other long, partners long"
    )


def _find_candidate_pairs(
    postings: pa.Table, key_length: int, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that share at least ``min_shared`` pivots, the first of which form this list's key."""
    nodes, ranks, tiles = (
        postings[name].to_numpy() for name in ("node", "rank", "tile")
    )
    unique_pivots, pivots = np.unique_inverse(_to_matrix(postings["pivots"]))
    incidence = np.zeros((len(unique_pivots), len(nodes)), np.uint8)
    incidence[pivots, np.arange(len(nodes))[:, None]] = 1

    overlap, prefix_overlap = np.zeros((2, len(nodes), len(nodes)), np.uint8)
    for rank, pivot in enumerate(pivots.T):
        overlap += incidence[pivot]
        prefix_overlap[ranks == rank] = overlap[ranks == rank]
    is_candidate = (
        (overlap >= min_shared)
        & (prefix_overlap == key_length)
        & (nodes[:, None] < nodes)
    )
    if postings["low"][0] != postings["high"][0]:
        is_candidate &= tiles[:, None] != tiles
    return np.nonzero(is_candidate)


def _verify_candidate_pairs(
    postings: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    nodes = postings["node"].to_numpy()
    copies = postings["copies"].to_numpy()
    vectors = _rescale_vectors(_to_matrix(postings["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = np.empty(len(left))
    batch_size = _MAX_BATCH_ELEMENTS // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        left_idx = left[start : start + batch_size]
        right_idx = right[start : start + batch_size]
        cosines[start : start + batch_size] = np.einsum(
            "ij,ij->i", vectors[left_idx], vectors[right_idx]
        ) / (norms[left_idx] * norms[right_idx])
    left = left[cosines >= threshold]
    right = right[cosines >= threshold]

    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    columns = {
        "node": nodes,
        "other": nodes[find_local_components(len(nodes), left, right)],
        "partners": degrees.astype(np.int64),
    }
    return pa.table({name: values[degrees > 0] for name, values in columns.items()})


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale each row by a power of two, which is exact, so squares do not overflow or underflow."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
