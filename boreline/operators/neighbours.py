"""Approximate k-nearest-neighbour search without an all-pairs comparison.

Median splits partition the points into cells of bounded size, like the upper levels of a k-d tree. Each
point first searches its own cell, which bounds its search radius. It then probes the other cells
within that radius, crossing at most :data:`MAX_CROSSINGS` split planes. This limits the number of
probes and misses only a few percent of the true neighbours.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
)

from boreline.operators.joins import lookup_join
from boreline.operators.ranking import top_per_group
from boreline.sources.scratch import Snapshot, checkpoint_snapshot, write_snapshot

POINTS_PER_CELL = 1024
MAX_CROSSINGS = 3

# Added to the search radius to allow for rounding error in the projections.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128
_LEVELS_PER_CHECKPOINT = 4


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` and ``point``, as ``place``, ``neighbour_id`` and ``distance``."""
    # Ids at the same point share one search, and only the first k + 1 of them can ever be returned.
    search_k = k + 1
    candidates = top_per_group(points, ["point"], ["id"], search_k)
    sites = checkpoint_snapshot(
        candidates.groupBy("point").agg(
            F.min("id").alias("site"), collect_list("id").alias("ids")
        )
    )
    levels = math.ceil(math.log2(max(sites.row_count / cell_points, 1)))

    indexed = sites.frame.withColumn("cell", lit(0).cast("long"))
    splits = []
    for level in range(levels):
        projection = _projection(dimensions, level)
        splits.append(
            write_snapshot(
                indexed.groupBy("cell").agg(
                    percentile_approx(projection, 0.5).alias("cut")
                )
            )
        )
        side = (projection > col("cut")).cast("long")
        bisected = indexed.join(splits[-1].for_join(), "cell").withColumn(
            "cell", 2 * col("cell") + side
        )
        indexed = (
            bisected.drop("cut")
            if (levels - 1 - level) % _LEVELS_PER_CHECKPOINT
            else write_snapshot(bisected.drop("cut")).frame
        )

    unsalted = indexed.withColumn("party", lit(0))
    neighbours = _search_neighbours(unsalted, unsalted, search_k)
    if splits:
        neighbours = write_snapshot(neighbours).frame
        radius = expr(
            f"if(count(*) < {search_k}, double('inf'), max(distance) + {_ROUNDING_TOLERANCE}) AS reach"
        )
        probes = _route_to_nearby_cells(
            indexed.join(neighbours.groupBy("site").agg(radius), "site"),
            splits,
            dimensions,
        )
        neighbours = neighbours.unionByName(
            _search_neighbours(
                *_salt_cells(write_snapshot(probes).frame, indexed, cell_points),
                search_k,
            )
        )
        neighbours = top_per_group(
            neighbours, ["site"], ["distance", "neighbour_id"], search_k
        ).drop("place")

    joined = lookup_join(
        points,
        neighbours.join(sites.for_join().select("point", "site"), "site"),
        ["point"],
    )
    nearest = top_per_group(
        joined.where("neighbour_id <> id"), ["id"], ["distance", "neighbour_id"], k
    )
    return nearest.select("id", "place", "neighbour_id", "distance")


def _projection(dimensions: int, level: int) -> Column:
    """Project ``point`` onto a unit vector. Axes are rotated so splits still work when a coordinate is constant."""
    axes, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )
    return expr(
        " + ".join(
            f"{float(weight)!r}D * point[{i}]"
            for i, weight in enumerate(axes[level % dimensions])
        )
    )


def _route_to_nearby_cells(
    sites: DataFrame, splits: list[Snapshot], dimensions: int
) -> DataFrame:
    """Route each site to other cells, descending its side of each split and also crossing those within radius ``reach``."""
    probes = sites.selectExpr("site", "point", "reach", "0 AS crossings", "0L AS cell")
    crosses = expr(
        f"explode(if(abs(offset) <= reach AND crossings < {MAX_CROSSINGS}, array(0, 1), array(0)))"
    )
    child_exprs = (
        "crossings + crosses AS crossings",
        "2 * cell + (int(offset > 0) + crosses) % 2 AS cell",
    )
    for level, level_splits in enumerate(splits):
        probes = (
            probes.join(level_splits.for_join(), "cell")
            .withColumn("offset", _projection(dimensions, level) - col("cut"))
            .withColumn("crosses", crosses)
            .selectExpr("site", "point", "reach", *child_exprs)
        )
    return probes.where("crossings > 0")


def _salt_cells(
    queries: DataFrame, candidates: DataFrame, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into groups of bounded size, and replicate its candidates for each salt (``party``)."""
    salt_counts = checkpoint_snapshot(
        queries.groupBy("cell").agg(
            ceil(count("*") / (8 * cell_points)).alias("parties")
        )
    )
    return (
        lookup_join(queries, salt_counts, ["cell"]).withColumn(
            "party", expr("pmod(xxhash64(site), parties)")
        ),
        lookup_join(candidates, salt_counts, ["cell"]).withColumn(
            "party", expr("explode(sequence(0, parties - 1))")
        ),
    )


def _search_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest candidate ids in the cell it was routed to."""
    query_points = queries.selectExpr(
        "cell AS visited", "party AS own_party", "site", "point AS origin"
    )
    candidate_points = candidates.select(
        "cell", "party", "point", explode("ids").alias("id")
    )
    cogrouped = query_points.groupBy("visited", "own_party").cogroup(
        candidate_points.groupBy("cell", "party")
    )
    return cogrouped.applyInPandas(
        lambda left, right: _search_cell(left, right, k),
        "site long, neighbour_id long, distance double",
    )


def _search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates, effective_k = candidates.sort_values("id"), min(k, len(candidates))
    candidate_points = np.stack(candidates["point"].to_numpy())
    query_points = np.stack(queries["origin"].to_numpy())
    indices, distances = [], []
    for batch in np.array_split(
        query_points, math.ceil(len(query_points) / _QUERY_BATCH_SIZE)
    ):
        pairwise_distances = np.sqrt(
            np.square(batch[:, None] - candidate_points).sum(axis=2)
        )
        indices.append(_smallest_k_indices(pairwise_distances, effective_k))
        distances.append(np.take_along_axis(pairwise_distances, indices[-1], axis=1))
    return pd.DataFrame(
        {
            "site": np.repeat(queries["site"].to_numpy(), effective_k),
            "neighbour_id": candidates["id"].to_numpy()[
                np.concatenate(indices).ravel()
            ],
            "distance": np.concatenate(distances).ravel(),
        }
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values without sorting. Ties go to the lowest index."""
    kth_value = np.partition(values, k - 1)[:, [k - 1]]
    is_below = values < kth_value
    is_tied = values == kth_value
    mask = is_below | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_below.sum(axis=1, keepdims=True))
    )
    return np.nonzero(mask)[1].reshape(-1, k)
