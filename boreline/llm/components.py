"""Connected components for clustering near-duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot


def find_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a task-local graph numbered from 0.

    One edge from each node to that root preserves the connectivity of the original graph, however dense.
    """
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node the smallest ``label`` in its connected component.

    ``nodes`` has one row per ``node``, with its number of ``copies`` and the smallest ``label`` among
    them. ``edges`` has ``node`` and ``other``. Singletons (one copy and no edges) are omitted from the result.
    """
    with_roots = lookup_join(
        nodes, _find_component_roots(edges), ["node"], "left"
    ).where("copies > 1 OR root IS NOT NULL")
    members = write_snapshot(
        with_roots.withColumn("root", coalesce("root", "node"))
    ).frame
    min_labels = members.groupBy("root").agg(F.min("label").alias("label"))
    return lookup_join(
        members.drop("label"), write_snapshot(min_labels), ["root"]
    ).drop("root")


def _find_component_roots(edges: DataFrame) -> Snapshot:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Each iteration hooks every node onto its smallest neighbour and contracts the resulting trees into
    single nodes. The node count halves at least every two iterations. Hooking is an aggregation, so
    high-degree nodes do not cause task skew.
    """
    forests = []
    remaining = write_snapshot(edges.select("node", "other").where("node <> other"))
    while remaining.row_count:
        symmetric = remaining.frame.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        forest = _compress_paths(
            write_snapshot(
                symmetric.groupBy("node").agg(expr("min(least(node, other)) AS root"))
            )
        )
        forests.append(forest)
        contracted = _replace_with_roots(
            _replace_with_roots(remaining.frame, "node", forest), "other", forest
        ).where("node <> other")
        undirected = contracted.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        remaining = remaining.superseded_by(undirected.distinct())

    roots = forests.pop() if forests else remaining.select("node", "other AS root")
    for previous_forest in reversed(forests):
        roots = roots.superseded_by(
            _replace_with_roots(previous_forest.frame, "root", roots)
        )
        previous_forest.release()
    return roots


def _compress_paths(forest: Snapshot) -> Snapshot:
    """Point every node at its root by pointer jumping, which halves path lengths in each pass."""
    while True:
        compressed = _replace_with_roots(
            forest.frame.withColumn("before", col("root")), "root", forest
        )
        forest = forest.superseded_by(
            compressed, moved=count_if(col("root") != col("before"))
        ).select("node", "root")
        if not forest.measures["moved"]:
            return forest


def _replace_with_roots(df: DataFrame, column: str, forest: Snapshot) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, forest.select(f"node AS {column}", "root AS followed"), [column], "left"
    )
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")
