"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from boreline.operators.joins import shuffle_join
from boreline.sources.scratch import Snapshot, write_snapshot


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that labels each ``node`` with a representative of its connected component.

    ``edges`` has the columns ``node`` and ``other``. Each iteration maps every node to the one with the
    lowest hash among itself and its neighbours, then drops self-loops. This removes a constant
    fraction of the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings: list[Snapshot] = []
    active_edges = write_snapshot(edges.where("node <> other"))
    while active_edges.row_count:
        symmetric = active_edges.frame.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node, other = (
            f"struct(xxhash64({column}, {len(mappings)}) AS draw, {column} AS id)"
            for column in ("node", "other")
        )
        mapping = write_snapshot(
            symmetric.groupBy("node").agg(
                expr(f"min(least({node}, {other})).id AS leader")
            )
        )
        mappings.append(mapping)
        contracted = active_edges.frame
        for column in ("node", "other"):
            contracted = _remap_to_representatives(
                contracted, column, mapping, active_edges.row_count
            )
        undirected = contracted.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        active_edges = active_edges.superseded_by(
            undirected.where("node <> other").distinct()
        )

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    # Later iterations have fewer nodes, so composing the mappings in reverse keeps the joins small.
    composed = mappings.pop()
    for previous in reversed(mappings):
        composed = composed.superseded_by(
            _remap_to_representatives(
                previous.frame, "leader", composed, previous.row_count
            )
        )
        previous.release()
    return _remap_to_representatives(labelled, "component", composed)


def _remap_to_representatives(
    df: DataFrame, column: str, mapping: Snapshot, row_count: int | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    lookup = mapping.frame.selectExpr(f"node AS {column}", "leader AS followed")
    joined = shuffle_join(df, lookup, [column], "left", row_count)
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")
