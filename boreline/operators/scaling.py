"""Feature scaling for columns with different units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from boreline.sources.scratch import Snapshot, checkpoint_snapshot


def standardise_features(df: DataFrame, feature_cols: Sequence[str]) -> Snapshot:
    """Checkpoint ``df`` and add ``point``, an array of the feature columns' population z-scores.

    A column that is constant apart from floating-point error in upstream sums gets a z-score of 0.
    """
    stddev_exprs = {
        f"spread_{name}": expr(
            f"if(stddev_pop({name}) > 1e-9 * abs(avg({name})), stddev_pop({name}), NULL)"
        )
        for name in feature_cols
    }
    snapshot = checkpoint_snapshot(
        df, **stddev_exprs, **{f"mean_{name}": avg(name) for name in feature_cols}
    )
    stats = snapshot.measures
    z_scores = [
        (
            (col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
            if stats[f"spread_{name}"]
            else lit(0.0)
        )
        for name in feature_cols
    ]
    return snapshot.grown(
        snapshot.frame.withColumn("point", array(*z_scores)),
        row_bytes=8 * (len(feature_cols) + 3),
    )
