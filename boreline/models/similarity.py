"""Well similarity search and clustering of depth bins into drilling regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from boreline.operators.neighbours import find_nearest_neighbours
from boreline.operators.scaling import standardise_features
from boreline.schemas import CHANNELS, WELL
from boreline.sources.scratch import checkpoint_snapshot

_MIN_TASKS = 8
_BINS_PER_TASK = 200_000


def find_similar_wells(profile: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each well's nearest neighbours by the standardised means of its seven profile channels."""
    means = (
        profile.groupBy(WELL)
        .agg(*(expr(f"avg({name}) AS {name}") for name in CHANNELS))
        .dropna()
    )
    points = standardise_features(means, CHANNELS).frame.selectExpr(
        f"{WELL} AS id", "point"
    )
    return find_nearest_neighbours(
        points, len(CHANNELS), num_neighbours
    ).withColumnRenamed("id", WELL)


def cluster_drilling_regimes(
    profile: DataFrame, num_regimes: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster bins with no missing values by k-means on their standardised channels.

    Regimes are numbered by ascending mean ROP; ``distance`` is measured to the regime's centroid.
    """
    bins = standardise_features(
        profile.select(WELL, "depth", *CHANNELS).dropna(), CHANNELS
    )
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    repartitioned = bins.frame.repartition(
        _MIN_TASKS + bins.row_count // _BINS_PER_TASK, WELL, "depth"
    )
    snapshot = checkpoint_snapshot(
        repartitioned.sortWithinPartitions(WELL, "depth").select(
            WELL, "depth", "point"
        ),
        # The HyperLogLog estimate is exact when there are only a few distinct points.
        different=hll_sketch_estimate(hll_sketch_agg(xxhash64("point"))),
    )
    k = min(snapshot.measures["different"], num_regimes)
    if k <= 1:
        return snapshot.frame.selectExpr(
            WELL, "depth", "1 AS regime", f"{_l2_norm('point')} AS distance"
        )

    points = snapshot.frame.withColumn("features", array_to_vector(col("point")))
    model = KMeans(
        k=k, seed=seed, initSteps=k, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(points)
    clustered = model.transform(points)

    centroid = array(*(avg(col("point")[axis]) for axis in range(len(CHANNELS))))
    centroids = clustered.groupBy("cluster").agg(centroid.alias("centre")).collect()
    centroids.sort(key=lambda row: (row.centre[CHANNELS.index("rop")], row.cluster))
    regime = array_position(
        lit([row.cluster for row in centroids]), col("cluster")
    ).cast("int")
    regime_centroid = element_at(lit([row.centre for row in centroids]), regime)
    labelled = clustered.withColumns({"regime": regime, "centre": regime_centroid})
    distance = _l2_norm("zip_with(point, centre, (own, middle) -> own - middle)")
    return labelled.selectExpr(WELL, "depth", "regime", f"{distance} AS distance")


def _l2_norm(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (total, part) -> total + part * part))"
