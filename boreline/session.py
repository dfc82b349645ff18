"""SparkSession factory with defaults tuned for Boreline jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sensor files and shuffles have high row counts for their size, so parallelize even small ones across all cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each job runs several queries that share generated classes; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Smoothing scans each window partition repeatedly, which is fastest when it is buffered in an in-memory array.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Recording Python call sites doubles the time needed to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("boreline").config(
        map={**DEFAULT_OPTIONS, **(options or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
