"""Size limits for partitioning, broadcasting and batching, read from the Spark session config.

These settings affect only execution, never results.
"""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.boreline.taskRows"
SHUFFLE_ROWS = "spark.boreline.shuffleRows"
BROADCAST_BYTES = "spark.boreline.broadcastBytes"
BATCH_BYTES = "spark.boreline.batchBytes"
PARTITION_WELLS = "spark.boreline.partitionWells"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or buffer."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def shuffle_rows(spark: SparkSession) -> int:
    """Return the target number of sample rows per shuffle partition, across all groups."""
    return int(spark.conf.get(SHUFFLE_ROWS, "2000000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes per micro-batch. Defaults to 128 MiB per core."""
    return int(
        spark.conf.get(
            BATCH_BYTES, str(128 * 1024 * 1024 * spark.sparkContext.defaultParallelism)
        )
    )


def partition_wells(spark: SparkSession) -> int:
    """Return the number of consecutive well IDs per partition for newly created tables."""
    return int(spark.conf.get(PARTITION_WELLS, "64"))
