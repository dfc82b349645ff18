"""Repartitioning that scales the partition count with the row count."""

import math

from pyspark.sql import DataFrame

from boreline.settings import shuffle_rows


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into enough partitions for each to be sorted in memory.

    Spark coalesces small shuffle partitions, but never splits oversized ones for a window operation.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(row_count / shuffle_rows(spark))
    parallelism = spark.sparkContext.defaultParallelism
    if min_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(parallelism * math.ceil(min_partitions / parallelism), *keys)
