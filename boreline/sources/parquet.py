"""Plain Parquet output for results that are fully overwritten on each run."""

from pyspark.sql import DataFrame


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads from it.

    With ``partition_by``, the output is partitioned by that column to allow partition pruning. Rows are
    rebalanced first, so small partitions produce one file and skewed ones are still written by multiple tasks.
    """
    if partition_by is None:
        writer = df.write
    else:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
