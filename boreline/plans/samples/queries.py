"""Queries that select sensor samples for downstream analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics.activity import stratified_sample
from boreline.operators import samples
from boreline.plans.common import AS_OF, read_traces, read_windows
from boreline.sources.tables import DataLocation


def window_samples(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ordered, labelled samples within each well's two drilling windows."""
    return samples.window_samples(
        read_traces(spark, data), read_windows(spark, data, as_of=as_of)
    )


def traces_stratified_sample(
    spark: SparkSession, data: DataLocation, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a balanced, reproducible sample by well and rotating/sliding state, so high-volume wells don't dominate."""
    return stratified_sample(read_traces(spark, data), size, seed)
