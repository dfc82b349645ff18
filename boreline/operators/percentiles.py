"""Exact percentiles for groups of any size."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, percentile, when

from boreline.operators.series import slice_series
from boreline.settings import task_rows
from boreline.sources.scratch import checkpoint_snapshot


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Group by non-null ``keys`` and compute the aggregates and linearly interpolated percentiles.

    Values in ``value_col`` must be finite. ``fractions`` maps each percentile's column name to its fraction.
    Spark's ``percentile`` holds a group's values in one task, so it is used only after a count
    confirms that every group is small enough. ``df`` is read more than once.
    """
    keys = list(keys)
    groups = checkpoint_snapshot(
        df.groupBy(*keys).agg(count("*").alias("group_rows"), *aggregates),
        largest=F.max("group_rows"),
    )
    if (groups.measures["largest"] or 0) <= task_rows(df.sparkSession):
        percentile_array = percentile(value_col, list(fractions.values()))
        percentiles = df.groupBy(*keys).agg(
            *(
                percentile_array[index].alias(name)
                for index, name in enumerate(fractions)
            )
        )
    else:
        percentiles = _percentiles_by_rank(
            df.select(*keys, value_col), keys, value_col, fractions
        )
    return groups.for_join().drop("group_rows").join(percentiles, keys)


def _percentiles_by_rank(
    df: DataFrame, keys: list[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Count values in narrow buckets, then sort only the buckets that contain a target rank."""
    bucket = expr(f"bigint(signum({value_col})) * floor(32 * log1p(abs({value_col})))")
    positions = {
        name: 1 + fraction * (col("series_rows") - 1)
        for name, fraction in fractions.items()
    }
    contains_position = [
        (col("rows_before") < ceil(position))
        & (floor(position) <= expr("rows_before + slice_rows"))
        for position in positions.values()
    ]
    ranked = (
        slice_series(df, keys, [value_col], bucket)
        .where(reduce(operator.or_, contains_position))
        .numbered("rank")
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(col("rank") == floor(position), col(value_col)))
        upper = F.max(when(col("rank") == ceil(position), col(value_col)))
        return lower + (position - floor(position)) * (upper - lower)

    percentiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, "series_rows").agg(*percentiles).drop("series_rows")
