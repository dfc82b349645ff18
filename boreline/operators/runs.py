"""Detect runs of consecutive rows (gaps and islands) per slice and merge them across slice boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from boreline.operators.series import WindowPartitions, Series
from boreline.sources.scratch import checkpoint_snapshot


def run_fragments(
    slices: WindowPartitions, flagged: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate each run of consecutive ``in_run`` rows within a slice into one fragment row.

    ``flagged`` is ``slices.rows`` with the ``in_run`` column added. Each fragment has the aggregates plus
    ``first_no`` and ``last_no``, its first and last row numbers in the series.
    """
    break_count = expr(f"count_if(NOT in_run) {slices.so_far}")
    numbered = flagged.withColumns({"row_no": slices.position, "breaks": break_count})
    return (
        numbered.where("in_run")
        .groupBy(*slices.partition, "breaks")
        .agg(
            F.min("row_no").alias("first_no"),
            F.max("row_no").alias("last_no"),
            *aggregates,
        )
        .drop("breaks")
    )


def number_runs(
    series: Series,
    fragments: DataFrame,
    within: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Add ``run_no``, shared by a run's fragments and numbered from 1 per series and ``within`` key.

    A slice's first fragment continues the previous run if no row lies between them and, when a
    ``label`` column is given, both have the same label.
    """
    keys = [*series.keys, *within]
    slice_keys = [*keys, *series.slicing]
    fragments = checkpoint_snapshot(fragments).frame
    label_col = lit(0) if label is None else col(label)
    slice_summaries = fragments.groupBy(*slice_keys).agg(
        count("*").alias("fragments"),
        F.min("first_no").alias("first_no"),
        F.max("last_no").alias("last_no"),
        min_by(label_col, "first_no").alias("first_label"),
        max_by(label_col, "first_no").alias("last_label"),
    )
    series_window = Window.partitionBy(*keys).orderBy(*series.slicing)
    is_adjacent = lag("last_no").over(series_window) + 1 == col("first_no")
    continues_run = is_adjacent & (
        lag("last_label").over(series_window) == col("first_label")
    )
    offsets = slice_summaries.withColumn(
        "new_runs", col("fragments") - when(continues_run, 1).otherwise(0)
    ).select(
        *slice_keys,
        (F.sum("new_runs").over(series_window) - col("fragments")).alias("runs_before"),
    )
    fragment_no = row_number().over(Window.partitionBy(*slice_keys).orderBy("first_no"))
    return fragments.join(offsets, slice_keys).withColumn(
        "run_no", col("runs_before") + fragment_no
    )
