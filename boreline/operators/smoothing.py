"""Trailing rolling means over a fixed number of samples."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from boreline.operators.series import WindowPartitions, Series

SMOOTHING_ROWS = 90

# One lag() lookup of a partial sum costs about as much as this many extra rows in a sliding window frame.
_LAG_COST = 2.5


def rolling_mean(
    series: Series,
    channels: Sequence[str],
    window_rows: int = SMOOTHING_ROWS,
    keeping: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``sample_no`` and replace each channel with its mean over the last ``window_rows`` samples.

    A mean is null unless every value in its window is present, and depends only on those values. Spark
    re-aggregates a sliding frame for every row, so sliding sums are computed over short chunks and then
    combined: a 90-row window is six chunks of 15 rows.

    If ``keeping`` is set, return only the keys, those columns and the means. This narrow projection is cheap
    to pass through Arrow, where the same sums are vectorized with the same summation order.
    """
    if window_rows < 1:
        raise ValueError(f"window_rows must be at least 1, got {window_rows}")
    blocks = series.blocks(window_rows - 1)
    chunk_rows = int(math.sqrt(_LAG_COST * window_rows))
    if keeping is not None:
        return _array_means(
            blocks, [*series.keys, *keeping], list(channels), window_rows, chunk_rows
        )
    remainder = window_rows % chunk_rows

    def build_trailing_sums_sql(num_rows: int) -> str:
        """Build SQL for a struct of trailing sums. Nulls become NaN so that ``sum`` propagates rather than skips them."""
        sums = (
            f"sum(coalesce({name}, double('nan'))) {blocks.last(num_rows)} AS {name}"
            for name in channels
        )
        return f"struct({', '.join(sums)})"

    partial_sums = {
        f"run_{offset}": expr(f"lag(run, {offset}) {blocks.over}" if offset else "run")
        for offset in range(remainder, window_rows, chunk_rows)
    }
    if remainder:
        partial_sums["rest"] = expr(build_trailing_sums_sql(remainder))
    totals = {
        name: " + ".join(f"{sum_col}.{name}" for sum_col in partial_sums)
        for name in channels
    }
    means = {
        name: expr(f"if(is_full, nanvl(({totals[name]}) / {window_rows}, NULL), NULL)")
        for name in channels
    }

    is_full = expr(f"row_number() {blocks.over} >= {window_rows}")
    chunk_sums = expr(build_trailing_sums_sql(chunk_rows))
    df = blocks.rows.withColumns(
        {"sample_no": blocks.position, "is_full": is_full, "run": chunk_sums}
    )
    return (
        df.withColumns(partial_sums)
        .where("is_own")
        .withColumns(means)
        .drop("is_full", "run", *partial_sums)
    )


def _array_means(
    blocks: WindowPartitions,
    passthrough_cols: list[str],
    channels: list[str],
    window_rows: int,
    chunk_rows: int,
) -> DataFrame:
    """Compute rolling means in Arrow and drop overlap rows. Each task buffers one batch plus its lookback rows."""
    partition_cols = list(blocks.partition)
    lookback = window_rows - 1
    remainder = window_rows % chunk_rows
    passthrough_cols = [
        name for name in dict.fromkeys(passthrough_cols) if name not in channels
    ]

    def compute_sliding_sums(values: np.ndarray, num_rows: int) -> np.ndarray:
        sums = np.zeros(len(values) - num_rows + 1)
        for offset in range(num_rows):
            sums += values[offset : offset + len(sums)]
        return sums

    def compute_window_sums(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) - lookback)
        if window_rows >= chunk_rows:
            chunk_sums = compute_sliding_sums(values, chunk_rows)
            for start in reversed(range(0, window_rows - remainder, chunk_rows)):
                sums += chunk_sums[start : start + len(sums)]
        return (
            sums + compute_sliding_sums(values[window_rows - remainder :], remainder)
            if remainder
            else sums
        )

    def compute_means(table: pa.Table) -> list[pa.Array]:
        means = np.full((len(channels), len(table)), np.nan)
        if len(table) > lookback:
            key_matches = [
                pc.equal(
                    table[name][lookback:], table[name][: len(table) - lookback]
                ).to_numpy()
                for name in partition_cols
            ]
            with np.errstate(over="ignore", invalid="ignore"):
                for mean, name in zip(means, channels, strict=True):
                    mean[lookback:] = (
                        compute_window_sums(table[name].to_numpy()) / window_rows
                    )
            means[:, lookback:][:, ~np.logical_and.reduce(key_matches)] = np.nan
        return [pa.array(mean, mask=np.isnan(mean)) for mean in means]

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*lookback_batches, batch]).combine_chunks()
            smoothed = pa.table(
                [*table.select(passthrough_cols).columns, *compute_means(table)],
                names=passthrough_cols + channels,
            )
            yield from smoothed.slice(len(table) - len(batch)).filter(
                batch["is_own"]
            ).to_batches()
            lookback_batches = table.slice(max(len(table) - lookback, 0)).to_batches()

    non_channel_cols = dict.fromkeys([*passthrough_cols, *partition_cols, "is_own"])
    sorted_df = blocks.rows.sortWithinPartitions(*partition_cols, *blocks.order)
    schema = sorted_df.select(
        *passthrough_cols, *(lit(None).cast("double").alias(name) for name in channels)
    ).schema
    return sorted_df.select(
        *non_channel_cols, *(col(name).cast("double") for name in channels)
    ).mapInArrow(smooth_batches, schema)
