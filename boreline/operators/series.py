"""Skew-resistant window operations on ordered series that may be too large for one task.

``Window.partitionBy(well)`` sends a whole well to one task, and one well can hold a third of all
samples. A :class:`Series` instead splits every series into consecutive *slices* of bounded size:

1. One aggregation computes the *slice statistics* (``census``): a row per slice, with its size and any aggregates.
2. A window over these statistics, which are thousands of times smaller than the data, gives each slice
   the aggregates of the preceding and following slices.
3. Each slice is then processed independently, in whichever partition it is shuffled to.

Samples are sliced by clock hour. An oversized slice, caused for example by a burst of samples, a stuck
clock or many duplicates, is range-partitioned further on the full sort order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from boreline.functions.clock import period_start
from boreline.operators.joins import split_by_keys
from boreline.operators.shuffles import repartition_by_row_count
from boreline.schemas import SAMPLE_ORDER
from boreline.settings import task_rows
from boreline.sources.scratch import Snapshot, checkpoint_snapshot, write_snapshot

SLICE_SECONDS = 3600


@dataclass(frozen=True)
class CrossSliceAggregate:
    """The ``min``, ``max`` or ``sum`` of an expression over the preceding, following or all slices of a series."""

    merge: str
    value: Column | str
    reach: str

    @property
    def within_slice(self) -> Column:
        return call_function(
            self.merge, expr(self.value) if isinstance(self.value, str) else self.value
        )


def aggregate_preceding(agg_func: str, value: Column | str) -> CrossSliceAggregate:
    """Define an aggregate over all preceding slices; null for the first slice."""
    return CrossSliceAggregate(agg_func, value, "before")


def aggregate_following(agg_func: str, value: Column | str) -> CrossSliceAggregate:
    """Define an aggregate over all following slices; null for the last slice."""
    return CrossSliceAggregate(agg_func, value, "after")


def aggregate_overall(agg_func: str, value: Column | str) -> CrossSliceAggregate:
    """Define an aggregate over the whole series."""
    return CrossSliceAggregate(agg_func, value, "overall")


@dataclass(frozen=True)
class WindowPartitions:
    """Rows in partitions small enough for window functions, and the matching ``OVER`` clauses."""

    rows: DataFrame
    partition: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def over(self) -> str:
        """``OVER`` clause with no explicit frame, for ``lag``, ``lead`` and ``row_number``."""
        return self._clause("")

    @property
    def so_far(self) -> str:
        """``OVER`` clause for the partition's rows up to and including the current row."""
        return self._clause("ROWS UNBOUNDED PRECEDING")

    @property
    def earlier(self) -> str:
        """``OVER`` clause for the partition's rows before the current row."""
        return self._clause("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def whole(self) -> str:
        """``OVER`` clause for the entire partition."""
        return self._clause("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    @property
    def position(self) -> Column:
        """The 1-based row number within the whole series."""
        return expr(f"min(rows_before) {self.so_far} + row_number() {self.over}")

    def last(self, window_rows: int) -> str:
        """Return the ``OVER`` clause for a trailing frame of up to ``window_rows`` rows, including the current row."""
        return self._clause(f"ROWS {window_rows - 1} PRECEDING")

    def _clause(self, frame: str) -> str:
        return f"OVER (PARTITION BY {', '.join(self.partition)} ORDER BY {', '.join(self.order)} {frame})"


@dataclass(frozen=True)
class Series:
    """Sliced rows and their slice statistics, held in ``census``.

    Besides the cross-slice aggregates, each slice's statistics include ``slice_rows``, ``rows_before``,
    ``series_rows`` and the series' ``longest_slice``. Keys must not be null.
    """

    rows: DataFrame
    census: Snapshot
    keys: tuple[str, ...]
    slicing: tuple[str, ...]
    order: tuple[str, ...]
    condition: Column | None = None

    def where(self, condition: Column) -> "Series":
        """Keep the slices whose statistics match the condition; the others are never sorted."""
        return replace(self, condition=self._is_wanted & condition)

    def deriving(self, columns: Mapping[str, Column]) -> "Series":
        """Add or replace numeric columns in the slice statistics, computed once per slice rather than per row."""
        derived = self.census.frame.withColumns(dict(columns))
        return replace(
            self, census=self.census.grown(derived, row_bytes=8 * len(columns))
        )

    def knowing(self, attributes: Snapshot) -> "Series":
        """Join ``attributes`` (one row per series) to the slice statistics, which are later joined to the rows."""
        slice_stats = checkpoint_snapshot(
            self.census.frame.join(attributes.for_join(), list(self.keys))
        )
        return replace(self, census=replace(slice_stats, measures=self.census.measures))

    def carrying(
        self, sources: DataFrame, **aggregates: CrossSliceAggregate
    ) -> "Series":
        """Add cross-slice aggregates computed from ``sources``, a subset of the rows.

        Spark sorts all rows to compute the min or max of a struct, so it is cheaper to filter the candidates first.
        """
        slice_keys = [*self.slicing, *self.keys]
        summaries = sources.groupBy(*slice_keys).agg(
            *(agg.within_slice.alias(name) for name, agg in aggregates.items())
        )
        joined = self.census.frame.join(summaries, slice_keys, "left")
        agg_exprs = _cross_slice_expressions(
            WindowPartitions(joined, self.keys, self.slicing), aggregates
        )
        slice_stats = checkpoint_snapshot(
            joined.selectExpr(*self.census.frame.columns, *agg_exprs)
        )
        return replace(self, census=replace(slice_stats, measures=self.census.measures))

    def with_census(self, rows: DataFrame) -> DataFrame:
        """Join rows of this series to their slice statistics."""
        return rows.join(
            self.census.where(self._is_wanted).for_join(), [*self.slicing, *self.keys]
        )

    def bare_slices(self) -> WindowPartitions:
        """Partition by slice without adding the slice statistics, which is cheaper when windows don't need them."""
        rows = self.rows
        partition_keys = (*self.slicing, *self.keys)
        if self.condition is not None:
            rows = rows.join(
                self.census.where(self._is_wanted).for_join(),
                list(partition_keys),
                "left_semi",
            )
        return WindowPartitions(
            self._spread(rows, partition_keys), partition_keys, self.order
        )

    def slices(self) -> WindowPartitions:
        """Partition by slice and join the slice statistics after the shuffle."""
        partitions = self.bare_slices()
        return replace(partitions, rows=self.with_census(partitions.rows))

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with their slice statistics and their row number in the series as ``output_col``."""
        partitions = self.bare_slices()
        numbered_rows = self.with_census(
            partitions.rows.selectExpr(
                "*", f"row_number() {partitions.over} AS {output_col}"
            )
        )
        return numbered_rows.withColumn(output_col, expr(f"rows_before + {output_col}"))

    def blocks(self, look_back: int, look_ahead: int = 0) -> WindowPartitions:
        """Group slices into overlapping blocks, replicating neighbouring slices for ``lag`` and ``lead``.

        Each row has ``is_own`` set in exactly one block, which also contains its ``look_back`` preceding
        and ``look_ahead`` following rows. Filter on ``is_own`` once the windows are computed.
        Only aggregates and conditions that apply to a whole series are valid here.
        """
        block_size = max(
            task_rows(self.rows.sparkSession) // 8, 2 * (look_back + look_ahead), 1
        )
        # A slice belongs to the block of its first row. Earlier slices that look ahead into it end
        # within look_ahead rows of it, so they start at most longest_slice rows before that.
        first_row = (
            f"greatest(rows_before - {look_ahead} - longest_slice, 0)"
            if look_ahead
            else "rows_before"
        )
        last_row = f"(rows_before + slice_rows - 1 + {look_back})"
        block_expr = f"explode(sequence({first_row} div {block_size}, {last_row} div {block_size})) AS block"
        max_copies = (
            2
            + (look_back + look_ahead + 2 * self.census.measures["largest"])
            // block_size
        )
        block_mapping = self.census.grown(
            self.census.frame.selectExpr("*", block_expr), copies=max_copies
        )
        if block_mapping.fits_broadcast:
            assigned = self.rows.join(
                block_mapping.where(self._is_wanted).for_join(),
                [*self.slicing, *self.keys],
            )
            rows = self._spread(assigned, [*self.keys, "block"])
        else:
            rows = self._route_only_long_series(block_mapping.frame)
        flagged = rows.selectExpr(
            "*", f"block = rows_before div {block_size} AS is_own"
        )
        return WindowPartitions(flagged, (*self.keys, "block"), self.order)

    def _route_only_long_series(self, block_mapping: DataFrame) -> DataFrame:
        """Apply the slice-to-block mapping to long series only; a series that fits one task becomes a single block.

        The reduced mapping can usually be broadcast, so rows are still shuffled only once.
        """
        slice_keys = [*self.slicing, *self.keys]
        block_keys = [*self.keys, "block"]
        is_long = col("series_rows") > task_rows(self.rows.sparkSession)
        long_series_mapping = block_mapping.where(is_long).select(
            *slice_keys, "block", "rows_before", self._is_wanted.alias("is_wanted")
        )
        assigned = (
            self.rows.join(
                checkpoint_snapshot(long_series_mapping).for_join(), slice_keys, "left"
            )
            .where("is_wanted IS NOT FALSE")
            .fillna(0, ["block", "rows_before"])
        )
        block_stats = (
            block_mapping.where(self._is_wanted)
            .withColumn("block", when(is_long, col("block")).otherwise(0))
            .drop(*self.slicing, "slice_rows", "rows_before")
            .dropDuplicates(block_keys)
        )
        return self._spread(assigned.drop("is_wanted"), block_keys).join(
            checkpoint_snapshot(block_stats).for_join(), block_keys
        )

    def _spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return repartition_by_row_count(rows, self.census.measures["total"], *keys)

    @property
    def _is_wanted(self) -> Column:
        return lit(True) if self.condition is None else self.condition


def slice_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    **aggregates: CrossSliceAggregate,
) -> Series:
    """Slice each key's rows, ordered ascending with nulls first, and compute the slice statistics.

    ``slice_expr`` defines the ``slice`` column. It must be non-null and non-decreasing along ``order``.
    The ``part`` column is 0, except in slices that had to be split further.
    """
    sliced = _with_slice_columns(rows, slice_expr)
    slice_stats = _compute_slice_stats(sliced, tuple(keys), ("slice",), aggregates)
    return _build_series_from_stats(
        sliced, slice_stats, tuple(keys), tuple(order), aggregates
    )


def compute_sample_slice_stats(
    samples: DataFrame, keys: Sequence[str], **aggregates: CrossSliceAggregate
) -> Snapshot:
    """Compute hourly slice statistics for samples. With an extra key, one pass covers several subsets."""
    return _compute_slice_stats(
        _slice_by_hour(samples), tuple(keys), ("slice",), aggregates
    )


def build_sample_series(
    samples: DataFrame,
    keys: Sequence[str],
    census: Snapshot | None = None,
    **aggregates: CrossSliceAggregate,
) -> Series:
    """Slice cleaned samples by hour, ordered by whichever ``SAMPLE_ORDER`` columns are present.

    Pass ``census`` to reuse the result of :func:`compute_sample_slice_stats` for these samples.
    """
    columns = samples.columns
    order = tuple(name for name in SAMPLE_ORDER if name in columns)
    census = census or compute_sample_slice_stats(samples, keys, **aggregates)
    return _build_series_from_stats(
        _slice_by_hour(samples), census, tuple(keys), order, aggregates
    )


def _slice_by_hour(samples: DataFrame) -> DataFrame:
    return _with_slice_columns(
        samples, period_start("timepoint", f"{SLICE_SECONDS} seconds")
    )


def _with_slice_columns(rows: DataFrame, slice_expr: Column) -> DataFrame:
    return rows.withColumns({"slice": slice_expr, "part": lit(0)})


def _build_series_from_stats(
    rows: DataFrame,
    census: Snapshot,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    aggregates: Mapping[str, CrossSliceAggregate],
) -> Series:
    max_rows = task_rows(rows.sparkSession)
    slice_cols = ("slice",)
    if census.measures["largest"] > max_rows:
        rows = _split_large_slices(rows, census.frame, keys, order, max_rows)
        slice_cols = ("slice", "part")
        census = _compute_slice_stats(rows, keys, slice_cols, aggregates)
    return Series(rows, census, keys, slice_cols, order)


def _compute_slice_stats(
    rows: DataFrame,
    keys: tuple[str, ...],
    slice_cols: tuple[str, ...],
    aggregates: Mapping[str, CrossSliceAggregate],
) -> Snapshot:
    summaries = rows.groupBy(*slice_cols, *keys).agg(
        expr("count(*) AS slice_rows"),
        *(agg.within_slice.alias(name) for name, agg in aggregates.items()),
    )
    ascending = WindowPartitions(summaries, keys, slice_cols)
    slice_stats = summaries.selectExpr(
        *slice_cols,
        *keys,
        "slice_rows",
        f"coalesce(sum(slice_rows) {ascending.earlier}, 0) AS rows_before",
        f"sum(slice_rows) {ascending.whole} AS series_rows",
        f"max(slice_rows) {ascending.whole} AS longest_slice",
        *_cross_slice_expressions(ascending, aggregates),
    )
    return checkpoint_snapshot(
        slice_stats,
        largest=expr("coalesce(max(slice_rows), 0)"),
        total=expr("coalesce(sum(slice_rows), 0)"),
    )


def _cross_slice_expressions(
    summaries: WindowPartitions, aggregates: Mapping[str, CrossSliceAggregate]
) -> list[str]:
    """Build window expressions that merge per-slice partial aggregates over the preceding, following or all slices."""
    descending = replace(
        summaries, order=tuple(f"{name} DESC" for name in summaries.order)
    )
    over_clauses = {
        "before": summaries.earlier,
        "after": descending.earlier,
        "overall": summaries.whole,
    }
    return [
        f"{agg.merge}({name}) {over_clauses[agg.reach]} AS {name}"
        for name, agg in aggregates.items()
    ]


def _split_large_slices(
    rows: DataFrame,
    census: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    max_rows: int,
) -> DataFrame:
    """Range-partition oversized slices, numbering the ranges in ``part``; even exact duplicates are distributed."""
    slice_keys = [*keys, "slice"]
    oversized_slices = checkpoint_snapshot(census.where(col("slice_rows") > max_rows))
    skewed_rows, other_rows = split_by_keys(rows, oversized_slices, slice_keys)
    # Row ids and sampled range bounds are non-deterministic across retries, so materialise each before use.
    with_row_ids = write_snapshot(
        skewed_rows.withColumn("row_id", monotonically_increasing_id())
    )
    repartitioned = with_row_ids.frame.repartitionByRange(
        1 + 2 * with_row_ids.row_count // max_rows, *slice_keys, *order, "row_id"
    )
    return other_rows.unionByName(
        write_snapshot(
            repartitioned.drop("row_id").withColumn("part", spark_partition_id() + 1)
        ).frame
    )
