"""Footage drilled in a well's best 24 hours and in the following 24 hours."""

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from boreline.operators.series import Series, build_sample_series
from boreline.schemas import MODE_KEY

# 24 hours at one sample per second.
DAY_ROWS = 86_400

BEST_COLUMNS = ("max_footage", "start_depth", "end_depth")
NEXT_COLUMNS = ("next_end_depth", "next_footage", "next_truncated")


def depth_progress(
    series: Series, lags: Sequence[int], look_ahead: bool = False
) -> DataFrame:
    """Add ``sample_no`` and, for each lag, ``depth_before_<lag>`` and the depth gain ``progress_<lag>``.

    Lags count samples, not clock time. ``look_ahead`` also adds ``depth_after_<lag>``, which falls
    back to the last depth, and ``truncated_<lag>``, which flags rows that used the fallback.
    """
    blocks = series.blocks(
        look_back=max(lags), look_ahead=max(lags) if look_ahead else 0
    )
    df = blocks.rows.withColumns(
        {"sample_no": blocks.position}
        | {
            f"depth_before_{lag}": expr(f"lag(hole_depth, {lag}) {blocks.over}")
            for lag in lags
        }
    )
    if look_ahead:
        # If lead() finds no row, this block contains the end of the series.
        df = df.withColumns(
            {"last_depth": expr(f"last(hole_depth) {blocks.whole}")}
            | {
                f"depth_after_{lag}": expr(f"lead(hole_depth, {lag}) {blocks.over}")
                for lag in lags
            }
        ).withColumns(
            {f"truncated_{lag}": expr(f"depth_after_{lag} IS NULL") for lag in lags}
            | {
                f"depth_after_{lag}": expr(f"coalesce(depth_after_{lag}, last_depth)")
                for lag in lags
            }
        )
    gains = {
        f"progress_{lag}": expr(f"hole_depth - depth_before_{lag}") for lag in lags
    }
    return df.where("is_own").withColumns(gains)


def argmax_progress(
    series: Series, lags: Sequence[int], look_ahead: bool = False
) -> DataFrame:
    """Return the first sample with the largest depth gain for each series and ``lag_rows``.

    A series no longer than the lag has no gain and produces no row.
    """

    def build_argmax_sql(lag: int) -> str:
        next_fields = (
            f", depth_after_{lag} AS next_end_depth, truncated_{lag} AS next_truncated"
            if look_ahead
            else ""
        )
        return f"""struct({lag} AS lag_rows, max(struct(
            progress_{lag} AS max_footage, -sample_no AS earliness,
            depth_before_{lag} AS start_depth, hole_depth AS end_depth {next_fields}
        )) FILTER (WHERE progress_{lag} IS NOT NULL) AS best)"""

    # Rows are still sorted by block, so aggregating each block needs neither a sort nor a shuffle.
    per_block = (
        depth_progress(series.where(col("series_rows") > min(lags)), lags, look_ahead)
        .groupBy(*series.keys, "block")
        .agg(expr(f"array({', '.join(map(build_argmax_sql, lags))}) AS bests"))
        .select(*series.keys, inline("bests"))
        .where("best IS NOT NULL")
    )
    best = per_block.groupBy(*series.keys, "lag_rows").agg(F.max("best").alias("best"))
    result = best.selectExpr(
        *series.keys, "lag_rows", "-best.earliness AS sample_no", "best.*"
    ).drop("earliness")
    return (
        result.withColumn("next_footage", expr("next_end_depth - end_depth"))
        if look_ahead
        else result
    )


def best_24h_footage(
    samples: DataFrame,
    lag_rows: int | Sequence[int] = DAY_ROWS,
    keys: Sequence[str] = MODE_KEY,
) -> DataFrame:
    """Return the largest depth gain over ``lag_rows`` samples, with its start and end depths.

    Multiple lags are computed in a single pass over the samples.
    """
    lags = validate_lags(lag_rows)
    return argmax_progress(build_sample_series(samples, keys), lags).select(
        *keys, "lag_rows", *BEST_COLUMNS
    )


def next_24h_footage(
    samples: DataFrame,
    lag_rows: int | Sequence[int] = DAY_ROWS,
    keys: Sequence[str] = MODE_KEY,
) -> DataFrame:
    """Return :func:`best_24h_footage` plus the footage over the following ``lag_rows`` samples.

    If the series ends sooner, its last depth is used and ``next_truncated`` is true.
    """
    lags = validate_lags(lag_rows)
    best = argmax_progress(build_sample_series(samples, keys), lags, look_ahead=True)
    return best.select(*keys, "lag_rows", *BEST_COLUMNS, *NEXT_COLUMNS)


def validate_lags(lag_rows: int | Sequence[int]) -> list[int]:
    """Return the sorted, distinct lags, raising ``ValueError`` unless given one or more positive integers."""
    lags = list(lag_rows) if isinstance(lag_rows, Sequence) else [lag_rows]
    if not lags or not all(
        isinstance(lag, Integral) and not isinstance(lag, bool) and lag > 0
        for lag in lags
    ):
        raise ValueError(
            f"lag_rows must be one or more positive integers, got {lag_rows!r}"
        )
    return sorted({int(lag) for lag in lags})
