"""Join lookup tables to DataFrames whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, struct

from boreline.settings import task_rows
from boreline.sources.scratch import Snapshot, checkpoint_snapshot

# A hot key must hold more than 1 / MAX_HOT_KEYS of all rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame | Snapshot, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join without shuffling all rows of a hot key in ``df`` to one task.

    ``lookup`` is broadcast if its measured size is small enough. Otherwise the keys of ``df`` are counted
    and unmatched lookup rows are dropped, as most catalog wells have no samples. If the lookup is still
    too large, each hot key is salted across as many tasks as it needs.
    """
    lookup, on = checkpoint_snapshot(lookup), list(on)
    if lookup.fits_broadcast:
        return df.join(lookup.for_join(), on, how)

    key_counts = checkpoint_snapshot(
        df.groupBy(*on).count(), total=F.sum("count"), largest=F.max("count")
    )
    lookup = checkpoint_snapshot(
        lookup.frame.join(key_counts.for_join(), on, "left_semi")
    )
    threshold = max(
        task_rows(df.sparkSession), (key_counts.measures["total"] or 0) // MAX_HOT_KEYS
    )
    if lookup.fits_broadcast or (key_counts.measures["largest"] or 0) <= threshold:
        return df.join(lookup.for_join(), on, how)
    return _salted_join(df, lookup.frame, on, how, key_counts.frame, threshold)


def shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, for a lookup about as large as ``df``. It never passes through the driver.

    Hot key detection is skipped if ``row_count`` fits in one task.
    """
    on = list(on)
    threshold = task_rows(df.sparkSession)
    if row_count is None or row_count > threshold:
        key_counts = df.groupBy(*on).count()
        total_rows, max_key_rows = key_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        threshold = max(threshold, total_rows // MAX_HOT_KEYS)
        if max_key_rows > threshold:
            return _salted_join(
                df, lookup, on, how, key_counts, threshold, hint="merge"
            )
    return df.join(lookup.hint("merge"), on, how)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    key_counts: DataFrame,
    threshold: int,
    hint: str | None = None,
) -> DataFrame:
    """Join after salting each key whose ``count`` exceeds ``threshold`` across as many tasks as it needs."""
    hot_keys = key_counts.where(col("count") > threshold)
    salt_counts = hot_keys.select(
        struct(*on).alias("hot_key"), ceil(col("count") / threshold).alias("salts")
    )
    # Salting by input partition id spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salted = _add_salt(df, on, salt_counts, "spark_partition_id() % coalesce(salts, 1)")
    replicated = _add_salt(
        lookup, on, salt_counts, "explode(sequence(0, coalesce(salts, 1) - 1))"
    )
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*on, "salt"], how
    ).drop("salt")


def _add_salt(
    df: DataFrame, on: list[str], salt_counts: DataFrame, salt_expr: str
) -> DataFrame:
    """Add a ``salt`` column. ``salt_counts`` has fewer than :data:`MAX_HOT_KEYS` rows, so it is safe to broadcast."""
    joined = df.join(broadcast(salt_counts), struct(*on) == col("hot_key"), "left")
    return joined.withColumn("salt", expr(salt_expr)).drop("hot_key", "salts")


def split_by_keys(
    df: DataFrame, distinct_keys: Snapshot, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that match ``distinct_keys`` and the rows that do not."""
    flagged = lookup_join(
        df, distinct_keys.select(*on, "true AS is_listed"), on, "left"
    )
    return flagged.where("is_listed").drop("is_listed"), flagged.where(
        "is_listed IS NULL"
    ).drop("is_listed")
