"""Batched key lookups using predicate pushdown.

Spark pushes simple filters down to a source, but not joins. Keys are therefore inlined as literal filters,
split across as many bounded-size requests as needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

KEYS_PER_REQUEST = 1000

Item = TypeVar("Item")


def key_filter(column: str, keys: Sequence[str]) -> Column:
    """Build an ``IN`` predicate on a string column, with min/max bounds for sources that prune by range."""
    if not keys:
        return lit(False)
    # Parsing one SQL list is much faster than building a literal per key, and hex encoding avoids escaping.
    in_list = ", ".join(f"string(X'{key.encode().hex()}')" for key in keys)
    return col(column).between(min(keys), max(keys)) & expr(f"{column} IN ({in_list})")


def iter_key_filters(column: str, keys_df: DataFrame) -> Iterator[Column]:
    """Return disjoint filters that together match the keys in the single-column ``keys_df``.

    Keys are fetched to the driver one shuffle partition at a time rather than collected all at once.
    """
    key_rows = keys_df.toDF("key").dropna().distinct().orderBy("key").toLocalIterator()
    return (
        key_filter(column, [row.key for row in batch])
        for batch in batched(key_rows, KEYS_PER_REQUEST)
    )


def batched(items: Iterable[Item], batch_size: int) -> Iterator[list[Item]]:
    """Split ``items`` into consecutive lists of ``batch_size``. The last batch may be smaller."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, batch_size)), [])
