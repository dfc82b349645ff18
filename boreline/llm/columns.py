"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def row_key() -> Column:
    """Build the join key that matches results to documents, even if ``doc_id`` is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def id_sort_key(doc_id: Column, *tie_breakers: Column | str) -> Column:
    """Build a sort key that orders ids ascending, with nulls last."""
    return struct(doc_id.isNull().alias("is_null"), doc_id.alias("id"), *tie_breakers)


def in_fold(fold_count: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``fold_count``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)
