"""Normalize inconsistently formatted well names and API numbers into join keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, substring, translate, when

API_DIGITS = 10


def normalize_well_name(col_name: str) -> Column:
    """Keep only the ASCII letters and digits of a well name and convert it to uppercase."""
    return translate(
        regexp_replace(col_name, "[^A-Za-z0-9]", ""), ascii_lowercase, ascii_uppercase
    )


def normalize_api_number(col_name: str) -> Column:
    """Return the first ten ASCII digits of an API well number, or null if it has fewer."""
    digits = regexp_replace(col_name, "[^0-9]", "")
    return when(length(digits) >= API_DIGITS, substring(digits, 1, API_DIGITS))
