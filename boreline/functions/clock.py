"""Arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when, window

# A gap between samples longer than this many seconds is treated as a recorder outage.
OUTAGE_SECONDS = 900


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret the value in the local time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"rig times carry no time zone, got {timestamp!r}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of whole seconds."""
    return expr(f"INTERVAL '{int(seconds)}' SECOND")


def zero_if_outage(col_name: str) -> Column:
    """Return the interval between consecutive samples, or zero if it is null or exceeds ``OUTAGE_SECONDS``."""
    return when(
        col(col_name) <= seconds_interval(OUTAGE_SECONDS), col(col_name)
    ).otherwise(seconds_interval(0))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(20, 6)").cast("double")


def interval_to_hours(interval: Column) -> Column:
    """Convert an interval to fractional hours."""
    return interval_to_seconds(interval) / 3600


def period_start(col_name: str, duration: str) -> Column:
    """Return the start of the tumbling window (e.g. ``'10 minutes'``) containing a non-null timestamp."""
    return window(col_name, duration)["start"]


def to_micros(col_name: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({col_name} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND")


def from_micros(col_name: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {col_name}")
