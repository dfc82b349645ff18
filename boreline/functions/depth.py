"""Column expressions for depth bins, footage and drilling time."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, lit, try_divide

# Length of one stand of drill pipe, the usual unit for comparing wells.
STAND_FT = 90


def time_depth_point() -> Column:
    """Return a (time, depth) struct whose ``min`` and ``max`` are the first and last points in sample order."""
    return expr("struct(timepoint, hole_depth)")


def truncate_to_feet(depth: Column) -> Column:
    """Truncate a depth towards zero, keeping it as a double to avoid integer overflow."""
    return depth - depth % 1


def depth_bucket(depth: Column, depth_in: Column, bin_ft: int = STAND_FT) -> Column:
    """Return the 1-based bin number, measured from ``depth_in``. Each bin includes its deeper boundary."""
    return ceil((depth - depth_in) / bin_ft)


def floor_to(col_name: str, step: int) -> Column:
    """Round a column down to the nearest multiple of ``step``."""
    return expr(f"floor({col_name} / {step}) * double({step})")


def hours_per_bin(rop: Column, bin_ft: int = STAND_FT) -> Column:
    """Return the hours needed to drill one bin at the given rate of penetration, or null if the rate is zero."""
    return try_divide(lit(float(bin_ft)), rop)
