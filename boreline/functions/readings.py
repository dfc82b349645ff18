"""Column expressions for validating sensor readings and classifying rig activity.

A value is *missing* when it is null, NaN or infinite. The predicates give the same result on raw
and cleaned columns, so filter before cleaning to allow predicate pushdown.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from boreline.schemas import SENSORS

# Sentinel written by the recorder when a sensor returns no value.
NO_READING_SENTINEL = -999.25

# Rig states (rsup), and the two sub-states (rsub) of drilling.
DRILLING = 1
CONNECTION = 2
CIRCULATING = 3
TRIPPING = 4
ROTATING, SLIDING = 1, 2


def is_finite(*col_names: str) -> Column:
    """Return true where all the given columns are finite."""
    return expr(
        " AND ".join(
            f"{name} > double('-inf') AND {name} < double('inf')" for name in col_names
        )
    )


def is_above(threshold: float, *col_names: str) -> Column:
    """Return true where all the given columns are finite and above ``threshold``; ``>`` alone would match NaN."""
    return expr(
        " AND ".join(
            f"{name} > double({threshold}) AND {name} < double('inf')"
            for name in col_names
        )
    )


def is_valid_reading(*col_names: str) -> Column:
    """Return true where all the given columns are finite and none equals ``NO_READING_SENTINEL``."""
    return is_finite(*col_names) & expr(
        " AND ".join(f"{name} <> {NO_READING_SENTINEL}D" for name in col_names)
    )


def is_clean_sample() -> Column:
    """Return true for samples whose depth and seven channels are all valid."""
    return is_valid_reading(*SENSORS)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({col_name}) < double('inf'), {col_name}, NULL)")


def finite_or_null_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its :func:`finite_or_null` expression, for use with ``withColumns``."""
    return {name: finite_or_null(name) for name in col_names}


def on_bottom(
    rsub: Sequence[int] = (ROTATING,), min_diff_press: float | None = None
) -> Column:
    """Return true while drilling in one of the given sub-states, optionally requiring the motor to be under load."""
    is_drilling = expr(
        f"rsup = {DRILLING} AND rsub IN ({', '.join(str(int(code)) for code in rsub)})"
    )
    return (
        is_drilling
        if min_diff_press is None
        else is_drilling & is_above(float(min_diff_press), "diff_press")
    )


def activity() -> Column:
    """Map rig state codes to an activity name; unknown and missing states map to ``other``."""
    return expr(f"""CASE WHEN rsup = {DRILLING} AND rsub = {ROTATING} THEN 'rotating'
                 WHEN rsup = {DRILLING} AND rsub = {SLIDING} THEN 'sliding'
                 WHEN rsup = {CONNECTION} THEN 'connection'
                 WHEN rsup = {CIRCULATING} THEN 'circulating'
                 WHEN rsup = {TRIPPING} THEN 'tripping'
                 ELSE 'other' END""")
