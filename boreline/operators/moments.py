"""Per-group means and covariances, used for correlations and linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from boreline.sources.scratch import Snapshot, checkpoint_snapshot

# Below this ratio of variance to squared mean, uncentred sums of products lose too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def covariance_name(x_col: str, y_col: str) -> str:
    """Return the name of the :func:`compute_moments` output column for the covariance of two columns."""
    return "_".join(["cov", *sorted([x_col, y_col])])


def compute_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Snapshot:
    """Compute ``sample_count``, each column's ``mean_``, ``min_`` and ``max_``, and all covariances per key.

    The columns must not contain nulls. Uncentred sums of products are several times faster than one
    ``covar_pop`` per pair, and accurate unless a column barely varies around a large mean. Only in that
    case is ``df`` read a second time, to sum mean-centred values instead.
    """
    keys = list(keys)
    is_imprecise = " OR ".join(
        f"min_{name} < max_{name} AND {covariance_name(name, name)} < {_CANCELLATION_THRESHOLD}D * mean_{name} * mean_{name}"
        for name in columns
    )
    first_pass = checkpoint_snapshot(
        _sum_products(df, keys, columns, "{0}"),
        imprecise=expr(f"count_if({is_imprecise})"),
    )
    if not first_pass.measures["imprecise"]:
        return first_pass
    means = first_pass.for_join().selectExpr(
        *keys, *(f"mean_{name} AS centre_{name}" for name in columns)
    )
    return checkpoint_snapshot(
        _sum_products(df.join(means, keys), keys, columns, "({0} - centre_{0})")
    )


def _sum_products(
    df: DataFrame, keys: list[str], columns: Sequence[str], term_template: str
) -> DataFrame:
    def covariance(x_col: str, y_col: str) -> Column:
        x = term_template.format(x_col)
        y = term_template.format(y_col)
        comoment = f"sum({x} * {y}) - sum({x}) * sum({y}) / count(*)"
        return expr(f"({comoment}) / count(*) AS {covariance_name(x_col, y_col)}")

    return df.groupBy(*keys).agg(
        expr("count(*) AS sample_count"),
        *(expr(f"sum({name}) / count(*) AS mean_{name}") for name in columns),
        *(
            expr(f"{stat}({name}) AS {stat}_{name}")
            for name in columns
            for stat in ("min", "max")
        ),
        *(
            covariance(x_col, y_col)
            for x_col, y_col in combinations_with_replacement(columns, 2)
        ),
    )


@dataclass(frozen=True)
class Moments:
    """One row of :func:`compute_moments` as NumPy arrays. Constant columns have exactly zero covariance."""

    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_row(cls, row: Row, columns: Sequence[str]) -> "Moments":
        mean, low, high = (
            np.array([row[f"{stat}_{name}"] for name in columns])
            for stat in ("mean", "min", "max")
        )
        covariance = np.array(
            [
                [row[covariance_name(x_col, y_col)] for y_col in columns]
                for x_col in columns
            ]
        )
        return cls(mean, covariance * np.outer(low < high, low < high), low, high)

    @property
    def scale(self) -> np.ndarray:
        """The standard deviations, with 1 for constant columns to avoid division by zero."""
        variance = np.diag(self.covariance)
        return np.sqrt(np.where(variance > 0, variance, 1.0))

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance / np.outer(self.scale, self.scale)
