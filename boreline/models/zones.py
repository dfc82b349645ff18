"""Detect zones of steady rate of penetration (ROP) in a depth profile using binary segmentation."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from boreline.schemas import WELL

# Relative tolerance within which split gains are treated as tied, to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-12


def segment_rop_zones(
    profile: DataFrame, max_zones: int = 6, min_bins: int = 3, min_gain: float = 1.0
) -> DataFrame:
    """Segment each well's bins into zones, choosing the splits that most reduce within-zone squared error.

    Each well's bins are processed in one task. Their number depends on well depth, not sample count.
    """
    schema = f"{WELL} long, zone_no int, first_depth double, last_depth double, bin_count long, mean_rop double"
    bins = profile.where("rop IS NOT NULL").select(WELL, "depth", "rop")
    return bins.groupBy(WELL).applyInPandas(
        lambda pdf: _segment_well(pdf, max_zones, min_bins, min_gain), schema
    )


def _segment_well(
    bins: pd.DataFrame, max_zones: int, min_bins: int, min_gain: float
) -> pd.DataFrame:
    depths, rates = bins.sort_values("depth")[["depth", "rop"]].to_numpy().T
    edges = [0, len(rates)]
    while len(edges) <= max_zones:
        gains = np.concatenate(
            [
                _compute_split_gains(rates[start:end], min_bins)
                for start, end in pairwise(edges)
            ]
        )
        if not gains.max() > min_gain:
            break
        edges = sorted(
            [*edges, int(np.argmax(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE)))]
        )
    return pd.DataFrame(
        (
            bins[WELL].iloc[0],
            zone_no,
            depths[start],
            depths[end - 1],
            end - start,
            rates[start:end].mean(),
        )
        for zone_no, (start, end) in enumerate(pairwise(edges), start=1)
    )


def _compute_split_gains(rates: np.ndarray, min_bins: int) -> np.ndarray:
    """Return the reduction in squared error from splitting before each bin, or 0 where a split is not allowed."""
    bin_count = len(rates)
    gains = np.zeros(len(rates))
    left_sizes = np.arange(min_bins, bin_count - min_bins + 1)
    residual_sums = np.cumsum(rates - rates.mean())[left_sizes - 1]
    gains[left_sizes] = (
        np.square(residual_sums) * bin_count / (left_sizes * (bin_count - left_sizes))
    )
    return gains
