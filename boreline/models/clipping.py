"""Sigma clipping for means that are robust to sensor spikes."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, stddev_pop

from boreline.operators.joins import lookup_join, split_by_keys
from boreline.schemas import SECTION_KEY
from boreline.settings import task_rows
from boreline.sources.scratch import checkpoint_snapshot, write_snapshot

# The clipping threshold is inclusive, so widen it by more than the floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12

_RESULT_COLUMN_TYPES = {
    "sample_count": "long",
    "kept_count": "long",
    "rounds": "int",
    "mean_rop": "double",
    "min_rop": "double",
    "max_rop": "double",
}


def sigma_clip_rop(
    samples: DataFrame,
    keys: Sequence[str] = SECTION_KEY,
    sigmas: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively remove finite ``rop`` values more than ``sigmas`` standard deviations from their key's mean.

    ``rounds`` counts the passes that removed outliers. Samples are pre-aggregated to a count per
    distinct rate. Keys whose distinct rates fit in one task are clipped there; larger keys need one
    distributed aggregation per pass.
    """
    keys, sigmas, max_rows = (
        list(keys),
        sigmas * (1 + _ROUNDING_TOLERANCE),
        task_rows(samples.sparkSession),
    )
    rop_counts = write_snapshot(
        samples.groupBy(*keys, "rop").agg(count("*").alias("weight"))
    )
    small_groups, distributed_results = rop_counts.frame, []
    if rop_counts.row_count > max_rows:
        large_keys = checkpoint_snapshot(
            rop_counts.frame.groupBy(*keys).count().where(col("count") > max_rows)
        )
        if large_keys.row_count:
            _, small_groups = split_by_keys(small_groups, large_keys, keys)
            large_groups, _ = split_by_keys(
                samples.select(*keys, "rop"), large_keys, keys
            )
            distributed_results = _clip_distributed(
                write_snapshot(large_groups).frame, keys, sigmas, max_passes
            )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [
            *small_groups.select(*keys).dtypes,
            *_RESULT_COLUMN_TYPES.items(),
        ]
    )
    local_results = small_groups.groupBy(*keys).applyInPandas(
        lambda key, rates: _clip_local(key, rates, sigmas, max_passes), schema
    )
    return reduce(DataFrame.unionByName, distributed_results, local_results)


def _clip_local(
    key: tuple, rates: pd.DataFrame, sigmas: float, max_passes: int
) -> pd.DataFrame:
    values = rates["rop"].to_numpy()
    weights = rates["weight"].to_numpy()
    sample_count, passes = weights.sum(), 0
    while passes < max_passes and len(values) > 1:
        deviations = values - np.average(values, weights=weights)
        keep_mask = np.abs(deviations) <= sigmas * np.sqrt(
            np.average(np.square(deviations), weights=weights)
        )
        if keep_mask.all():
            break
        values = values[keep_mask]
        weights = weights[keep_mask]
        passes = passes + 1
    mean = np.average(values, weights=weights)
    return pd.DataFrame(
        [(*key, sample_count, weights.sum(), passes, mean, values.min(), values.max())]
    )


def _clip_distributed(
    samples: DataFrame, keys: list[str], sigmas: float, max_passes: int
) -> list[DataFrame]:
    """Return results for the keys that finish in each pass. A key's retained values are always a contiguous range."""
    results = []
    remaining = samples.withColumn("sample_count", lit(None).cast("long"))
    for passes in range(max_passes + 1):
        stats = remaining.groupBy(*keys).agg(
            expr("coalesce(max(sample_count), count(*)) AS sample_count"),
            expr("count(*) AS kept_count"),
            lit(passes).alias("rounds"),
            *(expr(f"{stat}(rop) AS {stat}_rop") for stat in ("mean", "min", "max")),
            (sigmas * stddev_pop("rop")).alias("reach"),
        )
        has_outlier = "min_rop < max_rop AND greatest(max_rop - mean_rop, mean_rop - min_rop) > reach"
        needs_next_pass = expr(f"{has_outlier} AND rounds < {max_passes}")
        state = write_snapshot(stats, going_on=count_if(needs_next_pass))
        results.append(
            state.frame.where(~needs_next_pass).select(*keys, *_RESULT_COLUMN_TYPES)
        )
        if not state.measures["going_on"]:
            break
        remaining = (
            lookup_join(samples, state.where(needs_next_pass), keys)
            .where("rop BETWEEN min_rop AND max_rop AND abs(rop - mean_rop) <= reach")
            .select(*keys, "rop", "sample_count")
        )
    return results
