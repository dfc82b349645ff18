"""Dynamic time warping (DTW) of each well's ROP profile against the fleet median profile."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from boreline.analytics.fleet import compute_fleet_median_rop
from boreline.schemas import WELL
from boreline.sources.scratch import checkpoint_snapshot

# Approximate number of well bins each task aligns against its replica of the fleet profile.
BATCH_BINS = 2000


def align_to_fleet(profiles: DataFrame, batch_bins: int = BATCH_BINS) -> DataFrame:
    """Return the optimal alignment cost and mean depth shift for each well and mode.

    A positive shift means that the well reached the same formations at a greater depth than the fleet.
    """
    bins = checkpoint_snapshot(
        profiles.where("rop IS NOT NULL").select(WELL, "phase_mode", "depth", "rop")
    )
    num_batches = max(math.ceil(bins.row_count / batch_bins), 1)
    wells = bins.frame.withColumn("batch", pmod(xxhash64(WELL), lit(num_batches)))
    fleet = compute_fleet_median_rop(bins.frame).selectExpr(
        "phase_mode AS fleet_mode",
        f"explode(sequence(0L, {num_batches - 1})) AS copy",
        "depth AS fleet_depth",
        "fleet_rop",
    )
    schema = f"{WELL} long, phase_mode string, bin_count long, alignment_cost double, mean_shift_ft double"
    cogrouped = wells.groupBy("phase_mode", "batch").cogroup(
        fleet.groupBy("fleet_mode", "copy")
    )
    return cogrouped.applyInPandas(_align_batch, schema)


def _align_batch(wells: pd.DataFrame, fleet: pd.DataFrame) -> pd.DataFrame:
    fleet_profile = fleet.sort_values("fleet_depth")[
        ["fleet_depth", "fleet_rop"]
    ].to_numpy()
    return pd.DataFrame(
        (
            *key,
            len(bins),
            *_dynamic_time_warp(bins[["depth", "rop"]].to_numpy(), fleet_profile),
        )
        for key, bins in wells.sort_values("depth").groupby([WELL, "phase_mode"])
    )


def _dynamic_time_warp(well: np.ndarray, fleet: np.ndarray) -> tuple[float, float]:
    """Return the cost and mean shift of an optimal alignment of two ``(depth, rate)`` series.

    Cells on the same anti-diagonal are independent, so each diagonal is one vectorised step. Each cell
    stores its path's cost, total shift and length, which avoids keeping a full matrix for backtracking.
    """
    prev_diag, curr_diag = np.full((2, len(well) + 1, 3), np.inf)
    prev_diag[0] = 0
    for diagonal in range(len(well) + len(fleet) - 1):
        well_indices = np.arange(
            max(0, diagonal - len(fleet) + 1), min(len(well), diagonal + 1)
        )
        shift, rop_diff = (well[well_indices] - fleet[diagonal - well_indices]).T
        predecessors = np.stack(
            [
                prev_diag[well_indices],
                curr_diag[well_indices],
                curr_diag[well_indices + 1],
            ]
        )
        best_paths = predecessors[
            predecessors[:, :, 0].argmin(axis=0), np.arange(len(well_indices))
        ]
        prev_diag = curr_diag
        curr_diag = np.full_like(curr_diag, np.inf)
        curr_diag[well_indices + 1] = best_paths + np.column_stack(
            [np.abs(rop_diff), shift, np.ones(len(well_indices))]
        )
    cost, total_shift, path_length = curr_diag[-1]
    return cost, total_shift / path_length
