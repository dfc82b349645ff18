"""Sensor statistics for each assembly run.

A run is matched to its well's on-bottom samples within its depth range. Joining on the well alone
would compare every sample with every run, so runs are first split into depth intervals, one per stand
with samples. Each interval is aggregated once and shared by the runs that cover that same interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from boreline.analytics.assembly_runs import get_run_depths
from boreline.functions.depth import STAND_FT, floor_to
from boreline.functions.identifiers import normalize_well_name
from boreline.functions.readings import is_above, is_clean_sample, is_finite, on_bottom
from boreline.operators.joins import lookup_join
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.samples import cast_channels
from boreline.schemas import CHANNELS, WELL
from boreline.sources.scratch import checkpoint_snapshot

RUN_KEY = ("well_uid", "bha_id", "md_start", "md_end", WELL)

_DEPTH_INTERVAL_KEY = [WELL, "depth_from", "above", "through"]


def link_wells(wellbore: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map ``well_uid`` to ``well_info_id`` where the normalized name identifies one well in each source."""

    def get_unambiguous_wells(wells: DataFrame, id_column: str) -> DataFrame:
        ids_by_name = wells.groupBy(normalize_well_name("well_name").alias("key")).agg(
            F.min(id_column).alias(id_column), F.max(id_column).alias("other")
        )
        return ids_by_name.where(f"key <> '' AND {id_column} = other").drop("other")

    return (
        get_unambiguous_wells(wellbore, "well_uid")
        .join(get_unambiguous_wells(catalog, WELL), "key")
        .drop("key")
    )


def get_linked_runs(
    wellbore: DataFrame, documents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return distinct runs with start and end depths, joined to their well ID in the sensor catalog."""
    runs = get_run_depths(documents).withColumnRenamed("uid", "well_uid")
    return runs.join(link_wells(wellbore, catalog), "well_uid")


def summarize_run_sensors(traces: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute sample count, time range and channel means for each :func:`get_linked_runs` run with samples."""
    samples, run_intervals = _assign_depth_intervals(
        traces.where(on_bottom() & is_finite("hole_depth")), runs
    )
    interval_totals = (
        cast_channels(samples)
        .groupBy(*_DEPTH_INTERVAL_KEY)
        .agg(
            expr("count(*) AS sample_count"),
            expr("min(timepoint) AS first_ts"),
            expr("max(timepoint) AS last_ts"),
            *(
                expr(f"{agg_func}({channel}) AS {agg_func}_{channel}")
                for channel in CHANNELS
                for agg_func in ("sum", "count")
            ),
        )
    )
    return (
        interval_totals.join(run_intervals, _DEPTH_INTERVAL_KEY)
        .groupBy(*RUN_KEY)
        .agg(
            expr("sum(sample_count) AS sample_count"),
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            *(
                expr(
                    f"try_divide(sum(sum_{channel}), sum(count_{channel})) AS {channel}"
                )
                for channel in CHANNELS
            ),
        )
    )


def compute_specific_energy(
    traces: DataFrame, runs: DataFrame, bha: DataFrame
) -> DataFrame:
    """Compute the median mechanical specific energy in psi (Teale, 1965) per run and stand.

    Hole area is constant within a run, so the division by area is applied after taking the median.
    """
    runs_with_size = runs.join(
        bha.where(is_above(0, "hole_size")).select("bha_id", "hole_size"), "bha_id"
    )
    samples, run_intervals = _assign_depth_intervals(
        traces.where(on_bottom() & is_clean_sample() & is_above(0, "rop")),
        runs_with_size,
    )
    forces = samples.withColumn(
        "force", expr("1000 * (wt_on_bit + 120 * pi() * rotary * ctor / rop)")
    )
    medians = aggregate_with_percentiles(
        forces,
        _DEPTH_INTERVAL_KEY,
        "force",
        {"median": 0.5},
        count("*").alias("sample_count"),
    )
    energy = "try_divide(median, pi() * hole_size * hole_size / 4) AS median_energy"
    return medians.join(run_intervals, _DEPTH_INTERVAL_KEY).selectExpr(
        *RUN_KEY, "depth_from", "hole_size", "sample_count", energy
    )


def _assign_depth_intervals(
    samples: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return samples joined to the depth intervals containing them, and runs joined to those they cover."""
    samples = samples.withColumn("depth_from", floor_to("hole_depth", STAND_FT))
    bounds = {
        "above": expr("if(md_start < depth_from, double('-inf'), md_start)"),
        "through": expr(f"least(md_end, depth_from + {STAND_FT})"),
    }
    run_intervals = checkpoint_snapshot(
        _join_runs_to_stands(
            runs, samples.select(WELL, "depth_from").distinct()
        ).withColumns(bounds)
    )
    matched = lookup_join(
        samples,
        run_intervals.frame.select(*_DEPTH_INTERVAL_KEY).distinct(),
        [WELL, "depth_from"],
    )
    return (
        matched.where("hole_depth > above AND hole_depth <= through"),
        run_intervals.for_join(),
    )


def _join_runs_to_stands(runs: DataFrame, stands: DataFrame) -> DataFrame:
    """Range join runs to the stands they overlap, using well and depth tile as the join key.

    Tile size scales with run length, so a run of any length spans at most three tiles.
    Each stand is replicated once per tile size used in its well.
    """

    def build_tile_expr(depth: str) -> str:
        return f"floor(({depth}) / tile_ft)"

    half_length = f"greatest(md_end / 2 - md_start / 2, 0) + {STAND_FT}"
    runs_with_tile_size = checkpoint_snapshot(
        runs.withColumn("tile_ft", expr(f"pow(2, ceil(log2({half_length})))"))
    ).frame
    tiles = expr(
        f"explode(sequence({build_tile_expr(f'md_start - {STAND_FT}')}, {build_tile_expr('greatest(md_start, md_end)')}))"
    )
    replicated_stands = lookup_join(
        stands, runs_with_tile_size.select(WELL, "tile_ft").distinct(), [WELL]
    )
    return (
        runs_with_tile_size.withColumn("tile", tiles)
        .join(
            replicated_stands.withColumn("tile", expr(build_tile_expr("depth_from"))),
            [WELL, "tile_ft", "tile"],
        )
        .where(f"md_start < depth_from + {STAND_FT} AND md_end >= depth_from")
        .drop("tile_ft", "tile")
    )
