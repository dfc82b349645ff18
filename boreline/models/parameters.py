"""Rate of penetration (ROP) response models and drilling parameter recommendations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    log,
    try_divide,
    when,
)

from boreline.functions.depth import floor_to
from boreline.functions.readings import is_above, is_valid_reading, on_bottom
from boreline.operators.joins import lookup_join
from boreline.operators.moments import covariance_name
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.samples import Windows, section_samples
from boreline.schemas import SECTION_KEY, WELL
from boreline.sources.scratch import checkpoint_snapshot

DRILLING_PARAMETERS = ("wt_on_bit", "rotary", "pump_rate")

# Wells whose id is a multiple of this are held out to evaluate the recommendations.
HOLD_OUT_EVERY = 4

# Prior weight, in wells, used to shrink the mean of the fastest wells towards the fleet mean.
_CAUTION = 2
_DEPTH_BAND_KEY = ["hole_section", "depth_from"]


def fit_rop_response(
    traces: DataFrame, windows: Windows, min_samples: int = 30
) -> DataFrame:
    """Fit a least-squares regression of ``ln rop`` on ``ln wt_on_bit`` and ``ln rotary`` per section window.

    The fit is null where a channel is constant or the two predictors are collinear.
    """
    channels = {"rate": "rop", "weight": "wt_on_bit", "speed": "rotary"}
    # The logarithms barely vary within a window, so Spark's numerically stable covariance is worth its cost.
    covariances = [
        covar_pop(*pair).alias(covariance_name(*pair))
        for pair in combinations_with_replacement(channels, 2)
    ]
    moments = (
        section_samples(
            traces.where(on_bottom() & is_above(0, *channels.values())), windows
        )
        .withColumns({name: log(channel) for name, channel in channels.items()})
        .groupBy(*SECTION_KEY)
        .agg(
            expr("count(*) AS sample_count"),
            expr(" AND ".join(f"min({name}) < max({name})" for name in channels)).alias(
                "all_vary"
            ),
            *(expr(f"avg({name}) AS mean_{name}") for name in channels),
            *covariances,
        )
        .where(col("sample_count") >= min_samples)
    )

    def cov(first: str, second: str) -> Column:
        return col(covariance_name(first, second))

    variance_product = cov("weight", "weight") * cov("speed", "speed")
    predictor_cov = cov("weight", "speed")
    is_solvable = col("all_vary") & (
        predictor_cov * predictor_cov <= 0.9999 * variance_product
    )

    def solve_exponent(predictor: str, other: str) -> Column:
        numerator = (
            cov(predictor, "rate") * cov(other, other)
            - cov(other, "rate") * predictor_cov
        )
        return when(
            is_solvable,
            try_divide(numerator, variance_product - predictor_cov * predictor_cov),
        )

    weight_coef = col("weight_exponent")
    rotary_coef = col("rotary_exponent")
    fitted = moments.withColumns(
        {
            "weight_exponent": solve_exponent("weight", "speed"),
            "rotary_exponent": solve_exponent("speed", "weight"),
        }
    )
    r_squared = try_divide(
        weight_coef * cov("weight", "rate") + rotary_coef * cov("speed", "rate"),
        cov("rate", "rate"),
    )
    intercept = expr(
        "mean_rate - weight_exponent * mean_weight - rotary_exponent * mean_speed AS intercept"
    )
    return fitted.select(
        *SECTION_KEY,
        "sample_count",
        intercept,
        weight_coef,
        rotary_coef,
        r_squared.alias("r_squared"),
    )


def recommend_parameters(
    traces: DataFrame,
    windows: Windows,
    band_ft: int = 500,
    top_fraction: float = 0.25,
    min_samples: int = 10,
    min_wells: int = 3,
) -> DataFrame:
    """Recommend drilling parameters per section and depth band, and evaluate them on held-out wells.

    Each well contributes one row per band, the medians of at least ``min_samples`` samples, so neither spikes
    nor dense sampling bias the result. A band needs ``min_wells`` wells. The recommendation is the mean setting
    of the ``top_fraction`` of wells by ROP, shrunk towards the overall mean, more strongly for fewer wells. It
    always stays within the observed range.

    ``followers`` counts the ``held_out_wells`` that ran closer to the recommendation than to the mean settings.
    ``hours_saved`` is how much less time they took to drill the band than the other held-out wells. It is
    negative where they were slower, and null if either group is empty.
    """
    metrics = ("rop", *DRILLING_PARAMETERS)
    wells = _compute_band_medians(traces, windows, metrics, band_ft, min_samples)
    is_held_out = col(WELL) % HOLD_OUT_EVERY == 0
    training = wells.where(~is_held_out)

    fleet_aggs = [
        expr("count(*) AS well_count"),
        *(avg(name).alias(f"usual_{name}") for name in metrics),
    ]
    fleet = aggregate_with_percentiles(
        training, _DEPTH_BAND_KEY, "rop", {"fast_rop": 1 - top_fraction}, *fleet_aggs
    )
    fastest = lookup_join(
        training, fleet.where(col("well_count") >= min_wells), _DEPTH_BAND_KEY
    ).where("rop >= fast_rop")
    shrunk_means = (
        f"(sum({name}) + {_CAUTION} * usual_{name}) / (count(*) + {_CAUTION})"
        for name in metrics
    )
    aggs = (
        expr(mean).alias(f"advised_{name}")
        for mean, name in zip(shrunk_means, metrics, strict=True)
    )
    recommended = checkpoint_snapshot(
        fastest.groupBy(*fleet.columns).agg(expr("count(*) AS advised_from"), *aggs)
    )

    def distance_to(target: str) -> str:
        return " + ".join(
            f"pow(({name} - {target}_{name}) / usual_{name}, 2)"
            for name in DRILLING_PARAMETERS
        )

    is_follower = f"{distance_to('advised')} < {distance_to('usual')} - 1e-12"
    hours = f"{band_ft} / rop"
    held_out = lookup_join(
        wells.where(is_held_out), recommended, _DEPTH_BAND_KEY
    ).withColumn("follows", expr(is_follower))
    evaluation = held_out.groupBy(*_DEPTH_BAND_KEY).agg(
        expr("count(*) AS held_out_wells"),
        expr("count_if(follows) AS followers"),
        expr(
            f"avg({hours}) FILTER (WHERE NOT follows) - avg({hours}) FILTER (WHERE follows) AS hours_saved"
        ),
    )
    return recommended.frame.join(evaluation, _DEPTH_BAND_KEY, "left").selectExpr(
        *_DEPTH_BAND_KEY,
        f"depth_from + {band_ft} AS depth_to",
        *(f"advised_{name} AS {name}" for name in DRILLING_PARAMETERS),
        "advised_rop AS expected_rop",
        "usual_rop",
        "well_count",
        "advised_from",
        "zeroifnull(held_out_wells) AS held_out_wells",
        "zeroifnull(followers) AS followers",
        "hours_saved",
    )


def _compute_band_medians(
    traces: DataFrame,
    windows: Windows,
    channels: Sequence[str],
    band_ft: int,
    min_samples: int,
) -> DataFrame:
    """Compute channel medians for each well and depth band with at least ``min_samples`` valid samples."""
    keys = [*SECTION_KEY, "depth_from"]
    samples = section_samples(
        traces.where(
            on_bottom() & is_valid_reading("hole_depth") & is_above(0, *channels)
        ),
        windows,
    )
    values = samples.withColumn("depth_from", floor_to("hole_depth", band_ft)).unpivot(
        keys, list(channels), "name", "value"
    )
    medians = aggregate_with_percentiles(
        values, [*keys, "name"], "value", {"median": 0.5}, count("*").alias("count")
    )
    pivoted = (
        medians.where(col("count") >= min_samples)
        .groupBy(*keys)
        .pivot("name", list(channels))
        .max("median")
    )
    return checkpoint_snapshot(pivoted).frame
