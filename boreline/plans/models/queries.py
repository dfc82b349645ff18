"""Queries that fit models, run iterative algorithms or generate predictions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.functions.readings import is_finite, on_bottom
from boreline.models import (
    alignment,
    anomalies,
    clipping,
    forecast,
    parameters,
    prediction,
    similarity,
    simplify,
    zones,
)
from boreline.modes import CURVE_LATERAL, INTERMEDIATE, Mode
from boreline.operators.profile import mode_profiles
from boreline.operators.samples import section_samples
from boreline.plans.common import AS_OF, read_section_windows, read_traces, read_windows
from boreline.schemas import CHANNELS
from boreline.sources.tables import DataLocation, read_table, read_tables

# Train/test cutoff: sensor models are trained on samples before this time and evaluated on the rest.
TRAIN_BEFORE = datetime(2024, 2, 10)


def _build_profile(
    spark: SparkSession,
    data: DataLocation,
    mode: Mode,
    channels: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    return mode_profiles(
        read_traces(spark, data),
        read_windows(spark, data, [mode], as_of),
        [mode],
        channels,
    )


def rop_sigma_clipping(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate a robust ROP per well and section, removing outliers by iterative sigma clipping."""
    rop_samples = read_traces(spark, data).where(on_bottom() & is_finite("rop"))
    return clipping.sigma_clip_rop(
        section_samples(rop_samples, read_section_windows(spark, data, as_of))
    )


def profile_change_points(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Segment each intermediate profile into zones of stable ROP, whose boundaries suggest formation changes."""
    return zones.segment_rop_zones(
        _build_profile(spark, data, INTERMEDIATE, ["rop"], as_of)
    )


def profile_depth_alignment(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Align each intermediate profile to the fleet profile, allowing for shifts in formation depth."""
    return alignment.align_to_fleet(
        _build_profile(spark, data, INTERMEDIATE, ["rop"], as_of)
    ).drop("phase_mode")


def depth_curve_simplify(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Simplify each well's time-depth curve for charting, within a 10 ft tolerance."""
    return simplify.simplify_depth_curves(read_traces(spark, data))


def similar_wells_approx(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Find each well's five approximate nearest neighbors by curve and lateral profile."""
    return similarity.find_similar_wells(
        _build_profile(spark, data, CURVE_LATERAL, CHANNELS, as_of)
    )


def drilling_regime_clusters(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster the fleet's curve and lateral bins into five regimes by drilling parameters and response."""
    return similarity.cluster_drilling_regimes(
        _build_profile(spark, data, CURVE_LATERAL, CHANNELS, as_of)
    )


def well_rop_response(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the sensitivity of ROP to weight on bit and rotary speed, per well and section."""
    return parameters.fit_rop_response(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )


def rop_prediction(
    spark: SparkSession, data: DataLocation, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict ROP from depth and drilling parameters, returning predicted and actual values for the test period."""
    return prediction.predict_rop(read_traces(spark, data), train_before)


def rig_state_classifier(
    spark: SparkSession, data: DataLocation, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Classify rig state from sensor readings, so that samples without state codes remain usable."""
    return prediction.classify_rig_state(read_traces(spark, data), train_before)


def sensor_anomaly_scores(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect samples that are multivariate outliers for their hole section, such as stalls and faults."""
    return anomalies.find_anomalies(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )


def bha_rop_prediction(
    spark: SparkSession,
    data: DataLocation,
    updated_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Predict the effective ROP for each run in recently updated wells, using a model trained on older runs."""
    return prediction.predict_run_rop(
        *read_tables(spark, data, "bha", "bha_docs", "wellbore"), updated_from
    )


def open_phase_finish_forecast(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast when each active well will finish its section, based on its progress and on completed wells."""
    windows = read_section_windows(spark, data, as_of)
    return forecast.forecast_section_finish(
        read_traces(spark, data), windows, read_table(spark, data, "well_info")
    )


def drilling_parameter_advice(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend weight on bit, rotary speed and pump rate per section and depth, evaluated on held-out wells."""
    return parameters.recommend_parameters(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )
