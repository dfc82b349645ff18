"""Multivariate anomaly detection for sensor samples within each hole section."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from boreline.functions.readings import is_clean_sample, on_bottom
from boreline.operators.joins import lookup_join
from boreline.operators.moments import Moments, compute_moments
from boreline.operators.samples import Windows, section_samples
from boreline.schemas import CHANNELS, SECTION_KEY
from boreline.sources.scratch import Snapshot

# Chi-squared critical value with seven degrees of freedom: 0.1% of Gaussian samples exceed this squared distance.
ANOMALY_THRESHOLD = 24.32

# Smallest correlation matrix eigenvalue that can be resolved numerically from sums of products.
_UNRESOLVED = 1e-7
_MAX_REFINEMENTS = 6

# A coordinate is only rounding noise if its standard deviation is within this fraction of its inputs' magnitude.
_ROUNDING_TOLERANCE = 16 * np.finfo(float).eps

# The whitening matrix is triangular: its n-th axis depends only on the first n channels.
_AXES = {axis: CHANNELS[: axis + 1] for axis in range(len(CHANNELS))}


def find_anomalies(
    traces: DataFrame, windows: Windows, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return clean on-bottom samples whose squared Mahalanobis distance exceeds ``threshold``.

    Distances are measured from the section mean. Sections with a singular covariance matrix produce no rows.
    """
    samples = section_samples(traces.where(on_bottom() & is_clean_sample()), windows)
    models = _fit_section_models(samples)
    deviations = {name: expr(f"{name} - mean_{name}") for name in CHANNELS}
    centred = lookup_join(samples, models, ["hole_section"]).withColumns(deviations)

    whitened = [
        " + ".join(f"weight_{axis}_{name} * {name}" for name in names)
        for axis, names in _AXES.items()
    ]
    score = " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
    # Wrap the score in explode() so it is evaluated once; Spark would otherwise inline it into the filter.
    scored = centred.selectExpr(
        *SECTION_KEY, "timepoint", "hole_depth", f"explode(array({score})) AS score"
    )
    return scored.where(col("score") > threshold)


def _fit_section_models(samples: DataFrame) -> Snapshot:
    """Compute moments and whitening weights for the four sections; weights are null where whitening fails."""
    section_moments = compute_moments(samples, ["hole_section"], CHANNELS)
    weights = lit(None).cast("array<array<double>>")
    for section in section_moments.frame.collect():
        is_section = col("hole_section") == section.hole_section
        whitening = _compute_whitening_matrix(
            samples.where(is_section), Moments.from_row(section, CHANNELS)
        )
        if whitening is not None:
            rows = (
                f"array({', '.join(f'{weight!r}D' for weight in row)})"
                for row in whitening.tolist()
            )
            weights = when(is_section, expr(f"array({', '.join(rows)})")).otherwise(
                weights
            )
    exprs = [
        f"weights[{axis}][{n}] AS weight_{axis}_{name}"
        for axis in _AXES
        for n, name in enumerate(_AXES[axis])
    ]
    models = section_moments.frame.withColumn("weights", weights).selectExpr(
        "* EXCEPT (weights)", *exprs
    )
    return section_moments.grown(models, row_bytes=8 * len(exprs))


def _compute_whitening_matrix(
    samples: DataFrame, moments: Moments
) -> np.ndarray | None:
    """Return the lower triangular matrix that whitens a section's centred samples, or None if none is found.

    A single large spike in two channels can make them appear perfectly collinear. In that case the moments
    are recomputed along approximately whitened axes until the residual variances distinguish a spike from
    true collinearity.
    """
    mean = moments.mean
    magnitude = np.hypot(moments.mean, moments.scale)
    whitening = np.eye(len(CHANNELS))
    for _ in range(_MAX_REFINEMENTS):
        noise = _ROUNDING_TOLERANCE * np.abs(whitening) @ magnitude
        if (
            not np.isfinite(moments.correlation).all()
            or (np.diag(moments.covariance) <= noise**2).any()
        ):
            return None
        is_well_conditioned = np.linalg.eigvalsh(moments.correlation)[0] >= _UNRESOLVED
        regularised = moments.correlation + (
            0 if is_well_conditioned else _UNRESOLVED
        ) * np.eye(len(CHANNELS))
        whitening = (
            np.tril(np.linalg.inv(np.linalg.cholesky(regularised)))
            / moments.scale
            @ whitening
        )
        if is_well_conditioned:
            return whitening
        moments = _compute_projected_moments(samples, mean, whitening)
    return None


def _compute_projected_moments(
    samples: DataFrame, origin: np.ndarray, axes: np.ndarray
) -> Moments:
    centred = [
        col(name) - centre
        for name, centre in zip(CHANNELS, origin.tolist(), strict=True)
    ]
    coordinates = [
        sum(weight * value for weight, value in zip(axis, centred, strict=True))
        for axis in axes.tolist()
    ]
    projected = samples.withColumns(dict(zip(CHANNELS, coordinates, strict=True)))
    return Moments.from_row(
        compute_moments(projected, ["hole_section"], CHANNELS).frame.first(), CHANNELS
    )
