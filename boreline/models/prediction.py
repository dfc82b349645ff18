"""ROP prediction and rig state classification.

Each model is fitted from sufficient statistics aggregated over all its training
rows, and is applied as a plain column expression.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from boreline.analytics.assembly_runs import get_metrics_with_hole_size
from boreline.functions.clock import timestamp_ntz_lit
from boreline.functions.readings import (
    activity,
    is_above,
    is_clean_sample,
    is_finite,
    on_bottom,
    finite_or_null_columns,
)
from boreline.operators.joins import lookup_join
from boreline.operators.moments import Moments, compute_moments
from boreline.operators.series import build_sample_series
from boreline.schemas import CHANNELS, SENSORS, WELL
from boreline.sources.scratch import checkpoint_snapshot


def fit_rop(training: DataFrame) -> Column:
    """Fit a power law for ``rop`` on depth and the other channels, and return the prediction column.

    Predictions are clamped to the range seen in training, and are null if the training set is empty.
    """
    features = [name for name in SENSORS if name != "rop"]
    columns = [*features, "rop"]
    log_values = training.selectExpr(
        *(f"{_log_transform(name)} AS {name}" for name in features), "ln(rop) AS rop"
    )
    moments_row = compute_moments(
        log_values.withColumn("model", lit(0)), ["model"], columns
    ).frame.first()
    if moments_row is None:
        return lit(None).cast("double")
    moments = Moments.from_row(moments_row, columns)
    scaled_weights, *_ = np.linalg.lstsq(
        moments.correlation[:-1, :-1], moments.correlation[:-1, -1], rcond=1e-9
    )
    weights = scaled_weights * moments.scale[-1] / moments.scale[:-1]
    terms = zip(
        map(_log_transform, features),
        weights.tolist(),
        moments.mean[:-1].tolist(),
        strict=True,
    )
    offset = expr(
        " + ".join(
            f"{weight!r}D * ({value} - {mean!r}D)" for value, weight, mean in terms
        )
    )
    mean, low, high = (
        lit(float(stat[-1])) for stat in (moments.mean, moments.low, moments.high)
    )
    return exp(greatest(low, least(high, mean + offset)))


def predict_rop(traces: DataFrame, train_before: datetime) -> DataFrame:
    """Train an ROP model on clean drilling samples before ``train_before`` and score the remaining ones."""
    samples = traces.where(on_bottom() & is_clean_sample() & is_above(0, "rop")).select(
        WELL, "timepoint", *SENSORS
    )
    is_training = col("timepoint") < timestamp_ntz_lit(train_before)
    prediction = fit_rop(samples.where(is_training))
    numbered = build_sample_series(samples.where(~is_training), [WELL]).numbered(
        "sample_no"
    )
    return numbered.select(
        WELL, "sample_no", "timepoint", "rop", prediction.alias("predicted_rop")
    )


def fit_activity(training: DataFrame, channels: Sequence[str] = CHANNELS) -> Column:
    """Fit Gaussian naive Bayes for ``activity`` and return the prediction column, null without training rows.

    Class priors are uniform, so the minority class, sliding, is detected as reliably as rotating.
    """
    class_stats = (
        training.groupBy("activity")
        .agg(
            expr(
                f"array({', '.join(f'avg({_log_transform(name)})' for name in channels)}) AS means"
            ),
            expr(
                f"array({', '.join(f'var_pop({_log_transform(name)})' for name in channels)}) AS variances"
            ),
        )
        .collect()
    )
    if not class_stats:
        return lit(None).cast("string")
    means = np.array([row.means for row in class_stats])
    variances = np.array([row.variances for row in class_stats])
    # Some channels are exactly zero in some states; variance smoothing stops one outlier from ruling out a class.
    variances += 1e-3 * (means.var(axis=0) + variances.mean(axis=0)) + 1e-9
    class_losses = []
    for row, mean, variance in zip(
        class_stats, means.tolist(), variances.tolist(), strict=True
    ):
        terms = zip(map(_log_transform, channels), mean, variance, strict=True)
        loss = " + ".join(
            f"pow({value} - ({mu!r}D), 2) / {var!r}D + ln({var!r}D)"
            for value, mu, var in terms
        )
        class_losses.append(
            struct(expr(loss).alias("misfit"), lit(row.activity).alias("activity"))
        )
    return array_min(array(*class_losses))["activity"]


def classify_rig_state(traces: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled clean samples before ``train_before`` and classify the rest as rotating, sliding or other."""
    raw_label = activity()
    label = when(
        is_finite("rsup", "rsub"),
        when(raw_label.isin("rotating", "sliding"), raw_label).otherwise("other"),
    )
    samples = (
        traces.where(is_clean_sample()).drop("loaded_at").withColumn("activity", label)
    )
    is_training = col("activity").isNotNull() & (
        col("timepoint") < timestamp_ntz_lit(train_before)
    )
    prediction = fit_activity(samples.where(is_training))
    inference_samples = samples.where(~is_training).withColumns(
        finite_or_null_columns(["rsup", "rsub"])
    )
    numbered = build_sample_series(inference_samples, [WELL]).numbered("sample_no")
    return numbered.select(
        WELL,
        "sample_no",
        "timepoint",
        "activity",
        prediction.alias("predicted_activity"),
    )


def predict_run_rop(
    bha: DataFrame,
    documents: DataFrame,
    wellbore: DataFrame,
    updated_from: datetime,
    prior_runs: float = 10.0,
) -> DataFrame:
    """Predict effective ROP per run and section for wells updated since ``updated_from``, training on the others.

    The prediction is the geometric mean ROP for the same section and hole size, shrunk towards the
    section mean with a prior weight of ``prior_runs`` runs. Unseen sections fall back to the overall mean.
    """
    recent = wellbore.where(
        col("updated_at") >= timestamp_ntz_lit(updated_from)
    ).selectExpr("well_uid", "true AS is_recent")
    runs = lookup_join(bha, recent.distinct(), ["well_uid"], "left")
    examples = checkpoint_snapshot(
        get_metrics_with_hole_size(runs, documents, "effective_rop")
        .where("effective_rop > 0 AND hole_section <> 'all'")
        .groupBy("bha_id", "hole_section", "hole_size", "is_recent")
        .agg(avg("effective_rop").alias("effective_rop")),
        overall=expr("avg(if(is_recent, NULL, ln(effective_rop)))"),
    )
    training = examples.frame.where("is_recent IS NULL").groupBy(
        "hole_section", "hole_size"
    )
    by_size = checkpoint_snapshot(
        training.agg(expr("sum(ln(effective_rop)) AS total"), expr("count(*) AS runs"))
    )
    by_section = by_size.frame.groupBy("hole_section").agg(
        expr("sum(total) / sum(runs) AS section_level")
    )
    held_out = lookup_join(
        examples.frame.where("is_recent"), by_section, ["hole_section"], "left"
    )

    shrunk_mean = (col("total") + prior_runs * col("section_level")) / (
        col("runs") + prior_runs
    )
    prediction = exp(
        coalesce(shrunk_mean, "section_level", lit(examples.measures["overall"]))
    )
    return lookup_join(held_out, by_size, ["hole_section", "hole_size"], "left").select(
        "bha_id",
        "hole_section",
        "hole_size",
        "effective_rop",
        prediction.alias("predicted_rop"),
    )


def _log_transform(name: str) -> str:
    """Return SQL for a log transform that handles the zero and slightly negative readings of an idle sensor."""
    return f"log1p(greatest({name}, 0D))"
