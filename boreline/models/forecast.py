"""Finish time forecasts for sections currently being drilled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from boreline.functions.clock import interval_to_hours, period_start
from boreline.functions.readings import is_valid_reading
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.samples import Windows, section_samples
from boreline.schemas import SECTION_KEY, WELL
from boreline.sources.scratch import checkpoint_snapshot


def forecast_section_finish(
    traces: DataFrame, windows: Windows, catalog: DataFrame
) -> DataFrame:
    """Forecast when each active well will finish its current section.

    ``windows`` are section windows, with open ones ending at the forecast's as-of time. A well is
    active if its latest section is open and its rig has not been released; other open sections
    are just missing an end date. The forecast starts from the as-of time, and its ``basis`` is:

    * ``footage``: the distance left to reach the section's median footage, at a weighted average of the
      fleet's median rate and the well's own. The well's weight increases with its progress.
    * ``duration``: the remainder of the median duration, for a well without usable samples.
    * ``unknown``: no well has finished this section yet.

    A section that has exceeded the median is expected to need another 10% of it. One that has taken over
    three times the median duration is flagged ``is_overdue``, and is probably also missing an end date.
    """
    sections = checkpoint_snapshot(_with_progress(traces, windows)).frame
    active_sections = (
        sections.where("is_open AND is_latest")
        .join(catalog.select(WELL, "rig_release"), WELL)
        .where("rig_release IS NULL OR rig_release > end_ts")
        .join(
            _compute_section_medians(sections.where("NOT is_open")),
            "hole_section",
            "left",
        )
    )
    progress = "least(footage / usual_footage, 1)"
    weighted_pace = f"{progress} * pace + (1 - {progress}) * usual_pace"
    estimates = active_sections.selectExpr(
        "*",
        f"greatest(usual_footage - footage, usual_footage / 10) / ({weighted_pace}) AS by_footage",
        "greatest(usual_hours - hours, usual_hours / 10) AS by_duration",
    )
    return estimates.withColumn(
        "remaining_hours", coalesce("by_footage", "by_duration")
    ).selectExpr(
        *SECTION_KEY,
        "start_ts",
        "hours AS hours_so_far",
        "footage AS footage_so_far",
        "usual_footage",
        "CASE WHEN by_footage > 0 THEN 'footage' WHEN by_duration > 0 THEN 'duration' ELSE 'unknown' END AS basis",
        "coalesce(hours > 3 * usual_hours, false) AS is_overdue",
        "remaining_hours",
        "try_add(end_ts, try_multiply(INTERVAL 1 MINUTE, rint(60 * remaining_hours))) AS forecast_end_ts",
    )


def _with_progress(traces: DataFrame, windows: Windows) -> DataFrame:
    """Add ``hours`` to each window, plus ``pace`` and ``footage`` where samples span at least half of it.

    Depths are averaged per hour first to reduce the effect of individual bad readings.
    """
    windows = checkpoint_snapshot(windows)
    midpoint = expr(
        "min(timepoint) + (max(timepoint) - min(timepoint)) / 2 AS midpoint"
    )
    sampled_progress = (
        section_samples(traces.where(is_valid_reading("hole_depth")), windows)
        .withColumn("hour", period_start("timepoint", "1 hour"))
        .groupBy(*SECTION_KEY, "hour")
        .agg(expr("avg(hole_depth) AS depth"), midpoint)
        .groupBy(*SECTION_KEY)
        .agg(
            interval_to_hours(expr("max(midpoint) - min(midpoint)")).alias(
                "sampled_hours"
            ),
            expr("max_by(depth, hour) - min_by(depth, hour) AS sampled_feet"),
        )
    )
    is_latest = col("start_ts") == F.max("start_ts").over(Window.partitionBy(WELL))
    pace = expr(
        "if(sampled_hours >= hours / 2 AND sampled_feet > 0, sampled_feet / sampled_hours, NULL)"
    )
    return (
        windows.frame.withColumns(
            {
                "is_latest": is_latest,
                "hours": interval_to_hours(expr("end_ts - start_ts")),
            }
        )
        .where("hours > 0")
        .join(sampled_progress, list(SECTION_KEY), "left")
        .withColumns({"pace": pace, "footage": pace * col("hours")})
    )


def _compute_section_medians(finished_sections: DataFrame) -> DataFrame:
    """Compute the medians ``usual_hours``, ``usual_footage`` and ``usual_pace`` for each hole section."""
    metrics = ["hours", "footage", "pace"]
    values = finished_sections.unpivot(
        "hole_section", metrics, "measure", "value"
    ).where("value IS NOT NULL")
    medians = aggregate_with_percentiles(
        values, ["hole_section", "measure"], "value", {"median": 0.5}
    )
    return medians.groupBy("hole_section").agg(
        *(
            expr(f"max(if(measure = '{name}', median, NULL)) AS usual_{name}")
            for name in metrics
        )
    )
