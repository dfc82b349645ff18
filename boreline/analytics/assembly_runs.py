"""Rankings, benchmarks and sequences of bottom-hole assembly (BHA) runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from boreline.functions.readings import is_above, is_finite
from boreline.operators.assemblies import (
    REPORT_LIMIT,
    explode_fields,
    filter_hole_size,
    recency_order,
    section_metrics,
    semi_join_documents,
    get_top_recent_runs,
)
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.ranking import first_per_group, top_per_group
from boreline.operators.series import aggregate_preceding, slice_series
from boreline.sources.scratch import checkpoint_snapshot


def get_recent_runs(
    wellbore: DataFrame,
    bha: DataFrame,
    documents: DataFrame,
    min_size: float,
    max_size: float,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Return the report's most recent runs in a hole size range, with the record count of each."""
    recent_runs = get_top_recent_runs(
        wellbore, filter_hole_size(bha, min_size, max_size), limit
    )
    runs = checkpoint_snapshot(
        recent_runs.withColumn(
            "place", row_number().over(Window.orderBy(*recency_order()))
        )
    )
    records = explode_fields(semi_join_documents(documents, runs), {"bha_id": "_id"})
    counts = (
        records.join(runs.for_join(), "bha_id", "left_semi")
        .groupBy("bha_id")
        .agg(count("*").alias("records"))
    )
    return runs.frame.join(counts, "bha_id", "left").selectExpr(
        "place",
        "bha_id",
        "hole_size",
        "well_name",
        "well_uid",
        "updated_at",
        "coalesce(records, 0) AS record_count",
    )


def get_metrics_with_hole_size(
    bha: DataFrame, documents: DataFrame, *metrics: str
) -> DataFrame:
    """Return ``metrics`` per record and section, joined to BHA runs with a positive hole size."""
    return section_metrics(documents, metrics).join(
        bha.where(is_above(0, "hole_size")), "bha_id"
    )


def compute_hole_size_benchmark(bha: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute footage, pooled and percentile ROP, and slide percentage per hole size and section."""
    metrics = ("footage_drilled", "avg_rop", "slide_percentage")
    drilled = get_metrics_with_hole_size(bha, documents, *metrics).where(
        "footage_drilled > 0 AND avg_rop > 0"
    )
    benchmark = aggregate_with_percentiles(
        checkpoint_snapshot(
            drilled.select("hole_size", "hole_section", "well_uid", *metrics)
        ).frame,
        ["hole_size", "hole_section"],
        "avg_rop",
        {"median_rop": 0.5, "p90_rop": 0.9},
        expr("count(*) AS record_count"),
        expr("count(DISTINCT well_uid) AS well_count"),
        expr("sum(footage_drilled) AS total_footage"),
        expr(
            "try_divide(sum(footage_drilled), sum(footage_drilled / avg_rop)) AS pooled_rop"
        ),
        expr("sum(slide_percentage * footage_drilled) AS slide_total"),
        expr(
            "sum(if(slide_percentage IS NULL, NULL, footage_drilled)) AS slide_weight"
        ),
    )
    slide_percentage = "slide_total / slide_weight AS slide_percentage"
    return benchmark.selectExpr(
        "* EXCEPT (slide_total, slide_weight)", slide_percentage
    )


def get_top_runs(
    bha: DataFrame, documents: DataFrame, wellbore: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top runs by effective ROP per hole size and section, with each well's latest name."""
    runs = (
        get_metrics_with_hole_size(bha, documents, "effective_rop")
        .where("effective_rop > 0")
        .groupBy("hole_size", "hole_section", "bha_id", "well_uid")
        .agg(F.max("effective_rop").alias("effective_rop"))
    )
    top_runs = top_per_group(
        runs, ["hole_size", "hole_section"], [desc("effective_rop"), "bha_id"], top_n
    )
    latest_first = [desc_nulls_last("updated_at"), asc_nulls_last("well_name")]
    return top_runs.join(
        first_per_group(wellbore, ["well_uid"], latest_first), "well_uid", "left"
    ).select(
        "hole_size",
        "hole_section",
        "place",
        "bha_id",
        "effective_rop",
        "well_uid",
        "well_name",
    )


def get_run_depths(documents: DataFrame) -> DataFrame:
    """Return distinct ``(uid, bha_id, md_start, md_end)`` rows with finite depths and no nulls."""
    records = explode_fields(
        documents, {"bha_id": "_id", "md_start": "mdStart", "md_end": "mdEnd"}
    )
    return (
        records.where(is_finite("md_start", "md_end"))
        .drop("record_no")
        .dropna()
        .distinct()
    )


def build_run_sequence(documents: DataFrame) -> DataFrame:
    """Number each well's runs by depth. ``gap_ft`` is unreported footage, or an overlap if negative."""
    runs = checkpoint_snapshot(
        get_run_depths(documents).where("md_start < md_end")
    ).frame
    order_by = ["md_start", "md_end", "bha_id"]
    depth_bucket = expr("floor(md_start / 10000)")
    slices = slice_series(
        runs,
        ["uid"],
        order_by,
        depth_bucket,
        earlier_end=aggregate_preceding("max", "md_end"),
    ).slices()
    return slices.rows.select(
        "uid",
        slices.position.cast("int").alias("run_no"),
        "bha_id",
        "md_start",
        "md_end",
        col("series_rows").alias("run_count"),
        expr(
            f"md_start - greatest(max(md_end) {slices.earlier}, earlier_end) AS gap_ft"
        ),
    )
