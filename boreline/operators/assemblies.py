"""Join relational bottom-hole assembly (BHA) runs to their nested performance records."""

import json
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    expr,
    to_json,
)

from boreline.functions.readings import finite_or_null, finite_or_null_columns
from boreline.operators.joins import lookup_join
from boreline.schemas import METRIC_SECTIONS, METRIC_COLUMNS
from boreline.sources.requests import key_filter
from boreline.sources.scratch import checkpoint_snapshot

REPORT_LIMIT = 1000

# Display labels of the report: the identity columns, then the metrics that repeat per section.
_IDENTITY_LABELS = {
    "well_name": "Well Name",
    "well_uid": "Well ID",
    "bha_name": "BHA Name",
    "hole_size": "Hole Size",
    "md_start": "Start Depth (MD)",
    "md_end": "End Depth (MD)",
    "sections": "Sections Drilled",
}
_METRIC_LABELS = {
    "footage_drilled": "Footage Drilled",
    "avg_rop": "Average ROP",
    "rotating_rop": "Rotating ROP",
    "sliding_rop": "Sliding ROP",
    "effective_rop": "Effective ROP",
    "slide_percentage": "Sliding Percentage",
}
REPORT_LABELS = {
    **_IDENTITY_LABELS,
    **{
        f"{prefix}_{metric}": f"{prefix.capitalize()} {label}"
        for prefix in METRIC_SECTIONS.values()
        for metric, label in _METRIC_LABELS.items()
    },
    "overall_footage_drilled": "Total Footage Drilled",
}


def join_wellbore_bha(wellbore: DataFrame, bha: DataFrame) -> DataFrame:
    """Join each run to every wellbore row of its well."""
    return bha.join(wellbore, "well_uid").select(
        "bha_id", "hole_size", "well_name", "well_uid", "updated_at"
    )


def filter_hole_size(runs: DataFrame, low: float, high: float) -> DataFrame:
    """Keep runs with a hole size strictly between ``low`` and ``high``."""
    for bound in (low, high):
        if (
            isinstance(bound, bool)
            or not isinstance(bound, Real | Decimal)
            or math.isnan(bound)
        ):
            raise ValueError(f"a hole-size bound must be a number, got {bound!r}")
    return runs.where(
        (col("hole_size") > float(low)) & (col("hole_size") < float(high))
    )


def recency_order() -> list[Column]:
    """Return the sort order: latest wellbore update first, with the frequent ties broken by run id and well name."""
    return [
        desc_nulls_last("updated_at"),
        asc_nulls_last("bha_id"),
        asc_nulls_last("well_name"),
    ]


def get_top_recent_runs(
    wellbore: DataFrame, bha: DataFrame, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`join_wellbore_bha` in :func:`recency_order`.

    A run's top-ranked row has its well's latest update, so only the top ``limit`` runs by that update
    can qualify. Selecting them first avoids a join explosion on wells with many wellbore rows and runs.
    """
    if isinstance(limit, bool) or not isinstance(limit, Integral) or limit < 0:
        raise ValueError(f"limit must be a whole number of rows, got {limit!r}")
    latest_updates = wellbore.groupBy("well_uid").agg(
        F.max("updated_at").alias("updated_at")
    )
    by_update, by_run, by_name = recency_order()
    candidates = (
        bha.join(latest_updates, "well_uid")
        .orderBy(by_update, by_run)
        .limit(int(limit))
        .drop("updated_at")
    )
    return (
        join_wellbore_bha(wellbore, candidates)
        .orderBy(by_update, by_run, by_name)
        .limit(int(limit))
    )


def get_distinct_wells(wellbore: DataFrame, bha: DataFrame) -> DataFrame:
    """Return the distinct wells that have both a wellbore row and a run, avoiding a many-to-many join."""
    return (
        bha.select("well_uid")
        .distinct()
        .join(wellbore.select("well_uid").distinct(), "well_uid", "left_semi")
    )


def semi_join_documents(documents: DataFrame, wells: DataFrame) -> DataFrame:
    """Filter documents to the given wells before their arrays are exploded."""
    return lookup_join(
        documents,
        checkpoint_snapshot(wells).select("well_uid AS uid"),
        ["uid"],
        "left_semi",
    )


def explode_runs(documents: DataFrame) -> DataFrame:
    """Explode ``bha`` into one ``record`` per non-null element; ``record_no`` is its 1-based array position."""
    return (
        documents.selectExpr("* EXCEPT (bha)", "posexplode(bha) AS (position, record)")
        .where("record IS NOT NULL")
        .selectExpr("* EXCEPT (position)", "position + 1 AS record_no")
    )


def explode_fields(documents: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Explode ``bha`` into ``uid``, ``record_no`` and the fields in ``paths`` (column name to field path).

    Unlike :func:`explode_runs`, this reads only those fields from storage, but a null element
    produces a row of nulls.
    """
    arrays = documents.selectExpr(
        "uid", *(f"bha.{path} AS {name}" for name, path in paths.items())
    )
    zipped = arrays.selectExpr(
        "uid", f"posexplode(arrays_zip({', '.join(paths)})) AS (position, fields)"
    )
    return zipped.selectExpr("uid", "position + 1 AS record_no", "fields.*")


def record_identity() -> list[Column]:
    """Return a run record's id, name and depths, aliased to the project's column names."""
    return [
        expr("record._id AS bha_id"),
        expr("record.name AS bha_name"),
        finite_or_null("record.mdStart").alias("md_start"),
        finite_or_null("record.mdEnd").alias("md_end"),
    ]


def record_metrics(section: str = "all", prefix: str = "") -> list[Column]:
    """Return a run record's six metric columns for one section; missing values are null."""
    return [
        finite_or_null(f"record.{key}.section.`{section}`").alias(prefix + name)
        for key, name in METRIC_COLUMNS.items()
    ]


def flatten_metrics(records: DataFrame) -> DataFrame:
    """Flatten ``record`` into its identity columns, its sections and 30 ``<section>_<metric>`` columns."""
    paths = {
        f"{prefix}_{name}": f"record.{key}.section.`{section}`"
        for section, prefix in METRIC_SECTIONS.items()
        for key, name in METRIC_COLUMNS.items()
    }
    # Flattening and cleaning in one projection would generate a method too long for the JIT compiler.
    inline_expr = expr(
        f"inline(array(struct({', '.join(f'{path} AS {name}' for name, path in paths.items())})))"
    )
    flattened = records.select(
        "*", *record_identity(), "record.sections", inline_expr
    ).drop("record")
    return flattened.withColumns(finite_or_null_columns(paths))


def section_metrics(
    documents: DataFrame, metrics: Sequence[str] = tuple(METRIC_COLUMNS.values())
) -> DataFrame:
    """Unpivot to one row per run record and ``hole_section``, dropping rows where all ``metrics`` are null."""
    source_keys = {name: key for key, name in METRIC_COLUMNS.items()}
    paths, stack_args = {"bha_id": "_id"}, []
    for section in METRIC_SECTIONS:
        section_paths = {
            f"{section}_{name}": f"{source_keys[name]}.section.`{section}`"
            for name in metrics
        }
        paths |= section_paths
        stack_args += [f"'{section}'", *section_paths]
    stack_expr = f"stack({len(METRIC_SECTIONS)}, {', '.join(stack_args)}) AS (hole_section, {', '.join(metrics)})"
    unpivoted = explode_fields(documents, paths).selectExpr(
        "uid", "record_no", "bha_id", stack_expr
    )
    return unpivoted.withColumns(finite_or_null_columns(metrics)).where(
        coalesce(*metrics).isNotNull()
    )


def join_bha_performance(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Join runs to flattened records on run id only, regardless of which well a record belongs to."""
    return records.join(runs, "bha_id")


def run_performance(
    wellbore: DataFrame, bha: DataFrame, documents: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return ``bha_id``, ``updated_at`` and the report columns for all runs or those from :func:`get_top_recent_runs`.

    Only documents for the runs' wells are searched. With a limit, that well filter is pushed down to
    the source. Duplicate records fan out in the join.
    """
    if limit is None:
        runs = join_wellbore_bha(wellbore, bha)
        well_docs = semi_join_documents(documents, get_distinct_wells(wellbore, bha))
    else:
        latest = checkpoint_snapshot(
            get_top_recent_runs(wellbore, bha, limit),
            wells=to_json(collect_set("well_uid")),
        )
        runs = latest.for_join()
        well_docs = documents.where(
            key_filter("uid", json.loads(latest.measures["wells"]))
        )
    records = flatten_metrics(explode_runs(well_docs))
    matched = join_bha_performance(runs, records).withColumn(
        "hole_size", finite_or_null("hole_size")
    )
    return matched.select("bha_id", "updated_at", *REPORT_LABELS)


def build_bha_report(
    wellbore: DataFrame,
    bha: DataFrame,
    documents: DataFrame,
    low: float,
    high: float,
    limit: int | None = REPORT_LIMIT,
) -> DataFrame:
    """Build the 37-column performance report for the latest runs in a hole-size range.

    The limit applies before records are joined, so the report can have fewer rows. ``None`` disables it.
    """
    return run_performance(
        wellbore, filter_hole_size(bha, low, high), documents, limit
    ).drop("bha_id", "updated_at")


def with_report_labels(report: DataFrame) -> DataFrame:
    """Rename the report's columns to their display labels."""
    return report.withColumnsRenamed(REPORT_LABELS)
