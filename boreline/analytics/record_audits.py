"""Data quality checks and cross-system reconciliation for manually entered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, count, explode, lit, when

from boreline.functions.identifiers import normalize_api_number, normalize_well_name
from boreline.operators.assemblies import (
    explode_fields,
    explode_runs,
    record_identity,
    record_metrics,
)
from boreline.operators.components import connected_components
from boreline.operators.joins import lookup_join, shuffle_join
from boreline.operators.series import (
    aggregate_following,
    aggregate_preceding,
    slice_series,
)
from boreline.schemas import WELL
from boreline.sources.scratch import checkpoint_snapshot, write_snapshot

# Maps each issue to the SQL predicate that detects it from a run record's overall metrics.
RECORD_ISSUES = {
    "no_id": "bha_id IS NULL",
    "bad_depths": "(md_start < md_end) IS NOT TRUE",
    "footage_mismatch": "md_start < md_end AND abs(footage_drilled - (md_end - md_start)) > 2",
    "bad_rop": "(avg_rop > 0) IS NOT TRUE",
    "bad_slide": "slide_percentage NOT BETWEEN 0 AND 100",
    "no_sections": "sections IS NULL OR size(sections) = 0",
}


def audit_run_records(documents: DataFrame) -> DataFrame:
    """Validate run records against :data:`RECORD_ISSUES`, returning one row per record and issue found."""
    fields = ("record.sections", *record_identity(), *record_metrics())
    records = explode_runs(documents).select("uid", "record_no", *fields)
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in RECORD_ISSUES.items()
    )
    issues = records.selectExpr(
        "uid", "record_no", "bha_id", f"explode(array({issue_exprs})) AS issue"
    )
    return issues.where("issue IS NOT NULL")


def reconcile_runs(bha: DataFrame, documents: DataFrame) -> DataFrame:
    """Reconcile run IDs between both sources, flagging missing, misfiled and duplicate records."""
    record_counts = (
        explode_fields(documents, {"bha_id": "_id"})
        .groupBy("bha_id", "uid")
        .agg(count("*").alias("records"))
        .where("bha_id IS NOT NULL")
    )
    outcome = """CASE WHEN has_run IS NULL THEN 'no_run'
                      WHEN record_count = 0 THEN 'no_record'
                      WHEN foreign_count > 0 THEN 'misfiled'
                      WHEN record_count > 1 THEN 'repeated'
                      ELSE 'ok' END AS outcome"""
    # Both joins match at most one row per run, so an ID that appears in many documents causes no fan-out.
    counts_by_well = record_counts.selectExpr(
        "bha_id", "uid AS well_uid", "records AS own_records"
    )
    total_counts = record_counts.groupBy("bha_id").agg(
        F.sum("records").alias("records")
    )
    return (
        bha.selectExpr("bha_id", "well_uid", "true AS has_run")
        .join(counts_by_well, ["bha_id", "well_uid"], "left")
        .join(total_counts, "bha_id", "full")
        .withColumn("record_count", F.expr("coalesce(records, 0)"))
        .withColumn("foreign_count", F.expr("record_count - coalesce(own_records, 0)"))
        .selectExpr("bha_id", "well_uid", "record_count", "foreign_count", outcome)
    )


def reconcile_catalog(
    catalog: DataFrame, header: DataFrame, traces: DataFrame
) -> DataFrame:
    """Return the match status of each API well number in the catalog or the operations records."""
    sample_counts = traces.groupBy(WELL).agg(count("*").alias("samples"))
    api_records = (
        catalog.join(sample_counts, WELL, "left")
        .selectExpr("api", "true AS in_catalog", "coalesce(samples, 0) AS samples")
        .union(header.selectExpr("wellida", "false", "0L"))
    )
    api_counts = (
        api_records.where("api IS NOT NULL")
        .groupBy("api")
        .agg(
            F.expr("count_if(in_catalog) AS catalog_wells"),
            F.expr("count_if(NOT in_catalog) AS header_wells"),
            F.expr("sum(samples) AS sample_count"),
        )
    )
    api_counts = checkpoint_snapshot(
        api_counts.withColumn("key", normalize_api_number("api"))
    ).frame
    key_matches = api_counts.groupBy("key").agg(
        F.expr("max(catalog_wells) > 0 AND max(header_wells) > 0 AS on_both_sides")
    )
    outcome = """CASE WHEN catalog_wells = 1 AND header_wells = 1 THEN 'matched'
                      WHEN catalog_wells > 0 AND header_wells > 0 THEN 'ambiguous'
                      WHEN on_both_sides THEN 'format_mismatch'
                      WHEN header_wells = 0 THEN 'catalog_only'
                      ELSE 'header_only' END AS outcome"""
    joined = lookup_join(api_counts, key_matches, ["key"], "left")
    return joined.selectExpr(
        "api", "catalog_wells", "header_wells", "sample_count", outcome
    )


def audit_phases(phase: DataFrame, job: DataFrame) -> DataFrame:
    """Count the phases per job that are duplicated, missing a timestamp, reversed or overlapping.

    With phases sorted by start time, a phase overlaps if an earlier one ends after it starts or the
    next one starts before it ends. This avoids a pairwise self-join.
    """
    deduplicated = (
        phase.where("idrecparent IS NOT NULL")
        .groupBy(*phase.columns)
        .agg(count("*").alias("copies"))
    )
    intervals = deduplicated.selectExpr(
        "idrecparent",
        "dttmstartactual AS start_ts",
        "dttmendactual AS end_ts",
        "copies",
    )
    valid_start, valid_end = (
        f"if(start_ts < end_ts, {column}, NULL)" for column in ("start_ts", "end_ts")
    )
    slices = slice_series(
        checkpoint_snapshot(intervals).frame,
        ["idrecparent"],
        ["start_ts", "end_ts"],
        F.expr("coalesce(year(start_ts), -1000000)"),
        earlier_end=aggregate_preceding("max", valid_end),
        later_start=aggregate_following("min", valid_start),
    ).slices()
    adjacent_bounds = {
        "earlier_end": F.expr(
            f"greatest(max({valid_end}) {slices.earlier}, earlier_end)"
        ),
        "later_start": F.expr(
            f"coalesce(lead({valid_start}) IGNORE NULLS {slices.over}, later_start)"
        ),
    }
    count_exprs = {
        "row_count": "sum(copies)",
        "phase_count": "count(*)",
        "no_start_count": "count_if(start_ts IS NULL)",
        "no_end_count": "count_if(end_ts IS NULL)",
        "reversed_count": "count_if(end_ts < start_ts)",
        "overlap_count": "count_if(start_ts < end_ts AND (earlier_end > start_ts OR later_start < end_ts))",
    }
    return (
        slices.rows.withColumns(adjacent_bounds)
        .groupBy("idrecparent")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .join(job, F.expr("idrecparent = idrec"), "left")
        .selectExpr("idrecparent", "idrec IS NOT NULL AS job_known", *count_exprs)
    )


def cluster_well_identities(
    catalog: DataFrame, header: DataFrame, wellbore: DataFrame
) -> DataFrame:
    """Cluster records from the three systems into connected components by shared API number or well name.

    Names without a digit, such as ``TBD``, are treated as placeholders and are not used for matching.
    """
    records = (
        catalog.selectExpr(
            "'catalog' AS origin", f"string({WELL}) AS record_id", "api", "well_name"
        )
        .union(header.selectExpr("'operations'", "idwell", "wellida", "wellname"))
        .union(
            wellbore.where("well_uid IS NOT NULL").selectExpr(
                "'equipment'", "well_uid", "NULL", "well_name"
            )
        )
    )
    name = normalize_well_name("well_name")
    match_keys = array(
        concat(lit("api:"), normalize_api_number("api")),
        when(name.rlike("[0-9]"), concat(lit("name:"), name)),
    )
    nodes = records.withColumn("node", concat_ws(":", "origin", "record_id"))

    # Link each record to one representative node per key to avoid generating all pairwise edges.
    node_keys = nodes.select("node", explode(match_keys).alias("key")).where(
        "key IS NOT NULL"
    )
    edges = shuffle_join(
        node_keys, node_keys.groupBy("key").agg(F.min("node").alias("other")), ["key"]
    ).select("node", "other")
    members = write_snapshot(
        connected_components(
            nodes.select("origin", "record_id", "node").distinct(), edges
        )
    )
    clusters = members.frame.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    labelled = shuffle_join(
        members.frame, clusters, ["component"], row_count=members.row_count
    )
    return labelled.select("origin", "record_id", "cluster_id", "cluster_size")
