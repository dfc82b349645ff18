"""Extract the data an analysis needs from the source systems, reading as little as possible from each."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from boreline.jobs.concurrency import run_concurrently
from boreline.modes import get_modes_by_name
from boreline.operators.assemblies import filter_hole_size
from boreline.operators.joins import lookup_join
from boreline.operators.phases import (
    DRILL_ACTIVITY_CODE,
    ORIGINAL_DRILLING,
    PhaseRecords,
    phase_windows,
)
from boreline.operators.samples import (
    filter_wells,
    join_traces_to_windows,
    prune_to_windows,
)
from boreline.schemas import WELL
from boreline.sources.parquet import overwrite_table
from boreline.sources.requests import KEYS_PER_REQUEST, batched, iter_key_filters
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation, Source, read_table, resolve_source

WELLS_PER_REQUEST = 100
REQUESTS_PER_JOB = 32

# File sources have no index, so each request may be a full scan. Above this many requests, use one scan and a join.
MAX_FILE_REQUESTS = 8


def extract_tables(
    spark: SparkSession,
    sources: DataLocation,
    output_dir: str,
    modes: Iterable[str] = ("int", "cl"),
    well_ids: Sequence[int] | None = None,
    hole_sizes: tuple[float, float] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write ``<table>.parquet`` under ``output_dir`` and return each table's ``row_count``.

    The extract yields the same profiles and footage as the sources for the given modes and wells,
    and the same assembly report for the given hole sizes. Each request is filtered by the results
    of earlier requests.
    """
    selected_modes = get_modes_by_name(modes)
    extracted = {}
    selected_wells = filter_wells(read_table(spark, sources, "well_info"), well_ids)
    runs = read_table(spark, sources, "bha")
    if hole_sizes is not None:
        runs = filter_hole_size(runs, *hole_sizes)

    def write_extract(table: str, df: DataFrame) -> DataFrame:
        extracted[table] = overwrite_table(df, f"{output_dir}/{table}.parquet")
        return extracted[table]

    def extract_by_keys(
        table: str, key_col: str, keys_df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        df = read_table(spark, sources, table).where(condition)
        chunks = _fetch_rows_by_keys(
            df, resolve_source(sources, table), key_col, keys_df
        )
        extracted[table] = _write_chunks(df, chunks, f"{output_dir}/{table}.parquet")
        return extracted[table]

    def extract_warehouse_tables() -> None:
        catalog = write_extract("well_info", selected_wells)
        header = extract_by_keys("well_header", "wellida", catalog.select("api"))
        job = extract_by_keys(
            "well_job",
            "idwell",
            header.select("idwell"),
            col("jobtyp") == ORIGINAL_DRILLING,
        )
        sections = [section for mode in selected_modes for section in mode.sections]
        is_drilling_phase = (
            col("code1").isin(sections)
            & (col("code2") == DRILL_ACTIVITY_CODE)
            & (col("code3") == DRILL_ACTIVITY_CODE)
        )
        phase = extract_by_keys(
            "job_phase", "idrecparent", job.select("idrec"), is_drilling_phase
        )
        windows = phase_windows(
            PhaseRecords.from_tables(catalog, header, job, phase), selected_modes, as_of
        )
        traces = read_table(spark, sources, "traces")
        chunks = _fetch_samples_in_windows(
            traces, resolve_source(sources, "traces"), windows
        )
        extracted["traces"] = _write_chunks(
            traces, chunks, f"{output_dir}/traces.parquet"
        )

    def extract_equipment_tables() -> None:
        wellbore = extract_by_keys(
            "wellbore", "well_uid", write_extract("bha", runs).select("well_uid")
        )
        extract_by_keys("bha_docs", "uid", wellbore.select("well_uid"))

    run_concurrently(spark, extract_warehouse_tables, extract_equipment_tables)
    counts = (
        df.selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table, df in extracted.items()
    )
    return reduce(DataFrame.union, counts)


def build_sample_predicates(windows: DataFrame) -> Iterator[Column]:
    """Yield disjoint predicates that together select the samples within each well's time windows."""
    spans = expr("collect_list(struct(string(start_ts), string(end_ts))) AS spans")
    wells = (
        windows.where("start_ts < end_ts")
        .groupBy(WELL)
        .agg(spans)
        .orderBy(WELL)
        .toLocalIterator()
    )
    for batch in batched(wells, WELLS_PER_REQUEST):
        starts, ends = zip(*(span for row in batch for span in row.spans), strict=True)
        range_predicate = f"{WELL} BETWEEN {batch[0][WELL]} AND {batch[-1][WELL]} AND {_time_range_predicate(min(starts), max(ends))}"
        exact_predicate = " OR ".join(
            f"{WELL} = {row[WELL]} AND {_time_range_predicate(*span)}"
            for row in batch
            for span in row.spans
        )
        yield expr(f"{range_predicate} AND ({exact_predicate})")


def _time_range_predicate(start: str, end: str) -> str:
    return f"timepoint > TIMESTAMP_NTZ'{start}' AND timepoint < TIMESTAMP_NTZ'{end}'"


def _should_push_down(source: Source, request_count: float) -> bool:
    return not source.is_files or request_count <= MAX_FILE_REQUESTS


def _fetch_rows_by_keys(
    df: DataFrame, source: Source, key_col: str, keys_df: DataFrame
) -> Iterable[DataFrame]:
    """Return the rows of ``df`` whose ``key_col`` value is in ``keys_df``, as disjoint chunks."""
    keys = checkpoint_snapshot(
        keys_df.toDF(key_col).dropna().distinct(),
        least=F.min(key_col),
        greatest=F.max(key_col),
    )
    if _should_push_down(source, keys.row_count / KEYS_PER_REQUEST):
        return map(df.where, iter_key_filters(key_col, keys.frame))
    in_range = df.where(
        col(key_col).between(keys.measures["least"], keys.measures["greatest"])
    )
    return [lookup_join(in_range, keys, [key_col], "left_semi").select(*df.columns)]


def _fetch_samples_in_windows(
    traces: DataFrame, source: Source, windows: DataFrame
) -> Iterable[DataFrame]:
    """Return the samples of ``traces`` that fall within any window, as disjoint chunks."""
    preceding_window = (
        Window.partitionBy(WELL)
        .orderBy("start_ts", "end_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = windows.where("start_ts < end_ts").select(WELL, "start_ts", "end_ts")
    in_range, windows_snapshot = prune_to_windows(
        traces, spans.withColumn("taken_until", F.max("end_ts").over(preceding_window))
    )
    if _should_push_down(source, windows_snapshot.row_count / WELLS_PER_REQUEST):
        return map(traces.where, build_sample_predicates(windows_snapshot.frame))
    # Where windows overlap, assign each sample to the one that starts first to avoid duplicates.
    in_window = join_traces_to_windows(
        in_range, windows_snapshot, [WELL, "taken_until"]
    )
    return [
        in_window.where("taken_until IS NULL OR timepoint >= taken_until").select(
            *traces.columns
        )
    ]


def _write_chunks(df: DataFrame, chunks: Iterable[DataFrame], path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the given chunks of ``df``, fetching several in parallel."""
    df.limit(0).write.parquet(path, mode="overwrite")
    for batch in batched(chunks, REQUESTS_PER_JOB):
        reduce(DataFrame.union, batch).write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
