"""Load and merge jobs. Each writes its tables and returns a result based on the written data."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boreline.functions.clock import timestamp_ntz_lit
from boreline.jobs import sample_loads
from boreline.jobs.document_loads import DocumentStore, load_documents
from boreline.jobs.extract import extract_tables
from boreline.plans.common import AS_OF, HOLE_SIZES, resolve_output_folder, read_traces
from boreline.sources.tables import DataLocation, read_table, read_tables
from boreline.sources.versioned import VersionedTable, partition_by_wells_and_period


def live_source_extract(
    spark: SparkSession,
    data: DataLocation,
    modes: tuple[str, ...] = ("int", "cl"),
    well_ids: list[int] | None = None,
    hole_sizes: tuple[float, float] | None = HOLE_SIZES,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Extract the selected wells, time ranges and runs to Parquet, and return the row count per table."""
    return extract_tables(
        spark,
        data,
        resolve_output_folder(spark, output, "extract"),
        modes,
        well_ids,
        hole_sizes,
        as_of,
    )


def traces_validated_load(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Validate and load samples, quarantine unusable rows, and return a load summary."""
    traces, catalog = read_tables(spark, data, "traces", "well_info")
    return sample_loads.summarize_load(
        sample_loads.validate_and_load_samples(
            traces, catalog, resolve_output_folder(spark, output, "load")
        )
    )


def traces_upsert_latest(
    spark: SparkSession,
    data: DataLocation,
    batch_boundaries: Sequence[datetime] = (
        datetime(2024, 1, 20),
        datetime(2024, 2, 10),
    ),
    output: str | None = None,
) -> DataFrame:
    """Upsert samples in batches by load time, keeping the latest row per well and timepoint."""
    traces = read_traces(spark, data)
    loaded_at = col("loaded_at")
    partitioning = partition_by_wells_and_period(spark, "timepoint", "week")
    table = VersionedTable(
        spark, resolve_output_folder(spark, output, "samples"), partitioning
    )
    for start, end in pairwise([None, *sorted(batch_boundaries), None]):
        batch = (
            traces
            if start is None
            else traces.where(loaded_at >= timestamp_ntz_lit(start))
        )
        sample_loads.upsert_samples(
            table,
            batch if end is None else batch.where(loaded_at < timestamp_ntz_lit(end)),
        )
    return table.read()


def bha_json_load(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Parse the change feed's JSON into typed run records, quarantining malformed documents."""
    return load_documents(
        read_table(spark, data, "bha_doc_changes"),
        resolve_output_folder(spark, output, "documents"),
    )


def bha_docs_merge(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Apply the change feed's upserts and deletes to the document store, and summarize the remaining documents."""
    documents, changes = read_tables(spark, data, "bha_docs", "bha_doc_changes")
    store = DocumentStore(spark, resolve_output_folder(spark, output, "document-store"))
    store.seed(documents)
    store.apply(changes)
    return store.summary()
