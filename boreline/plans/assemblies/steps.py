"""Intermediate steps that build the performance report from relational tables and nested documents."""

from pyspark.sql import DataFrame, SparkSession

from boreline.jobs import reports
from boreline.operators import assemblies
from boreline.plans.common import HOLE_SIZES, resolve_output_folder
from boreline.sources.csv import read_csv
from boreline.sources.tables import DataLocation, read_table, read_tables


def _read_equipment(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    wellbore, bha = read_tables(spark, data, "wellbore", "bha")
    return wellbore, assemblies.filter_hole_size(bha, *HOLE_SIZES)


def scan_relational(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the BHA runs from the equipment database or its export."""
    return read_table(spark, data, "bha")


def scan_documents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the nested performance documents."""
    return read_table(spark, data, "bha_docs")


def join_wellbore_bha(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each run to every wellbore row for the same well."""
    return assemblies.join_wellbore_bha(*read_tables(spark, data, "wellbore", "bha"))


def filter_hole_size(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter the wellbore-run pairs to those strictly between the default hole sizes."""
    return assemblies.filter_hole_size(join_wellbore_bha(spark, data), *HOLE_SIZES)


def top_recent_runs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the 1000 most recently updated wellbore-run pairs in the default hole size range."""
    return assemblies.get_top_recent_runs(*_read_equipment(spark, data))


def distinct_wells(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the distinct wells with a run in the default hole size range."""
    return assemblies.get_distinct_wells(*_read_equipment(spark, data))


def semi_join_documents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Semi-join the documents to the wells with a run in the default hole size range."""
    return assemblies.semi_join_documents(
        scan_documents(spark, data), distinct_wells(spark, data)
    )


def explode_runs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode the documents to one row per run record, with its position, ID, name and depths."""
    records = assemblies.explode_runs(scan_documents(spark, data))
    return records.select("uid", "record_no", *assemblies.record_identity())


def flatten_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flatten each run record's 30 nested metrics into columns."""
    return assemblies.flatten_metrics(
        assemblies.explode_runs(scan_documents(spark, data))
    )


def join_bha_performance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join all wellbore-run pairs in the default hole size range to their flattened run records."""
    return assemblies.run_performance(
        *_read_equipment(spark, data), scan_documents(spark, data)
    )


def project_columns(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select the 37 report columns from the joined performance data."""
    return join_bha_performance(spark, data).select(*assemblies.REPORT_LABELS)


def rename_columns(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rename the report columns to their display labels."""
    return assemblies.with_report_labels(project_columns(spark, data))


def write_report_csv(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the report to CSV without a row limit and read it back."""
    folder = resolve_output_folder(spark, output, "bha-export")
    return read_csv(
        spark,
        folder,
        reports.write_report_csv(project_columns(spark, data), folder).schema,
    )
