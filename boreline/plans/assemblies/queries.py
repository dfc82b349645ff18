"""Reports, rankings and benchmarks of BHA runs."""

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics import assembly_runs, run_sensors
from boreline.jobs.reports import write_report_csv
from boreline.operators import assemblies
from boreline.plans.common import HOLE_SIZES, resolve_output_folder, read_traces
from boreline.sources.parquet import overwrite_table
from boreline.sources.tables import DataLocation, read_table, read_tables


def bha_report(
    spark: SparkSession,
    data: DataLocation,
    hole_sizes: tuple[float, float] = HOLE_SIZES,
    limit: int | None = assemblies.REPORT_LIMIT,
) -> DataFrame:
    """Build the 37-column performance report for the latest BHA runs strictly between two hole sizes."""
    return assemblies.build_bha_report(
        *read_tables(spark, data, "wellbore", "bha", "bha_docs"), *hole_sizes, limit
    )


def bha_performance_report(
    spark: SparkSession,
    data: DataLocation,
    hole_sizes: tuple[float, float] = HOLE_SIZES,
    limit: int | None = assemblies.REPORT_LIMIT,
    output: str | None = None,
) -> DataFrame:
    """Build the performance report and write it to CSV with display labels as headers."""
    return write_report_csv(
        bha_report(spark, data, hole_sizes, limit),
        resolve_output_folder(spark, output, "bha-report"),
    )


def bha_report_all_sizes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the performance report for all runs, partitioned by hole size to allow partition pruning."""
    wellbore, bha, documents = read_tables(spark, data, "wellbore", "bha", "bha_docs")
    report = assemblies.run_performance(wellbore, bha, documents)
    return overwrite_table(
        report,
        resolve_output_folder(spark, output, "bha-report-all"),
        partition_by="hole_size",
    )


def recent_bha_runs(
    spark: SparkSession,
    data: DataLocation,
    hole_sizes: tuple[float, float] = HOLE_SIZES,
    limit: int = assemblies.REPORT_LIMIT,
) -> DataFrame:
    """Return the report's input runs, flagging those it will drop because they have no matching record."""
    return assembly_runs.get_recent_runs(
        *read_tables(spark, data, "wellbore", "bha", "bha_docs"), *hole_sizes, limit
    )


def bha_section_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flatten all performance documents to one row per run and hole section."""
    return assemblies.section_metrics(read_table(spark, data, "bha_docs"))


def bha_hole_size_benchmark(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate BHA performance by hole size and section across all runs."""
    return assembly_runs.compute_hole_size_benchmark(
        *read_tables(spark, data, "bha", "bha_docs")
    )


def bha_top_runs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the ten fastest runs per hole size and section, to identify assemblies worth reusing."""
    return assembly_runs.get_top_runs(
        *read_tables(spark, data, "bha", "bha_docs", "wellbore")
    )


def bha_run_sequence(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each well's runs in depth order, with the gaps and overlaps between them."""
    return assembly_runs.build_run_sequence(read_table(spark, data, "bha_docs"))


def bha_run_sensor_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the measured weight on bit, speed, pressure and torque for each run."""
    runs = run_sensors.get_linked_runs(
        *read_tables(spark, data, "wellbore", "bha_docs", "well_info")
    )
    return run_sensors.summarize_run_sensors(read_traces(spark, data), runs)


def mechanical_specific_energy(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute drilling efficiency along each run as mechanical specific energy (energy per volume of rock)."""
    runs = run_sensors.get_linked_runs(
        *read_tables(spark, data, "wellbore", "bha_docs", "well_info")
    )
    return run_sensors.compute_specific_energy(
        read_traces(spark, data), runs, read_table(spark, data, "bha")
    )
