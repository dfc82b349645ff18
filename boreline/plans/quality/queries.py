"""Data quality audits and repairs to run before downstream analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics import lost_time, record_audits, sensor_quality
from boreline.plans.common import AS_OF, read_section_windows, read_traces
from boreline.sources.tables import DataLocation, read_table, read_tables


def trace_gaps(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find recorder outages and the footage drilled during them. Outages make row-based windows span more time."""
    return sensor_quality.find_trace_gaps(read_traces(spark, data))


def channel_quality(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize completeness and value range per well and sensor."""
    return sensor_quality.summarize_channel_quality(read_traces(spark, data))


def frozen_sensor_runs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find runs of at least 30 minutes in which a sensor reported a constant value while drilling."""
    return sensor_quality.find_frozen_sensor_runs(read_traces(spark, data))


def depth_reversals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find intervals where recorded depth decreases. These put samples at the wrong depth and inflate footage."""
    return sensor_quality.find_depth_reversals(read_traces(spark, data))


def traces_dropout_fill(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all samples, forward-filling short sensor dropouts with the last valid reading."""
    return sensor_quality.fill_dropouts(read_traces(spark, data))


def bha_record_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find BHA run records with missing or implausible IDs, depths or metrics."""
    return record_audits.audit_run_records(read_table(spark, data, "bha_docs"))


def bha_source_reconciliation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reconcile relational BHA runs with the documents to explain missing or duplicate runs in the report."""
    return record_audits.reconcile_runs(*read_tables(spark, data, "bha", "bha_docs"))


def catalog_reconciliation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reconcile catalog API numbers with the operations records and count the samples each mismatch affects."""
    return record_audits.reconcile_catalog(
        *read_tables(spark, data, "well_info", "well_header", "traces")
    )


def phase_record_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check each job's manually entered phases for duplicates, missing or reversed timestamps, and overlaps."""
    return record_audits.audit_phases(
        *read_tables(spark, data, "job_phase", "well_job")
    )


def unrecorded_drilling(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Find sensor-detected drilling outside all recorded phases, which suggests incorrect phase timestamps."""
    return lost_time.find_unrecorded_drilling(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )


def well_identity_clusters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster records for the same well across the three source systems, matching on API number and name."""
    return record_audits.cluster_well_identities(
        *read_tables(spark, data, "well_info", "well_header", "wellbore")
    )
