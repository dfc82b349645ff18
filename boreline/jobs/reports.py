"""Export the assembly performance report for analysts."""

from pyspark.sql import DataFrame

from boreline.operators.assemblies import with_report_labels
from boreline.sources.csv import write_csv
from boreline.sources.scratch import checkpoint_snapshot


def write_report_csv(report: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite a CSV directory with the report, sorted by well and depth, and return the checkpointed report."""
    report = checkpoint_snapshot(report).frame
    write_csv(
        with_report_labels(report.orderBy("well_name", "well_uid", "md_start")),
        output_dir,
    )
    return report
