"""Assembly performance metrics, updated from the document store's change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import approx_count_distinct, rank

from boreline.jobs.document_loads import (
    get_latest_changes,
    latest_change_ordering,
    extract_overall_metrics,
    parse_changes,
    get_rejected_changes,
)
from boreline.operators.assemblies import filter_hole_size
from boreline.schemas import METRIC_COLUMNS
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_period,
)
from boreline.streaming.base import StreamJob, is_batch_committed

_CHANGE_COLUMNS = ("uid", "change_id", "changed_at")


class LiveAssemblyReport(StreamJob):
    """Maintains the overall metrics of every current run record within a hole-size range.

    Alongside its report rows, each document has a marker row (``record_no`` 0) identifying its latest
    change. After a delete, that row acts as a tombstone so stale upserts cannot restore the document.
    """

    source = "bha_doc_changes"
    columns = (*_CHANGE_COLUMNS, "change_type", "doc_json")

    def __init__(
        self, spark: SparkSession, folder: str, bha: DataFrame, low: float, high: float
    ):
        well_count = bha.agg(approx_count_distinct("well_uid")).first()[0]
        super().__init__(spark, folder, partition_by_hash("uid", well_count))
        self._runs = filter_hole_size(bha, low, high).select("bha_id", "hole_size")
        self._quarantine = VersionedTable(
            spark, f"{folder}/quarantine", partition_by_period("changed_at", "month")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint_snapshot(parse_changes(batch)).frame
        if not is_batch_committed(self._quarantine, batch_id):
            self._quarantine.append(get_rejected_changes(parsed), batch_id=batch_id)
        latest = get_latest_changes(parsed)
        records = extract_overall_metrics(latest, *_CHANGE_COLUMNS).join(
            self._runs, "bha_id"
        )
        updates = records.unionByName(
            latest.selectExpr(*_CHANGE_COLUMNS, "0 AS record_no"),
            allowMissingColumns=True,
        )
        self.table.merge(
            checkpoint_snapshot(updates).frame, _keep_latest_change, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        id_columns = (
            "uid",
            "record_no",
            "change_id",
            "bha_id",
            "bha_name",
            "hole_size",
            "md_start",
            "md_end",
        )
        return (
            self.table.read()
            .where("record_no > 0")
            .select(*id_columns, *METRIC_COLUMNS.values())
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct changes rejected so far."""
        return self._quarantine.read().distinct()


def _keep_latest_change(rows: DataFrame) -> DataFrame:
    """Keep the rows of each document's latest change. Its existing and incoming rows span at most two changes."""
    change_rank = rank().over(
        Window.partitionBy("uid").orderBy(*latest_change_ordering())
    )
    return (
        rows.withColumn("age", change_rank)
        .where("age = 1")
        .drop("age")
        .dropDuplicates(["uid", "record_no"])
    )
