"""Load performance documents from the document store's change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from boreline.functions.readings import finite_or_null
from boreline.operators.assemblies import record_identity, record_metrics
from boreline.operators.ranking import first_per_group
from boreline.schemas import TABLE_SCHEMAS
from boreline.sources.documents import parse_documents
from boreline.sources.parquet import overwrite_table
from boreline.sources.scratch import write_snapshot
from boreline.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_period,
)


def parse_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate and parse changes, adding a typed ``bha``, ``is_valid`` (JSON) and ``is_usable`` (whole change)."""
    # Repartition explicitly: parsing costs far more per byte than Spark assumes when coalescing shuffle partitions.
    num_partitions = changes.sparkSession.sparkContext.defaultParallelism
    parsed = parse_documents(
        changes.distinct().repartition(num_partitions, "change_id")
    )
    return parsed.withColumns(
        {
            "is_usable": expr(
                "uid IS NOT NULL AND (change_type = 'delete' OR change_type = 'upsert' AND is_valid)"
            ),
            "bha": expr("if(change_type = 'upsert', bha, NULL)"),
        }
    )


def latest_change_ordering() -> list[Column]:
    """Return the sort order that ranks a document's latest change first, regardless of arrival order."""
    return [desc("changed_at"), desc("change_id")]


def get_latest_changes(parsed: DataFrame) -> DataFrame:
    """Return the latest usable change for each document."""
    usable = parsed.where("is_usable").selectExpr(
        "uid", "bha", "change_id", "changed_at", "change_type = 'delete' AS is_deleted"
    )
    return first_per_group(usable, ["uid"], latest_change_ordering())


def get_rejected_changes(parsed: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, in their original schema."""
    return parsed.where("NOT is_usable").select(*TABLE_SCHEMAS["bha_doc_changes"].names)


def extract_overall_metrics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract identifiers and overall metrics per run record. Documents with no records get ``record_no`` 0."""
    indexed_records_sql = "filter(transform(bha, (record, i) -> struct(i + 1 AS place, record)), item -> item.record IS NOT NULL)"
    records = documents.selectExpr(
        *passthrough_cols, f"inline_outer({indexed_records_sql}) AS (place, record)"
    )
    return records.select(
        *passthrough_cols,
        expr("coalesce(place, 0) AS record_no"),
        *record_identity(),
        *record_metrics(),
    )


def load_documents(changes: DataFrame, output_dir: str) -> DataFrame:
    """Write valid upsert documents to ``documents`` and the raw text of invalid ones to ``quarantine``.

    Both tables are overwritten. Returns the stored run records, plus one row per empty or rejected document.
    """
    parsed = write_snapshot(
        parse_changes(changes.where("change_type = 'upsert'"))
    ).frame
    documents = overwrite_table(
        parsed.where("is_valid").select("change_id", "uid", "bha"),
        f"{output_dir}/documents",
    )
    invalid = parsed.where("NOT is_valid").select("change_id", "uid", "doc_json")
    rejected = overwrite_table(invalid, f"{output_dir}/quarantine")
    records = extract_overall_metrics(documents, "change_id", "uid")
    return rejected.selectExpr(
        "change_id", "0 AS record_no", "uid", "'rejected' AS outcome"
    ).unionByName(
        records.withColumn("outcome", expr("if(record_no = 0, 'empty', 'ok')")),
        allowMissingColumns=True,
    )


class DocumentStore:
    """The current performance documents, kept up to date from the change feed.

    Each changed document stores its last applied change, with deletes kept as tombstones, so that
    a late-arriving older change cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._table = self._sized_for(0)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", partition_by_period("changed_at", "month")
        )

    def seed(self, documents: DataFrame) -> None:
        """Initialize the store from a document export; a no-op if the store already exists."""
        if not self._table.exists:
            null_change_cols = (
                "bigint(NULL) AS change_id",
                "cast(NULL AS timestamp_ntz) AS changed_at",
            )
            with_uid = documents.where("uid IS NOT NULL")
            self._table = self._sized_for(with_uid.count())
            self._table.write(
                with_uid.selectExpr(
                    "uid", "bha", *null_change_cols, "false AS is_deleted"
                )
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply upserts and deletes, and quarantine unusable changes."""
        parsed = write_snapshot(parse_changes(changes)).frame
        self.quarantine.merge(get_rejected_changes(parsed), DataFrame.distinct)
        latest_changes = get_latest_changes(parsed)
        if self._table.exists:
            applied = self._table.read(self._table.partitions_of(parsed)).where(
                "change_id IS NOT NULL"
            )
            applied_versions = applied.selectExpr(
                "uid", "struct(changed_at, change_id) AS applied"
            )
            is_newer = "applied IS NULL OR struct(changed_at, change_id) > applied"
            latest_changes = (
                latest_changes.join(applied_versions, "uid", "left")
                .where(is_newer)
                .drop("applied")
            )
        else:
            self._table = self._sized_for(parsed.count())
        updates = write_snapshot(latest_changes)
        if updates.row_count or not self._table.exists:
            self._table.replace(updates.frame.select("uid"), updates.frame)

    def documents(self) -> DataFrame:
        """Return the non-deleted documents, each with its last applied ``change_id``, if any."""
        return (
            self._table.read().where("NOT is_deleted").select("uid", "bha", "change_id")
        )

    def summary(self) -> DataFrame:
        """Return the last applied change, document count, run count and total footage per well."""
        return (
            self.documents()
            .selectExpr(
                "uid", "change_id", "posexplode_outer(bha) AS (position, record)"
            )
            .groupBy("uid")
            .agg(
                expr("max(change_id) AS change_id"),
                expr("count_if(coalesce(position, 0) = 0) AS document_count"),
                expr("count(record) AS run_count"),
                F.sum(finite_or_null("record.footageDrilled.section.all")).alias(
                    "total_footage"
                ),
            )
        )

    def _sized_for(self, document_count: int) -> VersionedTable:
        return VersionedTable(
            self._spark,
            f"{self._folder}/documents",
            partition_by_hash("uid", document_count),
        )
