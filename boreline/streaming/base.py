"""Base classes for streaming jobs that commit each micro-batch to a table exactly once."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.versioned import VersionedTable


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark may replay the last batch after a restart."""
    return table.progress.get("batch_id", -1) >= batch_id


class StreamJob(ABC):
    """A streaming job that stores its table and checkpoint in one directory.

    Restarting with the same directory resumes from the checkpoint. ``columns`` lists the required
    columns of the ``source`` table, since Spark cannot push column pruning through ``foreachBatch``.
    """

    source: ClassVar[str] = "traces"
    columns: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str, partitioning: str):
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/table", partitioning)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Implementations must commit :attr:`table` last, with ``batch_id``."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running on a trigger interval such as ``every='1 minute'``."""
        prepared = self.prepare(stream.select(*self.columns))
        writer = prepared.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        return writer.foreachBatch(self._apply_once).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.table, batch_id):
            self.apply(batch, batch_id)


class SummaryJob(StreamJob):
    """A job whose table holds partial aggregates that can be merged in any order."""

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into table rows. The default assumes the batch already has the table's schema."""
        return self.combine(batch)

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(
            checkpoint_snapshot(self.summarize(batch)).frame,
            self.combine,
            batch_id=batch_id,
        )
