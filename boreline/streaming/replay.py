"""Stream input tables from a landing directory, or replay a stored table to backfill a job."""

import math

from pyspark.sql import DataFrame, SparkSession

from boreline import settings
from boreline.schemas import TABLE_SCHEMAS
from boreline.sources.files import Location
from boreline.sources.tables import DataLocation, read_table, stream_table
from boreline.streaming.base import StreamJob

_MIN_BATCHES = 3

# Stage one file per core for each batch, subject to these bounds on rows per file.
_MIN_FILE_ROWS = 100_000
_MAX_FILE_ROWS = 5_000_000


def read_stream(
    spark: SparkSession, table: str, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory in size-limited batches, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option(
        "maxBytesPerTrigger", batch_bytes or settings.batch_bytes(spark)
    ).parquet(folder)


def replay(spark: SparkSession, data: DataLocation, job: StreamJob) -> DataFrame:
    """Run a job on the unprocessed files of its source table and return its result.

    Source files can be any size, and a stream cannot split a file across batches. The required columns
    are therefore staged first, exactly once per source file, as small files in the job's directory.
    These are then processed in several batches, each no larger than ``spark.boreline.batchBytes``.
    """
    landing = Location(spark, job.folder) / "landing"
    rows_per_batch = math.ceil(
        read_table(spark, data, job.source).count() / _MIN_BATCHES
    )
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(
        rows_per_batch, max(rows_per_core, _MIN_FILE_ROWS), _MAX_FILE_ROWS
    )
    writer = (
        stream_table(spark, data, job.source)
        .select(*job.columns)
        .writeStream.trigger(availableNow=True)
    )
    options = {
        "checkpointLocation": f"{job.folder}/landed",
        "maxRecordsPerFile": rows_per_file,
    }
    writer.start(landing.path, "parquet", **options).awaitTermination()

    # Add headroom: a batch stops before the file that would exceed its limit, so an even split leaves a remainder.
    target_bytes = math.ceil(1.35 * landing.size_bytes() / _MIN_BATCHES)
    return job.catch_up(
        read_stream(
            spark,
            job.source,
            landing.path,
            min(target_bytes, settings.batch_bytes(spark)),
        )
    )
