"""Load raw sensor samples into persistent tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, to_date, when

from boreline.functions.readings import is_finite, finite_or_null
from boreline.jobs.concurrency import run_concurrently
from boreline.operators.joins import lookup_join
from boreline.operators.lots import deduplicate_in_buckets, hourly_counts
from boreline.operators.ranking import first_per_group
from boreline.operators.samples import cast_channels
from boreline.schemas import CHANNELS, READINGS, WELL
from boreline.sources.parquet import overwrite_table
from boreline.sources.versioned import VersionedTable

_SAMPLE_KEY = (WELL, "timepoint")


def validate_and_load_samples(
    traces: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Clean and write valid samples to ``accepted``, and write invalid samples unchanged to ``quarantine``.

    Both tables are overwritten. Returns all rows read back from storage, with their ``outcome``.
    """
    known_wells = catalog.select(WELL, lit(True).alias("is_known"))
    outcome = when(col("is_known").isNull(), "unknown_well").when(
        is_finite("hole_depth"), "accepted"
    )
    classified = lookup_join(traces, known_wells, [WELL], "left").withColumn(
        "outcome", outcome.otherwise("no_depth")
    )
    valid = cast_channels(
        classified.where("outcome = 'accepted'").select(*traces.columns)
    )
    invalid = classified.where("outcome <> 'accepted'").drop("is_known")
    accepted, rejected = run_concurrently(
        traces.sparkSession,
        lambda: overwrite_table(valid, f"{output_dir}/accepted"),
        lambda: overwrite_table(invalid, f"{output_dir}/quarantine"),
    )
    return accepted.withColumn("outcome", lit("accepted")).unionByName(rejected)


def summarize_load(loaded: DataFrame) -> DataFrame:
    """Return a load's row count, missing channel value count and time range per well, date and outcome."""
    row_count = count("*")
    finite_value_count = sum(count(finite_or_null(name)) for name in CHANNELS)
    return loaded.groupBy(
        WELL, to_date("timepoint").alias("sample_date"), "outcome"
    ).agg(
        row_count.alias("row_count"),
        (len(CHANNELS) * row_count - finite_value_count).alias("missing_values"),
        F.min("timepoint").alias("first_ts"),
        F.max("timepoint").alias("last_ts"),
    )


def get_latest_samples(
    samples: DataFrame, key: Sequence[str] = _SAMPLE_KEY
) -> DataFrame:
    """Deduplicate cleaned samples by ``key``, keeping the latest loaded and, on ties, the last in sample order."""
    latest_first = [desc_nulls_last(name) for name in ("loaded_at", *READINGS)]
    return first_per_group(samples, key, latest_first)


def upsert_samples(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert new, redelivered and corrected samples. Batches may arrive out of order or more than once."""
    samples = cast_channels(batch)
    counts_by_hour = hourly_counts(batch).frame
    affected_partitions = set()
    if table.exists:
        affected_partitions = table.partitions_of(counts_by_hour)
        existing = table.read(affected_partitions)
        samples = existing.unionByName(samples)
        counts_by_hour = counts_by_hour.union(hourly_counts(existing).frame)
    table.write(
        deduplicate_in_buckets(
            table, samples, counts_by_hour, _SAMPLE_KEY, get_latest_samples
        ),
        affected_partitions,
    )
