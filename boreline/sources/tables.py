"""Read input tables from any Spark data source and enforce their declared schemas."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructField, StructType

from boreline.schemas import TABLE_SCHEMAS
from boreline.settings import batch_bytes
from boreline.sources.files import Location

# Default read options per format; a source can override them. Rig timestamps are timezone-naive and must stay so.
_FORMAT_DEFAULTS = {"csv": {"header": "true"}, "jdbc": {"preferTimestampNTZ": "true"}}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column from its declared schema."""


@dataclass(frozen=True)
class Source:
    """A table's data source: a Spark format and its options, which may contain credentials.

    ``renames`` maps source column names to declared column names.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parquet(cls, path: str) -> "Source":
        return cls("parquet", {"path": path})

    @classmethod
    def json(cls, path: str) -> "Source":
        """Create a source for documents exported as JSON Lines."""
        return cls("json", {"path": path})

    @classmethod
    def jdbc(
        cls,
        url: str,
        table: str,
        renames: Mapping[str, str] | None = None,
        **options: str,
    ) -> "Source":
        """Create a JDBC source for a table or parenthesised subquery. Spark pushes down filters and projections."""
        return cls("jdbc", {"url": url, "dbtable": table, **options}, renames or {})

    @property
    def read_options(self) -> dict[str, str]:
        return {**_FORMAT_DEFAULTS.get(self.format, {}), **self.options}

    @property
    def is_files(self) -> bool:
        """Whether this is a file-based source rather than an external system that supports lookups."""
        return self.format.lower() in ("avro", "csv", "json", "orc", "parquet", "xml")

    @property
    def plain_parquet_path(self) -> str | None:
        """The path if this is a Parquet source with no other options or renames, otherwise ``None``."""
        is_plain = (
            self.format == "parquet"
            and set(self.options) == {"path"}
            and not self.renames
        )
        return self.options["path"] if is_plain else None


DataLocation = str | os.PathLike | Mapping[str, Source]
"""A folder containing ``<table>.parquet`` for each table, or a mapping from table name to source."""


def resolve_source(data: DataLocation, table: str) -> Source:
    """Return the source for ``table``."""
    if isinstance(data, Mapping):
        return data[table]
    return Source.parquet(f"{os.fspath(data).rstrip('/')}/{table}.parquet")


def read_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read a table with exactly its declared columns and types.

    Other numeric types, such as warehouse decimals, are cast. A missing column raises
    :class:`MissingColumnError`, whereas Spark would fill it with nulls. CSV input requires a header.
    JSON has no fixed schema, so it is parsed directly with the declared one.
    """
    source = resolve_source(data, table)
    reader = spark.read.format(source.format).options(**source.read_options)
    if matches_declared_schema(spark, source, table):
        return reader.schema(TABLE_SCHEMAS[table]).load()
    if source.format == "json":
        reader = reader.schema(_source_schema(source, table))
    return conform_to_schema(
        reader.load().withColumnsRenamed(dict(source.renames)), table
    )


def stream_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read a table like :func:`read_table`, but as a stream that processes each file once regardless of age."""
    source = resolve_source(data, table)
    options = source.read_options
    if "path" not in options:
        raise ValueError(
            f"only files can be streamed, so extract {table} from its {source.format} source first"
        )
    path = options.pop("path").rstrip("/")
    if source.format == "json":
        schema = _source_schema(source, table)
    else:
        schema = spark.read.load(path, source.format, **options).schema
    if Location(spark, path).is_file():
        # File streams require a folder or glob, so convert a single file's path to a glob that matches only that file.
        parent, sep, filename = path.rpartition("/")
        path = f"{parent}{sep}{{{filename}}}"
    stream_options = {"maxBytesPerTrigger": batch_bytes(spark), "maxFileAge": "36500d"}
    stream_df = spark.readStream.load(
        path, source.format, schema, **options, **stream_options
    )
    return conform_to_schema(stream_df.withColumnsRenamed(dict(source.renames)), table)


def read_tables(
    spark: SparkSession, data: DataLocation, *tables: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data, table) for table in tables]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of a table; nested fields are matched by name."""
    schema = TABLE_SCHEMAS[table]
    input_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name not in input_cols]
    if missing_cols:
        raise MissingColumnError(
            f"table {table} lacks the column(s) {', '.join(missing_cols)}"
        )
    scalar_casts = {
        column.name: col(column.name).cast(column.dataType)
        for column in schema
        if not isinstance(column.dataType, ArrayType)
    }
    return df.withColumns(scalar_casts).to(schema)


def matches_declared_schema(spark: SparkSession, source: Source, table: str) -> bool:
    """Return whether the source is plain Parquet that already has every declared column and type."""
    if source.plain_parquet_path is None:
        return False
    location = Location(spark, source.plain_parquet_path)
    if not location.exists():
        return False
    dtypes = _parquet_types(spark, location.path, location.modified_at())
    return all(
        dtypes.get(column.name) == column.dataType.simpleString()
        for column in TABLE_SCHEMAS[table]
    )


def _source_schema(source: Source, table: str) -> StructType:
    """Return the declared schema using the source's column names."""
    source_names = {
        declared_name: source_name
        for source_name, declared_name in source.renames.items()
    }
    return StructType(
        [
            StructField(source_names.get(column.name, column.name), column.dataType)
            for column in TABLE_SCHEMAS[table]
        ]
    )


@lru_cache(maxsize=256)
def _parquet_types(spark: SparkSession, path: str, modified_at: int) -> dict[str, str]:
    """Read column types from a Parquet footer. This runs a Spark job, so it is cached until ``modified_at`` changes."""
    return dict(spark.read.parquet(path).dtypes)
