"""Helpers for building small test tables."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boreline.schemas import CHANNELS, TABLE_SCHEMAS

START = datetime(2024, 1, 1)


def timestamp_at(seconds=0.0, **offset):
    return START + timedelta(seconds=seconds, **offset)


def sample(seconds, depth, well=1, **overrides):
    """Build a sample with default rotary drilling readings and optional field overrides."""
    default_readings = dict(
        zip(CHANNELS, (100, 250, 2400, 600, 8, 25, 70), strict=True)
    )
    metadata = {
        "well_info_id": well,
        "timepoint": timestamp_at(seconds),
        "loaded_at": timestamp_at(seconds + 60),
    }
    return {
        **metadata,
        "hole_depth": depth,
        **default_readings,
        "rsup": 1,
        "rsub": 1,
        **overrides,
    }


def frame(spark, rows, schema):
    """Create a DataFrame from dicts or tuples; ``schema`` is a table name or a DDL string."""
    spark_schema = (
        TABLE_SCHEMAS[schema] if schema in TABLE_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def make_time_windows(spark, label, *wells, column="phase_mode"):
    """Create one time window per well, from one second before :data:`START` to 400 days after it."""
    schema = f"well_info_id long, {column} string, well_name string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    return frame(
        spark,
        [
            (well, label, f"Well {well}", timestamp_at(-1), timestamp_at(days=400))
            for well in wells
        ],
        schema,
    )


def write_tables(folder, **tables):
    """Write all nine tables to a folder as Parquet; tables with no rows supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return folder


def write_parquet_file(path, table_name, rows):
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
