"""CSV output for spreadsheets and dashboards, using a dialect that round-trips arbitrary strings."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from boreline.sources.files import Location

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, folder: str, header: bool = True, mode: str = "overwrite"
) -> None:
    """Write CSV part files to ``folder``. Array columns are serialized as JSON because CSV does not support them."""
    serialized_df = df.withColumns(
        {name: to_json(df[name]) for name in _array_columns(df.schema)}
    )
    serialized_df.write.options(**_DIALECT).csv(folder, header=header, mode=mode)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read a CSV folder written by this module. Empty strings are read as null."""
    array_cols = _array_columns(schema)
    csv_schema = StructType(
        [
            StructField(
                field.name, StringType() if field.name in array_cols else field.dataType
            )
            for field in schema
        ]
    )
    reader = spark.read.schema(csv_schema).options(**_DIALECT)
    df = reader.csv(
        folder, header=header, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    return df.withColumns(
        {name: from_json(df[name], schema[name].dataType) for name in array_cols}
    )


@dataclass(frozen=True)
class StagedAppend:
    """A fully written append that is not visible to readers until it is published."""

    hidden: Location
    visible: Location

    def publish(self) -> None:
        self.hidden.publish_as(self.visible)


def stage_append(df: DataFrame, folder: str) -> StagedAppend:
    """Write headerless CSV to a staging subfolder, which readers skip because of its leading underscore."""
    root = Location(df.sparkSession, folder)
    run_id = uuid.uuid4().hex
    staged = StagedAppend(
        hidden=root / f"_staged-{run_id}", visible=root / f"run={run_id}"
    )
    write_csv(df, staged.hidden.path, header=False, mode="errorifexists")
    return staged


def append_csv(df: DataFrame, folder: str) -> None:
    """Append headerless CSV. A single rename commits the write, so an interrupted append adds no rows."""
    stage_append(df, folder).publish()


def _array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]
