"""Strict parsing of JSON performance documents into the declared nested schema.

``from_json`` alone is not sufficient: it accepts trailing content and coerces numbers to strings,
but nulls out an entire array if one element has the wrong type. The JSON is therefore parsed as a
variant, and each value is extracted only if it matches the declared type.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from boreline.schemas import TABLE_SCHEMAS


def parse_documents(df: DataFrame, json_col: str = "doc_json") -> DataFrame:
    """Add ``is_valid`` and the typed ``bha`` array, which is null for invalid documents.

    A document is valid if it is a single complete JSON object whose ``bha`` is an array, null or missing.
    Non-object array elements become null and keep their position. For duplicate keys, the last
    value is used; Spark supports this only through a session-level config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Wrap the input in an array, followed by its checksum, to
    # force a full parse: the checksum is the second element only if the input is exactly one JSON value.
    checksum = f"xxhash64({json_col})"
    parsed_df = df.selectExpr(
        "*",
        f"explode(array(try_parse_json(concat('[', {json_col}, ',', {checksum}, ']')))) AS json",
    )
    runs = "try_variant_get(json, '$[0].bha')"
    is_valid = f"""coalesce(
        try_variant_get(json, '$[1]', 'bigint') = {checksum}
        AND {_is_object("try_variant_get(json, '$[0]')")}
        AND ({runs} IS NULL OR is_variant_null({runs}) OR try_cast({runs} AS array<variant>) IS NOT NULL),
        false)"""
    typed_runs = _extract_typed_value(runs, TABLE_SCHEMAS["bha_docs"]["bha"].dataType)
    return (
        parsed_df.withColumn("is_valid", expr(is_valid))
        .withColumn("bha", expr(f"if(is_valid, {typed_runs}, NULL)"))
        .drop("json")
    )


def _is_object(variant: str) -> str:
    return f"try_cast({variant} AS map<string, variant>) IS NOT NULL"


def _extract_typed_value(variant: str, data_type: DataType, path: str = "$") -> str:
    """Build a SQL expression that extracts ``path`` from a variant, or null if it does not match ``data_type``."""
    value = variant if path == "$" else f"try_variant_get({variant}, '{path}')"
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({value} AS array<variant>), item -> {_extract_typed_value('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{field.name}', {_extract_typed_value(variant, field.dataType, f'{path}.{field.name}')}"
            for field in data_type
        )
        return (
            f"named_struct({fields})"
            if path != "$"
            else f"if({_is_object(value)}, named_struct({fields}), NULL)"
        )
    # Check the type on the serialized JSON: only strings start with a quote, and only numbers cast to a numeric type.
    if isinstance(data_type, StringType):
        return f"""if(startswith(to_json({value}), '"'), string({value}), NULL)"""
    return f"try_cast(nullif(to_json({value}), 'null') AS {data_type.simpleString()})"
