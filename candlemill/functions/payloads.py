"""Parse JSON payloads against an explicit schema without failing the job on malformed input.

Exchanges send numbers quoted or unquoted, and occasionally send non-numeric values, which are parsed as null.
The expressions depend on the schema's structure, so they are generated as SQL strings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from candlemill.functions.times import EPOCH, MILLISECOND

_NUMBER_PATTERN = "^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$"
_MIN_EPOCH_MILLIS = (datetime.min - EPOCH) // MILLISECOND
_MAX_EPOCH_MILLIS = (datetime.max - EPOCH) // MILLISECOND
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'damage')"
)


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter that references it, but can't inline the
    output of a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(col_name))


def timestamp_sql(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return (
        f"CASE WHEN {millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS} "
        f"THEN TIMESTAMP_NTZ '1970-01-01' + CAST({millis} AS BIGINT) * INTERVAL '0.001' SECOND END"
    )


def cast_leaves_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts from ``to_string_schema(data_type)`` to ``data_type``. Invalid leaf values become null."""
    match data_type:
        case DoubleType():
            return f"CASE WHEN {expr} RLIKE '{_NUMBER_PATTERN}' THEN try_cast({expr} AS DOUBLE) END"
        case TimestampNTZType():
            return timestamp_sql(cast_leaves_sql(expr, DoubleType()))
        case BooleanType():
            return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case ArrayType():
            item = f"item{depth}"
            return f"transform({expr}, {item} -> {cast_leaves_sql(item, data_type.elementType, depth + 1)})"
        case StructType():
            field_exprs = (
                f"'{f.name}', {cast_leaves_sql(f'{expr}.{f.name}', f.dataType, depth)}"
                for f in data_type
            )
            return f"CASE WHEN {expr} IS NOT NULL THEN named_struct({', '.join(field_exprs)}) END"
    return expr


def to_string_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with StringType, which accepts any JSON value."""
    match data_type:
        case ArrayType():
            return ArrayType(to_string_schema(data_type.elementType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, to_string_schema(field.dataType))
                    for field in data_type
                ]
            )
    return StringType()


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_json_sql(payload_col: str, data_type: DataType | None) -> str:
    """Build SQL that parses into ``body`` and ``damage`` (the corrupt record). With no type, only check syntax."""
    envelope = f"""concat('{{"body":', {payload_col}, ',"end":0}}')"""
    field_ddl = f"body {data_type.simpleString()}" if data_type else "`end` string"
    return (
        f"from_json({envelope}, '{field_ddl}, damage string', {_STRICT_JSON_OPTIONS})"
    )


def _is_single_element_sql(payload_col: str) -> str:
    """Build SQL that checks whether the payload parses as a single array element.

    Spark's parsers stop after the first value, so trailing text could close the envelope early and go undetected.
    No trailing text is valid in both an object and an array, so a payload that parses in both is exactly one JSON value.
    """
    return f"json_array_length(concat('[', {payload_col}, ',0]')) = 2"


def _is_single_value_sql(payload_col: str) -> str:
    return f"{_is_single_element_sql(payload_col)} AND {_parse_json_sql(payload_col, None)}.damage IS NULL"


def parse_json_strict(payload_col: str, data_type: DataType) -> Column:
    """Parse ``payload_col`` as ``data_type``. Return null unless it is a single JSON value of exactly that type."""
    result_sql = f"IF(parsed.damage IS NULL AND {_is_single_element_sql(payload_col)}, parsed.body, NULL)"
    return F.expr(
        _let_sql("parsed", _parse_json_sql(payload_col, data_type), result_sql)
    )


def parse_json_lenient(payload_col: str, data_type: DataType) -> Column:
    """Parse ``payload_col`` as ``data_type``. Return null unless it is a single JSON value of that top-level type.

    Most payloads match the schema and are parsed directly. The rest fall back to a slower path that parses
    leaf values as strings and then casts them.
    """
    fallback_sql = _let_sql(
        "text",
        _parse_json_sql(payload_col, to_string_schema(data_type)),
        cast_leaves_sql("text.body", data_type),
    )
    result_sql = (
        "CASE WHEN parsed.damage IS NULL THEN parsed.body "
        f"WHEN {_parse_json_sql(payload_col, None)}.damage IS NULL THEN {fallback_sql} END"
    )
    return F.expr(
        f"IF({_is_single_element_sql(payload_col)}, {_let_sql('parsed', _parse_json_sql(payload_col, data_type), result_sql)}, NULL)"
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session's variant parser to keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_result_records(payload_col: str) -> Column:
    """Extract a JSON object's ``result`` array, or null if absent. Call ``allow_duplicate_json_keys`` first.

    The elements are variants, which preserve fields outside the schema and the JSON type of each value.
    """
    records_sql = (
        f"try_variant_get(try_parse_json({payload_col}), '$.result', 'array<variant>')"
    )
    return F.expr(f"IF({_is_single_value_sql(payload_col)}, {records_sql}, NULL)")


def variant_to_map_sql(record: str) -> str:
    """Build SQL that converts a variant to a map of strings, or null if it is not an object."""
    return f"try_variant_get({record}, '$', 'map<string,string>')"


def string_field_sql(record: str, field_name: str) -> str:
    """Build SQL that extracts a string or numeric variant field as a string. Other types become null."""
    value_sql = f"try_variant_get({record}, '$.{field_name}', 'string')"
    type_sql = f"schema_of_variant(variant_get({record}, '$.{field_name}'))"
    # Only check the type when the first character suggests an object, array or boolean.
    return f"IF(left({value_sql}, 1) IN ('{{', '[', 't', 'f') AND {type_sql} != 'STRING', NULL, {value_sql})"


def record_field_sql(record: str, field: StructField) -> str:
    """Build SQL that extracts a typed column from an element of ``parse_result_records``."""
    if isinstance(field.dataType, StringType):
        return f"{string_field_sql(record, field.name)} AS {field.name}"
    value_sql = f"try_variant_get({record}, '$.{field.name}', '{to_string_schema(field.dataType).simpleString()}')"
    return f"{cast_leaves_sql(value_sql, field.dataType)} AS {field.name}"
