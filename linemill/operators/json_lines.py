"""Validate and parse lines that should each contain exactly one JSON object.

Spark's JSON functions stop after the first value and would accept ``{"a": 1} oops``. To detect
this, each line is wrapped in an array and followed by an end marker, which is the second element
only if the line is one complete value. The marker contains a hash of the line to prevent spoofing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from linemill.operators.projection import with_columns_once
from linemill.operators.records import RECORD, ValidatedLines

_END_MARKER_KEY = "linemill_end_of_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Maps variant type names to JSON type names; all other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _end_marker(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _wrap_in_json_array(line: Column) -> Column:
    suffix = F.lit(f',{{"{_END_MARKER_KEY}":"'), _end_marker(line), F.lit('"}]}')
    return F.concat(F.lit('{"values":['), line, *suffix)


def validate_json_lines(lines: DataFrame, keys: Sequence[str]) -> ValidatedLines:
    """Validate each line as a JSON object and extract the given top-level keys as strings.

    Invalid lines get the status ``empty`` or ``bad_json``. Missing keys and JSON nulls become
    null, and unquoted numbers become strings.
    """
    element_type = StructType(
        [StructField(key, StringType()) for key in (*keys, _END_MARKER_KEY)]
    )
    schema = (
        StructType()
        .add("values", ArrayType(element_type))
        .add("unreadable", StringType())
    )
    line = F.col("line")
    values = F.col("_json.values")
    record = F.get(values, 0)
    marker = F.get(values, 1)[_END_MARKER_KEY]
    is_object = (
        F.isnull("_json.unreadable")
        & record.isNotNull()
        & (marker == _end_marker(line))
    )

    parsed = with_columns_once(
        lines,
        {"_json": F.from_json(_wrap_in_json_array(line), schema, _STRICT_JSON_OPTIONS)},
    )
    status_columns = {
        "status": F.when(is_object, RECORD)
        .when(line == "", "empty")
        .otherwise("bad_json"),
        "bad_field": F.lit(None).cast("int"),
        "bad_text": F.lit(None).cast("string"),
    }
    fields = {key: record[key] for key in keys}
    return ValidatedLines(parsed.withColumns(fields | status_columns).drop("_json"))


def explode_json_keys(lines: DataFrame) -> DataFrame:
    """Explode each object into one row per top-level key, adding ``field`` and ``json_type``."""
    entries = F.when(
        F.try_variant_get("_json", f"$.values[1].{_END_MARKER_KEY}", "string")
        == _end_marker(F.col("line")),
        F.try_variant_get("_json", "$.values[0]", "map<string,variant>"),
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    variant_type = F.substring_index(F.schema_of_variant("_value"), "<", 1)
    return (
        lines.withColumn("_json", F.try_parse_json(_wrap_in_json_array(F.col("line"))))
        .select(*lines.columns, F.explode(entries).alias("field", "_value"))
        .withColumn("json_type", F.coalesce(type_map[variant_type], F.lit("number")))
        .drop("_value")
    )
