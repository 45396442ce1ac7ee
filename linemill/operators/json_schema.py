"""Infer a merged schema for all JSON objects in a table, including nested fields."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from linemill.operators.records import RECORD

CORRUPT_RECORD = "_corrupt_record"
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


def valid_json_text() -> Column:
    """Return the raw text of a validated line if it is a single JSON object, otherwise null."""
    return F.when(F.col("status") == RECORD, F.col("line"))


def corrupt_record_text() -> Column:
    """Return the raw text of a non-blank line that failed JSON validation, otherwise null."""
    return F.when(
        (F.col("status") != RECORD) & F.col("line").rlike(r"[^ \t]"), F.col("line")
    )


def json_schema_agg(text: Column) -> Column:
    """Aggregate JSON strings into a schema string for :func:`parse_merged_schema`.

    Schemas are merged within each task before the shuffle.
    """
    return F.schema_of_variant_agg(F.try_parse_json(text))


def parse_merged_schema(variant_schema: str) -> StructType:
    """Convert a merged variant schema string to a ``StructType``.

    Numeric fields are bigint, or double if any value has a fraction or an exponent. Fields with
    mixed types, only nulls or only empty objects are strings. Keys that differ only in case remain
    separate fields, so using them requires ``CASE_SENSITIVE_CONF``.
    """
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _normalize_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _normalize_type(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType) and dtype.fields:
        return StructType(
            [
                StructField(field.name, _normalize_type(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_normalize_type(dtype.elementType))
    if isinstance(dtype, FractionalType):
        return DoubleType()
    return dtype if isinstance(dtype, (BooleanType, LongType)) else StringType()


def count_non_null_by_path(
    records: DataFrame, column: str
) -> list[tuple[str, str, int]]:
    """Return ``(path, type, non-null count)`` for every path in a struct column, in one pass.

    Struct fields append ``.name`` to the parent path, and array elements append ``[]``.
    """
    _, *paths = _flatten_paths("", records.schema[column].dataType, F.array(column))
    count_exprs = (F.zeroifnull(F.sum(F.size(values))) for _, _, values in paths)
    counts = records.agg(F.array(*count_exprs)).first()[0] if paths else []
    return [
        (path.removeprefix("."), type_name, n)
        for (path, type_name, _), n in zip(paths, counts)
    ]


def _flatten_paths(
    path: str, dtype: DataType, values: Column
) -> Iterator[tuple[str, str, Column]]:
    """Yield ``(path, type name, array of non-null values)`` for this path and its descendants."""
    values = F.array_compact(values)
    yield path, dtype.simpleString().partition("<")[0], values
    if isinstance(dtype, ArrayType):
        yield from _flatten_paths(f"{path}[]", dtype.elementType, F.flatten(values))
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _flatten_paths(
                f"{path}.{field.name}", field.dataType, values[field.name]
            )
