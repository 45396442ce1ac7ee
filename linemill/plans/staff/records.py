"""Parse staff files. The source quotes its numbers, so every column is read as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_number
from linemill.operators.json_lines import validate_json_lines, explode_json_keys
from linemill.operators.records import ValidatedLines
from linemill.sinks.outputs import write_outputs
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path

JSON_KEYS = ("name", "gender", "deptid", "age", "salary")


def check_staff(lines: DataFrame) -> ValidatedLines:
    """Validate that each staff line is a single JSON object."""
    return validate_json_lines(lines, JSON_KEYS)


def staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staff records with ``line_id`` and the five string columns."""
    validated = check_staff(read_table(spark, data_dir, "employee_lines"))
    return validated.records.select("line_id", *JSON_KEYS)


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast age and salary to numbers so they compare numerically, not lexicographically."""
    return records.withColumns(
        {name: parse_number(F.col(name)) for name in ("age", "salary")}
    )


def employee_json_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the staff records. Lines that are not a single JSON object go to ``quarantine``."""
    validated = check_staff(read_table(spark, data_dir, "employee_lines"))
    write_outputs(
        output_dir or new_temp_path(spark, "staff-load"), quarantine=validated.rejects
    )
    return validated.records.select("line_id", *JSON_KEYS)


def employee_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and files for each top-level key and JSON type.

    This reveals keys that the load ignores and keys with mixed types.
    """
    return (
        explode_json_keys(read_table(spark, data_dir, "employee_lines"))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )
