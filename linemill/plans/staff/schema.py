"""Schema inference for staff files whose keys are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.json_lines import validate_json_lines
from linemill.operators.json_schema import (
    CORRUPT_RECORD,
    CASE_SENSITIVE_CONF,
    corrupt_record_text,
    count_non_null_by_path,
    json_schema_agg,
    valid_json_text,
    parse_merged_schema,
)
from linemill.operators.records import ValidatedLines
from linemill.session import default_settings
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path


def infer_schema(lines: DataFrame, output_dir: str) -> DataFrame:
    """Infer the JSON schema and return each ``path`` with its ``data_type`` and ``n_values``.

    Writes ``quarantine`` and, if the schema is not empty, ``records``, with each object parsed into
    a typed ``record`` struct. Non-blank rejected lines count under the path ``_corrupt_record``.
    """
    validated = validate_json_lines(lines, ())
    summary = validated.lines.agg(
        json_schema_agg(valid_json_text()), F.count(corrupt_record_text())
    )
    merged_schema, n_corrupt = summary.first()
    path_stats = [(CORRUPT_RECORD, "string", n_corrupt)] if n_corrupt else []
    if schema := parse_merged_schema(merged_schema):
        with default_settings(lines.sparkSession, CASE_SENSITIVE_CONF):
            parsed_lines = validated.lines.withColumn(
                "record", F.from_json(valid_json_text(), schema)
            )
            validated = ValidatedLines(parsed_lines).stored()
            records = validated.records.select("line_id", "record")
            path_stats += count_non_null_by_path(
                write_table(records, f"{output_dir}/records"), "record"
            )
    write_outputs(output_dir, quarantine=validated.rejects)
    return create_local_dataframe(
        lines.sparkSession, path_stats, "path string, data_type string, n_values long"
    )


def employee_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the merged schema of all stored staff records; see :func:`infer_schema`."""
    lines = read_table(spark, data_dir, "employee_lines")
    return infer_schema(lines, output_dir or new_temp_path(spark, "staff-schema"))


def infer_schema_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Infer the schema of a directory of JSON Lines files and parse their records with it."""
    report = infer_schema(read_lines(spark, input_dir), output_dir)
    return write_table(report, f"{output_dir}/schema")
