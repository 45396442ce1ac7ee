"""Reading response files, whose lines are ``User ID,Gender,Age,EstimatedSalary,Purchased``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.fields import split_fields
from linemill.functions.numbers import parse_integer
from linemill.functions.text import empty_to_null
from linemill.operators.ordering import top_n_rows
from linemill.operators.records import Field, Layout, parse_fields, skip_first_lines
from linemill.sinks.outputs import write_table
from linemill.sources.files import read_lines
from linemill.sources.tables import read_table, scan_table

LAYOUT = Layout(
    (
        Field("user_id", 0, partial(parse_integer, data_type="bigint")),
        Field("gender", 1, empty_to_null),
        Field("age", 2, parse_integer),
        Field("estimated_salary", 3, parse_integer),
        Field("purchased", 4, parse_integer),
    )
)


def ad_first_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview the first ``n`` raw lines, ordered by file name and line number."""
    lines = scan_table(spark, data_dir, "ad_lines").select(
        "file_name", "line_no", "line"
    )
    return top_n_rows(lines, n, ["file_name", "line_no"])


def ad_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed responses, skipping headers and empty lines. Invalid values become null."""
    lines = skip_first_lines(read_table(spark, data_dir, "ad_lines")).filter(
        F.col("line") != ""
    )
    return parse_fields(lines, LAYOUT).select("line_id", *LAYOUT.names)


def extract_purchases(lines: DataFrame) -> DataFrame:
    """Extract each line's user id and purchase flag as raw strings, along with its field count."""
    return lines.withColumn("fields", split_fields("line")).select(
        "line_id",
        F.get("fields", 0).alias("user_id"),
        F.get("fields", 4).alias("purchased"),
        F.size("fields").alias("n_fields"),
    )


def ad_purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user id and purchase flag from every line in ``ad_lines``, including headers."""
    return extract_purchases(scan_table(spark, data_dir, "ad_lines"))


def extract_purchases_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Extract user ids and purchase flags from a directory of response files."""
    return write_table(
        extract_purchases(read_lines(spark, input_dir)), f"{output_dir}/purchases"
    )
