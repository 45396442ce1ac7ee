"""Parsing of labelled comment files: each comma-separated line has a text and six 0/1 labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.numbers import parse_flag
from linemill.models.splits import train_test_split
from linemill.operators.ordering import with_row_number
from linemill.operators.records import ValidatedLines, Field, Layout, validate_lines
from linemill.sinks.outputs import write_outputs
from linemill.sources.tables import read_table
from linemill.workspace import checkpoint, new_temp_path

# Fields 1 and 5 are metadata and are ignored.
LAYOUT = Layout(
    (
        Field("text", 0),
        Field("hate", 2, parse_flag),
        Field("insult", 3, parse_flag),
        Field("obscene", 4, parse_flag),
        Field("severe_toxic", 6, parse_flag),
        Field("threat", 7, parse_flag),
        Field("toxic", 8, parse_flag),
    )
)
LABELS = tuple(LAYOUT.names[1:])
TEST_FRACTION = 0.25


def check_comments(lines: DataFrame) -> ValidatedLines:
    """Validate that each line has nine fields and valid labels. Text and labels stay in one row."""
    return validate_lines(lines, LAYOUT)


def comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored records with their lineage columns."""
    return check_comments(read_table(spark, data_dir, "comment_lines")).records


def with_split(records: DataFrame) -> DataFrame:
    """Add the train/test ``split`` column shared by all comment models."""
    return records.withColumn("split", train_test_split("line_id", TEST_FRACTION))


def comment_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the labelled comments and write malformed lines to ``quarantine``."""
    validated = check_comments(read_table(spark, data_dir, "comment_lines"))
    write_outputs(
        output_dir or new_temp_path(spark, "comment-load"), quarantine=validated.rejects
    )
    return validated.records.select("line_id", "page_id", *LAYOUT.names)


def comment_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, zero-based ``row_id`` in file order, independent of partitioning."""
    order_cols = ["file_name", "line_no"]
    sort_keys = checkpoint(
        comment_records(spark, data_dir).select("line_id", *order_cols)
    )
    return with_row_number(sort_keys, order_cols, "row_id").select("line_id", "row_id")


def comment_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ``toxic`` label and its deterministic 75/25 train/test assignment."""
    return with_split(comment_records(spark, data_dir)).select(
        "line_id", "toxic", "split"
    )
