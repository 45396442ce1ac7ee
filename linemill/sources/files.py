"""Readers for raw text, JSON and CSV files on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.functions.text import empty_to_null
from linemill.operators.joins import join_lookup
from linemill.operators.json_lines import validate_json_lines
from linemill.operators.json_schema import (
    CORRUPT_RECORD,
    corrupt_record_text,
    json_schema_agg,
    valid_json_text,
    parse_merged_schema,
)
from linemill.operators.ordering import with_running_totals
from linemill.operators.records import (
    Field,
    Layout,
    parse_only_fields,
    skip_first_lines,
)
from linemill.workspace import checkpoint

_SPLIT_MISMATCH_MESSAGE = (
    "The files changed or were split differently since their lines were counted. "
    "On a cluster that changes its size, set spark.sql.files.minPartitionNum."
)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line into the column ``text``, for jobs that do not need line numbers."""
    return spark.read.text(path).select(F.col("value").alias("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the line table schema that the parsing jobs expect.

    ``line_no`` is 1-based within each file, and ``line_id`` is 1-based across all files in name
    order. Both timestamps are the file's modification time. Large files are still read in parallel:
    a first pass checkpoints only the line count and offsets of each file block, and every later
    read derives line numbers from them. If the files are split differently on a later read, it
    fails instead of returning incorrect line numbers.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
            "block"
        ),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    block_keys = ["file_name", "block"]
    blocks = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    blocks = with_running_totals(blocks, [], block_keys, {"folder": F.col("n")})
    blocks = with_running_totals(blocks, ["file_name"], ["block"], {"file": F.col("n")})
    offsets = checkpoint(
        blocks.select(*block_keys, "n", "first", "folder_before", "file_before")
    )

    block_line_no = F.col("serial") - F.col("first") + 1
    block_line_no = F.when(
        block_line_no.between(1, F.col("n")), block_line_no
    ).otherwise(F.raise_error(_SPLIT_MISMATCH_MESSAGE))
    modified_at = F.convert_timezone(None, F.lit("UTC"), "modified_at")
    return join_lookup(lines, offsets, block_keys, "left").select(
        (block_line_no + F.zeroifnull("folder_before")).alias("line_id"),
        "file_name",
        (block_line_no + F.zeroifnull("file_before")).alias("line_no"),
        modified_at.alias("exported_at"),
        modified_at.alias("landed_at"),
        "line",
    )


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all records if none is given.

    Quoted numbers are inferred as strings. A non-blank line that is not a single JSON object is
    kept as a row, with its raw text in ``_corrupt_record``.
    """
    lines = validate_json_lines(
        spark.read.text(path).select(F.col("value").alias("line")), ()
    ).lines
    json_df = lines.select(
        valid_json_text().alias("text"), corrupt_record_text().alias(CORRUPT_RECORD)
    )
    if schema is None:
        record_schema = parse_merged_schema(
            json_df.agg(json_schema_agg(F.col("text"))).first()[0]
        )
    else:
        record_schema = StructType.fromDDL(schema)
    records = json_df.dropna("all").withColumn(
        "record", F.from_json("text", record_schema)
    )
    return records.select("record.*", CORRUPT_RECORD)


def read_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV files with one record per line as string columns, named from the header.

    Empty and missing fields become null; extra fields and blank lines are ignored. The read never
    fails because of a line's field count.
    """
    columns = spark.read.csv(path, header=header, escape='"').columns
    fields = tuple(
        Field(name, position, empty_to_null) for position, name in enumerate(columns)
    )
    lines = read_lines(spark, path).filter(F.trim("line") != "")
    lines = skip_first_lines(lines) if header else lines
    return parse_only_fields(lines, Layout(fields, quoted=True))
