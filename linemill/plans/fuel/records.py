"""Parse and profile fuel-test files. Each line has seven numeric fields and the car's name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import impute_sentinel, parse_number
from linemill.operators.joins import join_lookup
from linemill.operators.profiling import correlate_with, describe_columns
from linemill.operators.records import (
    ValidatedLines,
    Field,
    Layout,
    validate_lines,
    drop_header_lines,
)
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.tables import read_table, scan_table
from linemill.workspace import checkpoint, new_temp_path

# Imputed when the source marks horsepower as missing with "?".
DEFAULT_HORSEPOWER = 80.0

LAYOUT = Layout(
    (
        Field("mpg", 0, parse_number),
        Field("cylinders", 1, parse_number),
        Field("displacement", 2, parse_number),
        Field(
            "horsepower",
            3,
            partial(impute_sentinel, sentinel="?", fill=DEFAULT_HORSEPOWER),
        ),
        Field("weight", 4, parse_number),
        Field("acceleration", 5, parse_number),
        Field("modelyear", 6, parse_number),
        Field("name", 7),
    ),
    header_marker="CYLINDERS",
)


def check_fuel(lines: DataFrame) -> ValidatedLines:
    """Validate that each fuel-test line has eight fields, the first seven of them numeric."""
    return validate_lines(lines, LAYOUT)


def fuel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fuel records with ``line_id`` and the eight parsed fields."""
    validated = check_fuel(read_table(spark, data_dir, "fuel_lines"))
    return validated.records.select("line_id", *LAYOUT.names)


def fuel_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding header lines at any position in a file."""
    lines = scan_table(spark, data_dir, "fuel_lines")
    return drop_header_lines(lines, LAYOUT).select("line_id", "line")


def fuel_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the typed fuel records and write malformed lines to ``quarantine``."""
    validated = check_fuel(read_table(spark, data_dir, "fuel_lines"))
    write_outputs(
        output_dir or new_temp_path(spark, "fuel-load"), quarantine=validated.rejects
    )
    return validated.records.select("line_id", *LAYOUT.names)


def fuel_strict_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only files with no malformed lines into ``fuel_tests`` and return a per-file report.

    All files are validated before any write, and ``n_loaded`` is counted from the written table.
    """
    validated = check_fuel(read_table(spark, data_dir, "fuel_lines"))
    file_stats = checkpoint(
        validated.counts("file_name").withColumn("accepted", F.col("n_rejected") == 0)
    )
    accepted_files = file_stats.filter("accepted").select("file_name")
    records = validated.records.select("line_id", "file_name", *LAYOUT.names)
    table = write_table(
        join_lookup(records, accepted_files, ["file_name"], "left_semi"),
        f"{output_dir or new_temp_path(spark, 'fuel-strict-load')}/fuel_tests",
    )
    return file_stats.join(
        table.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        "n_lines",
        "n_dropped",
        "n_rejected",
        "first_bad_line_no",
        "accepted",
        F.zeroifnull("count").alias("n_loaded"),
    )


def describe_fuel_records(records: DataFrame) -> DataFrame:
    """Compute summary statistics for ``mpg`` and ``cylinders``."""
    return describe_columns(records, ["mpg", "cylinders"])


def correlate_with_mpg(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each numeric column and ``mpg``."""
    return correlate_with(records.select(*LAYOUT.names), "mpg")


def fuel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ``mpg`` and ``cylinders`` over all stored fuel records."""
    return describe_fuel_records(fuel_records(spark, data_dir))


def fuel_mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column of the stored fuel records with ``mpg``."""
    return correlate_with_mpg(fuel_records(spark, data_dir))
