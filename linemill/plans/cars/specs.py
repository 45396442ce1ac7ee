"""Read car specification files, either as quoted CSV or as plain comma-separated lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_integer
from linemill.functions.text import empty_to_null
from linemill.operators.records import (
    ValidatedLines,
    Field,
    Layout,
    validate_lines,
    parse_fields,
    skip_first_lines,
)
from linemill.sinks.catalog import run_sql_on_view
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path

# The columns of a specification file, in header order.
COLUMNS = (
    "make",
    "fueltype",
    "aspire",
    "doors",
    "body",
    "drive",
    "cylinders",
    "hp",
    "rpm",
    "mpg_city",
    "mpg_hwy",
    "price",
)
CSV_LAYOUT = Layout(
    tuple(
        Field(name, position, empty_to_null) for position, name in enumerate(COLUMNS)
    ),
    quoted=True,
)

POWER_LAYOUT = Layout(
    (
        Field("make", 0),
        Field("body", 4),
        Field("hp", 7, partial(parse_integer, data_type="bigint")),
    ),
    header_marker="FUELTYPE",
)


def parse_specs(lines: DataFrame) -> DataFrame:
    """Parse lines into ``line_id`` and twelve string columns, skipping headers and blank lines."""
    data_lines = skip_first_lines(lines).filter(F.trim("line") != "")
    return parse_fields(data_lines, CSV_LAYOUT).select("line_id", *COLUMNS)


def car_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the specifications from ``car_lines``, including their ``line_id``."""
    return parse_specs(read_table(spark, data_dir, "car_lines"))


def car_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files as CSV with a header. Values are strings, or null if empty or missing."""
    return car_specs(spark, data_dir).drop("line_id")


def load_cars_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load a directory of CSV specification files with headers into a table of string columns."""
    return write_table(parse_specs(read_lines(spark, input_dir)), f"{output_dir}/cars")


def check_cars(lines: DataFrame) -> ValidatedLines:
    """Validate that each specification line has a make, a body and an integer horsepower."""
    return validate_lines(lines, POWER_LAYOUT)


def car_power_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the make, body and horsepower of every valid line."""
    validated = check_cars(read_table(spark, data_dir, "car_lines"))
    return validated.records.select("line_id", *POWER_LAYOUT.names)


def list_powerful_cars(
    lines: DataFrame, output_dir: str, min_hp: int = 200
) -> DataFrame:
    """Return the cars with more than ``min_hp`` horsepower.

    Registers all valid cars as the SQL view ``autos``. Also writes ``quarantine`` and
    ``line_count``, the number of non-header lines.
    """
    validated = check_cars(lines).stored()
    line_count = validated.counts().select("n_data_lines")
    write_outputs(output_dir, quarantine=validated.rejects, line_count=line_count)
    cars = validated.records.select("line_id", *POWER_LAYOUT.names)
    return run_sql_on_view(
        cars, "autos", "SELECT * FROM autos WHERE hp > :min_hp", min_hp=min_hp
    )


def high_power_cars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cars above 200 horsepower in ``car_lines``; see :func:`list_powerful_cars`."""
    lines = read_table(spark, data_dir, "car_lines")
    return list_powerful_cars(
        lines, output_dir or new_temp_path(spark, "powerful-cars")
    )


def list_powerful_cars_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """List the cars above 200 horsepower in a directory of specification files."""
    cars = list_powerful_cars(read_lines(spark, input_dir), output_dir)
    return write_table(cars, f"{output_dir}/powerful_cars")
