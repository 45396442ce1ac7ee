"""Validation reports for the raw comment, fuel, car and staff lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.records import ValidatedLines
from linemill.plans.cars.specs import check_cars
from linemill.plans.comments.records import check_comments
from linemill.plans.fuel.records import check_fuel
from linemill.plans.staff.records import check_staff
from linemill.sources.tables import read_table

_VALIDATORS = {
    "comment_lines": check_comments,
    "fuel_lines": check_fuel,
    "car_lines": check_cars,
    "employee_lines": check_staff,
}


def _union_source_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[ValidatedLines], DataFrame],
) -> DataFrame:
    reports = (
        build_report(validate(read_table(spark, data_dir, name))).select(
            F.lit(name).alias("source"), "*"
        )
        for name, validate in _VALIDATORS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line's location, rejection reason and invalid field."""
    return _union_source_reports(
        spark, data_dir, lambda validated: validated.rejects.drop("line")
    )


def source_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, headers, records and rejects per source for load reconciliation."""
    return _union_source_reports(spark, data_dir, ValidatedLines.counts).drop(
        "first_bad_line_no"
    )
