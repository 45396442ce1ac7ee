"""Employee filters, counts and department lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_number_sql, parse_number
from linemill.operators.joins import join_lookup
from linemill.plans.staff.records import staff_records
from linemill.sinks.catalog import run_sql_on_view
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import scan_table

# Default (id, name) pairs for the inline department lookup.
DEFAULT_DEPARTMENTS = (("100", "Sales"), ("200", "Engineering"))


def employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff record's ``line_id`` and name, omitting other personal details."""
    return staff_records(spark, data_dir).select("line_id", "name")


def employees_aged_40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose age is numerically equal to 40, regardless of formatting."""
    return staff_records(spark, data_dir).filter(parse_number(F.col("age")) == 40)


def high_salary_employees(
    spark: SparkSession, data_dir: str, threshold: float = 4000
) -> DataFrame:
    """Return the records with a salary above ``threshold``.

    All records remain queryable from SQL through the ``employees`` view.
    """
    statement = f"SELECT * FROM employees WHERE {parse_number_sql('salary')} > :above"
    return run_sql_on_view(
        staff_records(spark, data_dir), "employees", statement, above=threshold
    )


def employee_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per gender value, without normalizing case or spelling."""
    return staff_records(spark, data_dir).groupBy("gender").agg(F.count("*").alias("n"))


def employee_dept_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staff record to the id and name of every matching ``depts`` row."""
    staff = staff_records(spark, data_dir).withColumnRenamed("name", "employee_name")
    departments = scan_table(spark, data_dir, "depts").select(
        F.col("id").alias("deptid"), "id", F.col("name").alias("dept_name")
    )
    return join_lookup(staff, departments, ["deptid"]).select(
        *staff.columns, "id", "dept_name"
    )


def employee_inline_lookup(
    spark: SparkSession,
    data_dir: str,
    departments: Sequence[tuple[str, str]] = DEFAULT_DEPARTMENTS,
) -> DataFrame:
    """Inner-join employees to an in-memory list of ``(id, name)`` department pairs.

    Spark knows the exact size of the list and broadcasts it if it is small.
    """
    lookup_df = create_local_dataframe(
        spark, departments, "deptid string, dept_name string"
    )
    matched = staff_records(spark, data_dir).join(lookup_df, "deptid")
    return matched.select(
        "line_id", F.col("name").alias("employee_name"), "deptid", "dept_name"
    )
