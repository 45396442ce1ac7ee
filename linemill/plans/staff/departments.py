"""Salary and age reports by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.operators.joins import join_lookup
from linemill.operators.json_lines import validate_json_lines
from linemill.operators.json_schema import (
    json_schema_agg,
    valid_json_text,
    parse_merged_schema,
)
from linemill.operators.ordering import with_running_totals
from linemill.operators.records import ValidatedLines
from linemill.plans.staff.records import (
    check_staff,
    staff_records,
    cast_numeric_columns,
)
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import read_table, scan_table
from linemill.workspace import checkpoint, new_temp_path

REPORT_MIN_AGE = 30

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def _aggregate_by_department(staff: DataFrame) -> DataFrame:
    return staff.groupBy("deptid").agg(
        F.count("*").alias("n_employees"),
        F.avg("salary").alias("avg_salary"),
        F.max("age").alias("max_age"),
    )


def summarize_older_staff(records: DataFrame) -> DataFrame:
    """Return headcount, mean salary and max age per ``deptid`` for ages over ``REPORT_MIN_AGE``."""
    return _aggregate_by_department(
        cast_numeric_columns(records).filter(F.col("age") > REPORT_MIN_AGE)
    )


def filter_known_departments(summary: DataFrame, depts: DataFrame) -> DataFrame:
    """Keep the rows whose ``deptid`` matches an ``id`` in ``depts``.

    The semi join runs after aggregation, on one row per department, so large departments cause
    no skew and duplicate ids in ``depts`` are not double-counted.
    """
    return summary.join(
        depts.select(F.col("id").alias("deptid")), "deptid", "left_semi"
    )


def report_departments(
    lines: DataFrame, depts: DataFrame, output_dir: str
) -> DataFrame:
    """Return the mean salary and max age of employees over 30 for each department in ``depts``.

    Also writes ``quarantine`` and ``record_schema``, which lists each JSON key and its inferred
    type. The input is scanned once for all three outputs.
    """
    observation = Observation()
    observed_lines = check_staff(lines).lines.observe(
        observation, json_schema_agg(valid_json_text()).alias("shape")
    )
    validated = ValidatedLines(observed_lines).stored()
    fields = [
        (field.name, field.dataType.simpleString())
        for field in parse_merged_schema(observation.get["shape"])
    ]
    schema_df = create_local_dataframe(
        lines.sparkSession, fields, "column_name string, data_type string"
    )
    write_outputs(output_dir, quarantine=validated.rejects, record_schema=schema_df)
    return filter_known_departments(
        summarize_older_staff(validated.records), depts
    ).drop("n_employees")


def employee_dept_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the department report on the stored staff lines; see :func:`report_departments`."""
    return report_departments(
        read_table(spark, data_dir, "employee_lines"),
        scan_table(spark, data_dir, "depts"),
        output_dir or new_temp_path(spark, "department-report"),
    )


def report_departments_from_files(
    spark: SparkSession, input_dir: str, departments_path: str, output_dir: str
) -> DataFrame:
    """Report salary and age per department from staff and department JSON Lines files.

    Malformed department lines are written to ``department_quarantine``.
    """
    depts = validate_json_lines(read_lines(spark, departments_path), ["id"])
    write_outputs(output_dir, department_quarantine=depts.rejects)
    report = report_departments(read_lines(spark, input_dir), depts.records, output_dir)
    return write_table(report, f"{output_dir}/report")


def dept_salary_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary and max age per ``deptid``, including ids missing from ``depts``."""
    return _aggregate_by_department(
        cast_numeric_columns(staff_records(spark, data_dir))
    ).drop("n_employees")


def dept_salary_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within their department, adding its size and mean salary.

    Ties share a rank. Ranks are computed once per distinct salary over evenly sized range
    partitions and joined back, so no single task has to sort a whole department.
    """
    staff = cast_numeric_columns(staff_records(spark, data_dir))
    salaries = checkpoint(staff.select("line_id", "deptid", "salary")).dropna()
    running_totals = with_running_totals(
        salaries.groupBy("deptid", "salary").count(),
        group_by=["deptid"],
        order_by=[F.desc("salary")],
        values={"staff": F.col("count"), "pay": F.col("count") * F.col("salary")},
    )
    salary_ranks = running_totals.select(
        "deptid",
        "salary",
        (F.col("staff_before") + 1).alias("salary_rank"),
        F.col("staff_total").alias("dept_size"),
        (F.col("pay_total") / F.col("staff_total")).alias("dept_avg_salary"),
    )
    ranked = join_lookup(salaries, checkpoint(salary_ranks), ["deptid", "salary"])
    return ranked.select("line_id", *salary_ranks.columns)


def approx_dept_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles and the 95th percentile per department with mergeable sketches."""
    salaries = cast_numeric_columns(staff_records(spark, data_dir)).dropna(
        subset="salary"
    )
    estimates = F.percentile_approx(
        "salary", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    summary = salaries.groupBy("deptid").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    quantiles = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary.select("deptid", "n", *quantiles)
