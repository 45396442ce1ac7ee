"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from linemill.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _ordered((df.select(*columns) if columns else df).collect())


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect ``column`` as a list, sorted by ``order_by``."""
    return [value for _, value in rows(df, order_by, column)]


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(statement)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> tuple[object, int]:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = _ordered(actual)
    expected = _ordered(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(statement, data_dir)
    types = [str(dtype).lower() for dtype in expected.types]
    schema = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    assert_same_rows(df.collect(), expected.fetchall())


def _ordered(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
