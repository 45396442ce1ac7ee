"""Column statistics. Each function scans its input once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linemill.functions.statistics import exact_sum, pearson


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    rows = (
        F.struct(F.lit(name).alias("column_name"), *build_aggs(name))
        for name in columns
    )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min and max of each column, cast to double."""

    def build_aggs(name: str) -> list[Column]:
        value = F.col(name).cast("double")
        return [
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_column(df, columns, build_aggs)


def correlate_with(df: DataFrame, target: str) -> DataFrame:
    """Return the Pearson correlation of ``target`` with every numeric column, including itself."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if target not in numeric:
        raise ValueError(
            f"The target {target!r} is not one of the numeric columns {numeric}."
        )
    return _aggregate_per_column(
        df, numeric, lambda name: [pearson(name, target).alias("correlation")]
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the 1-based position, data type, row count and null count of each column."""
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> list[Column]:
        return [
            F.lit(df.columns.index(name) + 1).alias("position"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
        ]

    return _aggregate_per_column(df, df.columns, build_aggs)


def compute_power_sums(df: DataFrame, column: str) -> DataFrame:
    """Compute exact sums of an integer column's values, squares, cubes and even squares."""
    value = F.col(column).cast("decimal(19,0)")
    square = value * value
    return df.agg(
        F.count(column).alias("n"),
        exact_sum(value).alias("sum_values"),
        exact_sum(square).alias("sum_squares"),
        exact_sum(square * value).alias("sum_cubes"),
        exact_sum(F.when(F.col(column) % 2 == 0, square)).alias("sum_even_squares"),
    )
