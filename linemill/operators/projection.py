"""Projections that prevent Spark from re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each exactly once per row.

    Spark inlines a projected expression wherever a downstream filter references it, and into the
    body of a downstream lambda, where it runs once per array element. Generator output is not
    inlined, so the generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def explode_once(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an expensive array column into one row per non-null element and drop the array.

    With a plain ``explode``, Spark first filters out empty arrays, which evaluates the array twice.
    """
    return (
        df.withColumn(output_col, F.explode_outer(array_col))
        .drop(array_col)
        .dropna(subset=output_col)
    )
