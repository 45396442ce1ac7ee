"""Aggregate expressions that preserve precision and return null for undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either is constant.

    ``corr`` raises on a constant column under ANSI mode. Constant columns are detected by comparing
    min and max, because rounding can make a variance merged across partitions slightly nonzero.
    """
    both_not_null = F.isnotnull(x) & F.isnotnull(y)
    x, y = (
        F.when(both_not_null, F.col(col) if isinstance(col, str) else col)
        for col in (x, y)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = F.sqrt(F.covar_pop(x, x) * F.covar_pop(y, y))
    return F.when(has_variance, F.try_divide(F.covar_pop(x, y), stddev_product))


def phi_coefficient(n: Column, n_x: Column, n_y: Column, n_both: Column) -> Column:
    """Compute Pearson's r of two 0/1 flags from their counts; null if either flag is constant."""
    n, n_x, n_y, n_both = (count.cast("double") for count in (n, n_x, n_y, n_both))
    return F.try_divide(
        n * n_both - n_x * n_y, F.sqrt((n_x * (n - n_x)) * (n_y * (n - n_y)))
    )


def exact_sum(value: Column) -> Column:
    """Sum integers exactly as ``decimal(38,0)``; 0 if there are no non-null values."""
    return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0))
