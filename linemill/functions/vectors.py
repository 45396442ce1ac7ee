"""Column expressions for MLlib vectors that avoid densifying sparse vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal


def active_values(vector: Column | str) -> Column:
    """Return the vector's active (explicitly stored) values; all other values are zero."""
    return F.unwrap_udt(vector)["values"]


def active_indices(vector: Column | str) -> Column:
    """Return the indices of :func:`active_values` in ascending order."""
    dense_indices = F.sequence(F.lit(0), F.size(active_values(vector)) - 1)
    return F.coalesce(F.unwrap_udt(vector)["indices"], dense_indices)


def entries(vector: Column | str) -> Column:
    """Return the active entries as an array of ``(position, value)`` structs."""
    return F.arrays_zip(
        active_indices(vector).alias("position"), active_values(vector).alias("value")
    )


def value_at(vector: Column | str, index: int) -> Column:
    """Return the vector element at ``index``."""
    sparse_offset = F.array_position(F.unwrap_udt(vector)["indices"], index) - 1
    offset = F.coalesce(sparse_offset.cast("int"), F.lit(index))
    return F.coalesce(F.get(active_values(vector), offset), F.lit(0.0))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(vector: Column | str, weights: Sequence[float]) -> Column:
    """Compute the dot product with constant weights, iterating over active values only."""
    weights_literal = nested_literal(list(weights), "array<double>")
    return array_sum(
        F.zip_with(
            active_indices(vector),
            active_values(vector),
            lambda index, value: weights_literal[index] * value,
        )
    )


def dot_products(vector: Column | str, weights: Sequence[Sequence[float]]) -> Column:
    """Return an array of :func:`dot` results, one per weight vector, using a vectorized UDF."""
    weight_matrix = np.array(weights, dtype=float)

    @F.arrow_udf("array<double>")
    def products(indices: pa.Array, values: pa.Array) -> pa.Array:
        n_rows = len(values)
        row_ids = np.repeat(np.arange(n_rows), values.value_lengths().fill_null(0))
        flat_indices = indices.flatten().to_numpy().astype(int)
        flat_values = values.flatten().to_numpy()
        sums = [
            np.bincount(row_ids, w[flat_indices] * flat_values, minlength=n_rows)
            for w in weight_matrix
        ]
        offsets = pa.array(np.arange(n_rows + 1) * len(weight_matrix), pa.int32())
        flat_sums = np.column_stack(sums).astype(float).ravel()
        return pa.ListArray.from_arrays(offsets, flat_sums, mask=values.is_null())

    return products(active_indices(vector), active_values(vector))
