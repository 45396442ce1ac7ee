"""Definitions of the feature columns a model takes as input."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions import vectors
from linemill.functions.literals import nested_literal


@dataclass(frozen=True)
class FeatureSet:
    """Model inputs: a sparse ``vector`` column of size ``width``, followed by numeric ``columns``.

    Models that share a vector but use different numeric columns can be scored on the same row
    without copying the vector for each model.
    """

    vector: str | None = None
    width: int = 0
    columns: tuple[str, ...] = ()

    @classmethod
    def union(cls, feature_sets: Collection[FeatureSet]) -> FeatureSet:
        """Return the union of feature sets that share the same vector column."""
        vector_spec, *other_specs = {(fs.vector, fs.width) for fs in feature_sets}
        if other_specs:
            raise ValueError("The feature sets do not share their vector.")
        return cls(
            *vector_spec,
            tuple(dict.fromkeys(name for fs in feature_sets for name in fs.columns)),
        )

    def __len__(self) -> int:
        return self.width + len(self.columns)

    def position_of(self, column: str) -> int | None:
        """Return the feature index of a numeric column, or None if it is not in this set."""
        return (
            self.width + self.columns.index(column) if column in self.columns else None
        )

    def entries(self) -> Column:
        """Return an array of ``(position, value)`` structs that includes all non-zero features."""
        positions = nested_literal(list(range(self.width, len(self))), "array<int>")
        values = F.array(*self.columns).cast("array<double>")
        column_entries = F.arrays_zip(
            positions.alias("position"), values.alias("value")
        )
        return (
            F.concat(vectors.entries(self.vector), column_entries)
            if self.vector
            else column_entries
        )

    def value_at(self, position: int) -> Column:
        """Return the value of the feature at ``position``."""
        if position < self.width:
            return vectors.value_at(self.vector, position)
        return F.col(self.columns[position - self.width]).cast("double")

    def dot(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the features and ``weights``."""
        total = (
            vectors.dot(self.vector, weights[: self.width])
            if self.vector
            else F.lit(0.0)
        )
        for name, weight in zip(self.columns, weights[self.width :], strict=True):
            total += F.col(name) * weight
        return total

    def assemble(self, df: DataFrame) -> DataFrame:
        """Assemble all features into the single ``features`` vector column that MLlib expects.

        Spark does not push filters down through a ``VectorAssembler``, so filter first.
        """
        if not self.columns:
            return df.withColumn("features", F.col(self.vector))
        input_cols = [self.vector, *self.columns] if self.vector else list(self.columns)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        # Clear the per-feature metadata that the assembler adds, as it slows down query planning.
        return assembled_df.withMetadata("features", {})
