"""Best-subset feature selection for the fuel-economy model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.models.least_squares import LeastSquares
from linemill.operators.projection import with_columns_once
from linemill.plans.fuel.records import fuel_records

PREDICTORS = (
    "acceleration",
    "cylinders",
    "displacement",
    "horsepower",
    "modelyear",
    "weight",
)


def fuel_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 63 predictor subsets by adjusted R-squared in a single pass over the records.

    Scores are rounded to six decimals for ranking, with ties broken by fewest features. R-squared
    is null if a subset has no unique least-squares solution or no residual degrees of freedom.
    """
    models = LeastSquares("mpg", PREDICTORS).fit_subsets(fuel_records(spark, data_dir))
    n = F.col("n_records")
    n_features = F.size("features")
    models = with_columns_once(
        models, {"valid_r2": F.when(n >= n_features + 2, F.col("r2"))}
    )
    r2 = F.col("valid_r2")
    scores = models.select(
        F.array_join("features", ",").alias("features"),
        n_features.alias("n_features"),
        r2.alias("r2"),
        (1 - F.try_divide((1 - r2) * (n - 1), n - n_features - 1)).alias("adjusted_r2"),
    )
    order_by = F.round("adjusted_r2", 6).desc_nulls_last(), "n_features", "features"
    return scores.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
