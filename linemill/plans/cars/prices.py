"""Horsepower, fuel economy and price by segment, and a car price regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_number
from linemill.models.least_squares import LeastSquares
from linemill.operators.subtotals import group_by_levels
from linemill.plans.cars.specs import car_specs
from linemill.workspace import checkpoint

_MEASURES = ("hp", "mpg_city", "price")
_PRICE_MODEL = LeastSquares("price", ("hp", "mpg_city"))


def _read_car_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = (parse_number(F.col(name)).alias(name) for name in _MEASURES)
    return car_specs(spark, data_dir).select("line_id", "make", "body", *measures)


def car_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and means per make and body, with a subtotal per make and a grand total."""
    segments = (
        _read_car_measures(spark, data_dir)
        .groupBy("make", "body")
        .agg(
            F.count("*").alias("n_cars"),
            F.count_if(F.col("hp") > 200).alias("n_over_200"),
            *(F.sum(name).alias(name) for name in _MEASURES),
            *(F.count(name).alias(f"n_{name}") for name in _MEASURES),
        )
    )
    return group_by_levels(segments, {"body": ["make", "body"], "make": ["make"]}).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("n_cars", "n_over_200")),
        *(
            F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(f"avg_{name}")
            for name in _MEASURES
        ),
    )


def car_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's actual price and the price predicted from make, horsepower and city MPG."""
    cars = checkpoint(_read_car_measures(spark, data_dir).drop("body")).dropna()
    predictions = _PRICE_MODEL.with_group_offsets(cars, "make")
    return predictions.select(
        "line_id", "make", "price", F.col("prediction").alias("expected_price")
    )
