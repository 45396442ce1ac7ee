"""Predicting miles per gallon from acceleration, displacement and weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import first_word
from linemill.models.features import FeatureSet
from linemill.models.least_squares import LeastSquares
from linemill.models.metrics import r_squared
from linemill.models.splits import is_test, is_train, train_test_split
from linemill.plans.fuel.records import (
    check_fuel,
    correlate_with_mpg,
    describe_fuel_records,
    fuel_records,
)
from linemill.sinks.outputs import write_outputs
from linemill.sources.files import read_lines
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path

MPG_MODEL = LeastSquares("mpg", ("acceleration", "displacement", "weight"))
TEST_FRACTION = 0.1
MIN_TESTS_PER_MAKE = 30


def _with_split(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"label": F.col("mpg"), "split": train_test_split("line_id", TEST_FRACTION)}
    )


def _fit_and_predict(records: DataFrame) -> tuple[Row, DataFrame]:
    """Fit on the training set and return the model and all records with a ``prediction``."""
    labeled = _with_split(records)
    model = MPG_MODEL.fit(labeled.filter(is_train())).first()
    return model, labeled.withColumn("prediction", MPG_MODEL.predict(model))


def fuel_labeled_points_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's label, three features and deterministic 90/10 train/test split."""
    labeled = _with_split(fuel_records(spark, data_dir))
    return labeled.select("line_id", "label", *MPG_MODEL.features, "split")


def fuel_mpg_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's prediction and residual from the model fitted on the training set."""
    _, predictions = _fit_and_predict(fuel_records(spark, data_dir))
    residual = (F.col("label") - F.col("prediction")).alias("residual")
    return predictions.select("line_id", "split", "label", "prediction", residual)


def model_fuel_economy(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate and profile fuel records, fit the model on 90% of them and evaluate on the rest.

    Returns the one-row ``report`` and also writes ``quarantine``, ``summary``, ``correlations``
    and ``test_predictions``.
    """
    validated = check_fuel(lines).stored()
    model, predictions = _fit_and_predict(validated.records)
    report = predictions.agg(
        F.count("*").alias("n_records"),
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        *(
            F.lit(model[name]).cast("double").alias(name)
            for name in MPG_MODEL.parameters
        ),
        r_squared("label", "prediction", is_test()).alias("test_r2"),
    )
    test_df = FeatureSet(columns=MPG_MODEL.features).assemble(
        predictions.filter(is_test())
    )
    outputs = write_outputs(
        output_dir,
        report=report,
        quarantine=validated.rejects,
        summary=describe_fuel_records(validated.records),
        correlations=correlate_with_mpg(validated.records),
        test_predictions=test_df.select("line_id", "prediction", "label", "features"),
    )
    return outputs["report"]


def fuel_economy_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the regression pipeline on the stored fuel lines; see :func:`model_fuel_economy`."""
    lines = read_table(spark, data_dir, "fuel_lines")
    return model_fuel_economy(lines, output_dir or new_temp_path(spark, "fuel-economy"))


def model_fuel_economy_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Fit and evaluate the fuel-economy model on a directory of fuel-test files."""
    return model_fuel_economy(read_lines(spark, input_dir), output_dir)


def fuel_least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all records and return it with its R-squared and RMSE."""
    return MPG_MODEL.fit(fuel_records(spark, data_dir))


def fuel_regression_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each make (the first word of a car's name) with enough records."""
    make = F.lower(first_word("name")).alias("make")
    models = MPG_MODEL.fit(
        fuel_records(spark, data_dir), make, min_records=MIN_TESTS_PER_MAKE
    )
    return models.dropna(subset="make").drop("rmse")


def fuel_model_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: train on all earlier model years and evaluate on each year.

    The records are scanned once; all fits and metrics come from per-year sufficient statistics.
    """
    yearly_stats = MPG_MODEL.summarize(fuel_records(spark, data_dir), "modelyear")
    cumulative_stats = MPG_MODEL.accumulate(
        yearly_stats.withColumn("this_year", F.struct("*")), "modelyear"
    )
    year_window = Window.orderBy("modelyear")
    with_prior_model = MPG_MODEL.solve(cumulative_stats).select(
        "this_year.*",
        F.lag("n_records", default=0).over(year_window).alias("n_train"),
        *(F.lag(name).over(year_window).alias(name) for name in MPG_MODEL.parameters),
    )
    return MPG_MODEL.evaluate(with_prior_model).select(
        "modelyear",
        "n_train",
        F.col("n_records").alias("n_test"),
        "rmse",
        "mean_prediction",
        "r2",
    )
