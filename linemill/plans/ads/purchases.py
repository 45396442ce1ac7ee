"""Purchase rates, salary power sums and a purchase propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import floor_to_multiple
from linemill.models.features import FeatureSet
from linemill.models.logistic import fit_logistic
from linemill.models.metrics import log_loss
from linemill.operators.profiling import compute_power_sums
from linemill.plans.ads.responses import ad_records_load
from linemill.sources.inline import create_local_dataframe
from linemill.workspace import checkpoint

_MODEL_REPORT_SCHEMA = (
    "n_responses bigint, n_purchases bigint, "
    "intercept double, coef_age double, coef_salary double, log_loss double"
)


def _read_labelled_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_records_load(spark, data_dir).filter(F.col("purchased").isin(0, 1))


def ad_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase rates and counts per gender and ten-year age band.

    Counts responses, purchases, distinct users and distinct buyers. Pre-aggregating to one row per
    user gives both distinct counts from a single shuffle.
    """
    per_user = (
        _read_labelled_responses(spark, data_dir)
        .groupBy(
            F.lower("gender").alias("gender"),
            floor_to_multiple(F.col("age"), 10).alias("age_band"),
            "user_id",
        )
        .agg(F.count("*").alias("responses"), F.sum("purchased").alias("purchases"))
    )
    return per_user.groupBy("gender", "age_band").agg(
        F.sum("responses").alias("n_responses"),
        F.sum("purchases").alias("n_purchases"),
        (F.sum("purchases") / F.sum("responses")).alias("purchase_rate"),
        F.count("user_id").alias("n_users"),
        F.count_if(F.isnotnull("user_id") & (F.col("purchases") > 0)).alias("n_buyers"),
    )


def ad_purchase_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of purchases on age and salary, and report its mean log loss.

    Identical responses are aggregated into weighted examples first, so training iterates over the
    distinct combinations only. The coefficients and loss are null unless both classes are present.
    """
    features = FeatureSet(columns=("age", "estimated_salary"))
    examples = checkpoint(
        _read_labelled_responses(spark, data_dir)
        .groupBy(*features.columns, "purchased")
        .agg(F.count("*").alias("repeats"))
    ).dropna()
    model = fit_logistic(
        examples, "purchased", features, tolerance=1e-12, repeats="repeats"
    )

    fit_stats = (None, None, None, None)
    if model.saw_both_classes:
        scored = examples.withColumn("margin", model.margin())
        loss = scored.agg(log_loss("purchased", "margin", "repeats")).first()[0]
        fit_stats = (model.intercept, *model.coefficients, loss)
    return create_local_dataframe(
        spark, [(model.n_examples, model.n_positive, *fit_stats)], _MODEL_REPORT_SCHEMA
    )


def integer_power_sums(
    spark: SparkSession, data_dir: str, range_end: int = 5000
) -> DataFrame:
    """Compute exact power sums of the salaries, and of 1 to ``range_end`` as a sanity check."""
    range_sums = compute_power_sums(spark.range(1, range_end + 1), "id")
    salary_sums = compute_power_sums(
        ad_records_load(spark, data_dir), "estimated_salary"
    )
    return range_sums.select(F.lit("range").alias("source"), "*").unionByName(
        salary_sums.select(F.lit("salary").alias("source"), "*")
    )
