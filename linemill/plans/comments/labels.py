"""Correlation, agreement and per-page rates for the six labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.statistics import phi_coefficient
from linemill.models.metrics import ConfusionCounts
from linemill.plans.comments.records import LABELS, comment_records


def _count_label_pairs(records: DataFrame) -> DataFrame:
    """Return the marginal and co-occurrence counts for each ``(label, other)`` pair."""
    matrix_rows = (
        F.array(*(F.expr(f"count_if({a} + {b} = 2)") for b in LABELS)) for a in LABELS
    )
    matrix = F.col("both")
    i = F.col("i")
    j = F.col("j")
    label_names = F.lit(list(LABELS))
    return (
        records.agg(F.count("*").alias("n"), F.array(*matrix_rows).alias("both"))
        .select("*", F.posexplode(label_names).alias("i", "label"))
        .select("*", F.posexplode(label_names).alias("j", "other"))
        .withColumns(
            {"n_label": matrix[i][i], "n_other": matrix[j][j], "n_both": matrix[i][j]}
        )
    )


def correlate_with_toxic(records: DataFrame) -> DataFrame:
    """Return each label's positive count and its Pearson correlation with ``toxic``."""
    correlation = phi_coefficient(*map(F.col, ("n", "n_label", "n_other", "n_both")))
    return (
        _count_label_pairs(records)
        .filter(F.col("other") == "toxic")
        .select(
            "label",
            F.col("n_label").alias("n_positive"),
            correlation.alias("correlation"),
        )
    )


def comment_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's correlation with ``toxic`` in the stored comments."""
    return correlate_with_toxic(comment_records(spark, data_dir))


def comment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each label as a predictor of the others, as a baseline for label-feature models."""
    n, n_label, n_other, n_both = map(F.col, ("n", "n_label", "n_other", "n_both"))
    confusion = ConfusionCounts(
        tn=n - n_label - n_other + n_both,
        fp=n_other - n_both,
        fn=n_label - n_both,
        tp=n_both,
    )
    pairs = _count_label_pairs(comment_records(spark, data_dir)).filter(
        F.col("label") != F.col("other")
    )
    return pairs.select(
        "label",
        F.col("other").alias("predictor"),
        *confusion.columns(),
        confusion.accuracy.alias("accuracy"),
        confusion.hard_auc.alias("hard_auc"),
    )


def page_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's per-label counts, clean count and fraction of comments with any label."""
    abuse_flag = F.greatest(*LABELS)
    return (
        comment_records(spark, data_dir)
        .groupBy("page_id")
        .agg(
            F.count("*").alias("n_records"),
            *(F.sum(label).alias(f"n_{label}") for label in LABELS),
            F.count_if(abuse_flag == 0).alias("n_clean"),
            F.avg(abuse_flag).alias("abuse_rate"),
        )
    )
