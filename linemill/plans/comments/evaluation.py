"""Evaluation and tuning of the logistic models: overfitting, thresholds and regularisation."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.models.logistic import (
    fit_logistic_models,
    fit_logistic_variants,
    with_probabilities,
)
from linemill.models.metrics import (
    evaluate_probabilities,
    threshold_sweep,
    with_empty_groups,
)
from linemill.models.splits import TEST, TRAIN, assign_fold, is_test, is_train
from linemill.models.tuning import cross_validate
from linemill.plans.comments.classifiers import score_per_label
from linemill.plans.comments.features import comment_features, unpivot_labels
from linemill.plans.comments.records import LABELS
from linemill.sources.inline import create_local_dataframe

# Maps each feature set's name to whether it includes the other five labels.
FEATURE_SETS = {"with_labels": True, "text_only": False}
PENALTIES = (0.0, 0.001, 0.01, 0.1)
N_FOLDS = 3

_SEARCH_REPORT_SCHEMA = (
    "candidate int, penalty double, n_scored bigint, "
    "mean_auc double, min_auc double, max_auc double, is_best boolean"
)


def comment_overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test metrics per label, with and without the other labels as features."""
    features = comment_features(spark, data_dir)
    records = features.records
    variants = {
        f"{label}_{name}": (label, feature_set)
        for name, with_labels in FEATURE_SETS.items()
        for label, feature_set in features.per_label(with_labels).items()
    }
    models = fit_logistic_variants(records.filter(is_train()), variants)
    probability_fns = {
        name: lambda label, name=name: F.col(f"{label}_{name}") for name in FEATURE_SETS
    }
    scored = unpivot_labels(
        with_probabilities(records, models), actual=F.col, **probability_fns
    ).unpivot(
        ["label", "split", "actual"], list(FEATURE_SETS), "feature_set", "probability"
    )
    groups = {
        "label": LABELS,
        "feature_set": list(FEATURE_SETS),
        "split": [TRAIN, TEST],
    }
    return evaluate_probabilities(with_empty_groups(scored, **groups), list(groups))


def comment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text-only model's test precision and recall at thresholds from 0% to 100%."""
    features = comment_features(spark, data_dir)
    records = features.records
    models = fit_logistic_models(
        records.filter(is_train()), features.per_label(with_labels=False)
    )
    scored = score_per_label(records.filter(is_test()), models)
    return threshold_sweep(with_empty_groups(scored, label=LABELS), ["label"])


def comment_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of the text-only ``toxic`` model for each penalty.

    ``is_best`` marks the highest mean AUC. Ties go to the larger penalty (the simpler model).
    """
    features = comment_features(spark, data_dir)
    feature_set = features.per_label(with_labels=False)["toxic"]
    records = features.records.withColumn("fold", assign_fold("line_id", N_FOLDS))
    results = cross_validate(
        records, "toxic", feature_set, PENALTIES, N_FOLDS
    ).collect()

    summaries = {}
    for penalty in PENALTIES:
        folds = [result for result in results if result.penalty == penalty]
        aucs = [fold.roc_auc for fold in folds if fold.roc_auc is not None]
        auc_stats = (fmean(aucs), min(aucs), max(aucs)) if aucs else (None, None, None)
        summaries[penalty] = (sum(fold.n for fold in folds), *auc_stats)
    best_penalty = max(
        PENALTIES, key=lambda penalty: (summaries[penalty][1] or 0, penalty)
    )
    rows = [
        (candidate, penalty, *summaries[penalty], penalty == best_penalty)
        for candidate, penalty in enumerate(PENALTIES, start=1)
    ]
    return create_local_dataframe(spark, rows, _SEARCH_REPORT_SCHEMA)
