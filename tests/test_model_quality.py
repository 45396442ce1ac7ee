"""Minimum quality thresholds for the toxicity models, given over 40,000 labelled comments."""

import numpy as np
import pytest

from linemill.models.logistic import TrainingSet
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments import classifiers, evaluation, scoring
from linemill.plans.comments.features import comment_features
from linemill.plans.comments.feed import deduplicate_comments
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import scan_table
from tests import brute_force
from tests.compare import values


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


def test_held_out_roc_auc_meets_minimum(spark, large_data):
    predictions = classifiers.comment_logistic_predictions(spark, large_data)
    toxic = predictions.where("label = 'toxic'").toPandas()
    held_out = toxic[toxic.split == "test"]
    assert len(toxic) >= 40_000
    assert brute_force.roc_auc(held_out.actual, held_out.probability) >= 0.85


def test_both_feature_sets_generalise(spark, large_data):
    report = evaluation.comment_overfit_check(spark, large_data)
    aucs = values(
        report.where("label = 'toxic' AND split = 'test'"), "roc_auc", "feature_set"
    )
    assert len(aucs) == 2 and min(aucs) >= 0.85


def test_precision_and_recall_at_50_percent_threshold(spark, large_data):
    sweep = evaluation.comment_threshold_sweep(spark, large_data)
    row = sweep.where("label = 'toxic' AND threshold_pct = 50").first()
    assert row.precision >= 0.7 and row.recall >= 0.5


def test_saved_model_agrees_with_fully_converged_model(spark, large_data):
    features = comment_features(spark, large_data)
    feature_set = features.per_label(with_labels=False)["toxic"]
    training_set = TrainingSet.prepare(features.records, ["toxic"])
    converged_model = training_set.fit(
        "toxic", feature_set, tolerance=1e-12, max_iterations=2000
    )
    assert converged_model.n_iterations < 2000

    feed_df = deduplicate_comments(scan_table(spark, large_data, "comment_feed"))
    cleaned_df = TextCleaner(*read_lexicon(spark, large_data)).clean(
        feed_df, "comment_id"
    )
    converged_scores = scoring.CommentScorer(
        features.weights, {"toxic": converged_model}
    ).score(cleaned_df)
    saved_scores = scoring.new_comment_scoring(spark, large_data).where(
        "label = 'toxic'"
    )
    predictions = (
        values(df, "prediction", "comment_id")
        for df in (converged_scores, saved_scores)
    )
    assert np.equal(*predictions).mean() >= 0.98
