"""Test the model jobs on the sample comments against reference features computed without Spark."""

import math

import numpy as np
import pytest
from pytest import approx

from linemill.expected_sql import load_expected_sql
from linemill.models.logistic import models_from_table
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments import classifiers, evaluation, scoring
from linemill.plans.comments.records import LABELS, comment_train_test_split
from linemill.plans.documents.toxicity import document_toxicity_classifier
from linemill.sources.inline import create_local_dataframe
from linemill.sources.lexicon import read_lexicon
from linemill.streaming.feed import ModerationJob, stream_comment_moderation
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def matrix(sample_data):
    return brute_force.CommentMatrix(sample_data, "comment_tfidf", 1000)


@pytest.fixture(scope="module")
def is_train(spark, sample_data):
    splits = (
        comment_train_test_split(spark, sample_data).toPandas().sort_values("line_id")
    )
    return (splits.split == "train").to_numpy()


@pytest.fixture(scope="module")
def scoring_dir(spark, sample_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("scoring"))
    scoring.new_comment_scoring(spark, sample_data, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def overfit(spark, sample_data):
    report = evaluation.comment_overfit_check(spark, sample_data).collect()
    return {(row.label, row.feature_set, row.split): row for row in report}


def per_label(df):
    pdf = df.toPandas().sort_values("line_id")
    assert set(pdf.label) == set(LABELS)
    return pdf.groupby("label")


def test_split_holds_out_quarter_of_all_comments_and_of_toxic_comments(
    matrix, is_train
):
    for train_mask in (is_train, is_train[matrix.target("toxic") == 1]):
        assert abs(np.sum(~train_mask) - len(train_mask) / 4) <= 2.2 * math.sqrt(
            len(train_mask)
        )


@pytest.mark.parametrize("data", ["sample_data", "small_data"])
def test_compact_models_converge_to_minimum_log_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    matrix = brute_force.CommentMatrix(data_dir, "comment_term_counts", 20)
    report = classifiers.comment_logistic_coefficients(spark, data_dir).toPandas()
    assert len(report) == 156
    for label, model in report.sort_values("position").groupby("label"):
        x = matrix.with_other_labels(label)
        y = matrix.target(label)
        loss = brute_force.log_loss(x, y, model.coefficient.to_numpy())
        assert set(model.n_positive) == {y.sum()}
        assert model.log_loss.to_numpy() == approx(loss)
        reference_weights = brute_force.logistic(x, y)
        if np.array_equal(brute_force.predict_proba(x, reference_weights) > 0.5, y):
            # The classes are separable, so the loss only approaches zero.
            assert np.isfinite(model.coefficient).all() and loss < 1e-6
        else:
            assert loss == approx(
                brute_force.log_loss(x, y, reference_weights), rel=1e-3
            )


def test_logistic_predictions_are_calibrated_and_match_overfit_check(
    spark, sample_data, matrix, is_train, overfit
):
    for label, scored in per_label(
        classifiers.comment_logistic_predictions(spark, sample_data)
    ):
        assert np.array_equal(scored.actual, matrix.target(label))
        assert np.array_equal(scored.split == "train", is_train)
        assert np.array_equal(scored.prediction, scored.probability > 0.5)
        train_set = scored[is_train]
        assert train_set.probability.mean() == approx(train_set.actual.mean(), abs=0.01)
        for split, subset in scored.groupby("split"):
            metrics = overfit[label, "with_labels", split]
            assert (metrics.n, metrics.n_positive) == (len(subset), subset.actual.sum())
            assert metrics.accuracy == approx(
                np.mean(subset.actual == subset.prediction)
            )
            assert metrics.roc_auc == approx(
                brute_force.roc_auc(subset.actual, subset.probability)
            )


def test_toxic_comment_models_meet_minimum_holdout_auc(overfit):
    assert len(overfit) == 24
    assert overfit["toxic", "with_labels", "test"].roc_auc >= 0.65
    assert overfit["toxic", "text_only", "test"].roc_auc >= 0.6


def test_threshold_sweep_at_50_pct_matches_text_only_test_metrics(
    spark, sample_data, overfit
):
    sweep = evaluation.comment_threshold_sweep(spark, sample_data).collect()
    assert len(sweep) == 606
    for row in sweep:
        metrics = overfit[row.label, "text_only", "test"]
        assert (row.tp + row.fn, row.fp + row.tn) == (
            metrics.n_positive,
            metrics.n - metrics.n_positive,
        )
        if row.threshold_pct == 50:
            assert (row.tp + row.tn) / metrics.n == approx(metrics.accuracy)


def test_regularization_improves_auc_on_small_sample(spark, sample_data, matrix):
    candidates = evaluation.comment_penalty_search(spark, sample_data).collect()
    assert [row[:2] for row in candidates] == [(1, 0), (2, 0.001), (3, 0.01), (4, 0.1)]
    for row in candidates:
        assert row.n_scored == len(matrix.records)
        assert row.min_auc <= row.mean_auc <= row.max_auc
    (best,) = (row for row in candidates if row.is_best)
    assert best.penalty > 0
    assert best.mean_auc == max(row.mean_auc for row in candidates) >= 0.82


def test_trees_maximize_gini_gain_and_predict_leaf_majority_class(
    spark, sample_data, matrix, is_train
):
    tree_rows = classifiers.comment_tree_models(spark, sample_data).collect()
    trees = {row.label: row for row in tree_rows}
    assert trees["toxic"].depth > 0
    for label, scored in per_label(
        classifiers.comment_tree_predictions(spark, sample_data)
    ):
        tree = trees[label]
        x = matrix.with_other_labels(label)
        y = matrix.target(label)
        paths = np.full(len(y), "", dtype=object)
        for path, node in [("", "root"), ("L", "left"), ("R", "right")]:
            if tree[f"{node}_feature"] is not None:
                left_mask = x[:, tree[f"{node}_feature"]] <= tree[f"{node}_threshold"]
                node_mask = (paths == path) & is_train
                best_gain = brute_force.best_gini_gain(x[node_mask], y[node_mask])
                assert brute_force.gini_gain(
                    y[node_mask], left_mask[node_mask]
                ) == approx(best_gain)
                paths = np.where(
                    paths == path, np.where(left_mask, path + "L", path + "R"), paths
                )
        assert np.array_equal(scored.leaf, paths)
        assert (tree.num_nodes, tree.depth) == (
            2 * len(set(paths)) - 1,
            max(map(len, paths)),
        )
        for path in set(paths):
            majority = int(y[(paths == path) & is_train].mean() > 0.5)
            assert set(scored.prediction[paths == path]) == {majority}
        assert tree.train_accuracy == approx(
            np.mean((scored.prediction == y)[is_train])
        )


def test_end_to_end_report_matches_saved_model_predictions(
    spark, sample_data, matrix, is_train, tmp_path
):
    report = classifiers.toxic_comment_classification(
        spark, sample_data, str(tmp_path)
    ).collect()

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    models = models_from_table(read_output("logistic_models"))
    accuracies = dict(rows(read_output("trees"), "label", "train_accuracy"))
    predictions = read_output("test_predictions").toPandas().sort_values("line_id")
    assert len(report) == 12
    for row in report:
        y = matrix.target(row.label)
        predicted = predictions.query(
            "label == @row.label and model == @row.model"
        ).prediction
        assert row[2:6] == (len(y), y.sum(), is_train.sum(), np.sum(~is_train))
        assert (
            list(row[6:10])
            == np.bincount(2 * y[~is_train] + predicted, minlength=4).tolist()
        )
        if row.model == "tree":
            assert row.test_metric == approx(np.mean(predicted == y[~is_train]))
            assert row.train_metric == approx(accuracies[row.label])
        else:
            weights = np.r_[models[row.label].intercept, models[row.label].coefficients]
            expected = (
                brute_force.predict_proba(matrix.with_other_labels(row.label), weights)
                > 0.5
            ).astype(int)
            assert np.array_equal(predicted, expected[~is_train])
            assert row.test_metric == approx(
                brute_force.roc_auc(y[~is_train], expected[~is_train])
            )
            assert row.train_metric == approx(
                brute_force.roc_auc(y[is_train], expected[is_train])
            )
            assert row.label != "toxic" or row.test_metric >= 0.65

    correlations_sql = load_expected_sql("comment_label_correlations")
    assert_matches_sql(read_output("label_correlations"), correlations_sql, sample_data)
    n_lines = len(run_sql("FROM comment_lines", sample_data))
    assert read_output("quarantine").count() == n_lines - len(matrix.records)


def test_tree_confusion_matrix_matches_prediction_counts(spark, odd_data):
    predictions = classifiers.comment_tree_predictions(spark, odd_data).toPandas()
    cell_counts = predictions.value_counts(["label", "split", "actual", "prediction"])
    expected = sorted((*cell, n) for cell, n in cell_counts.items())
    assert rows(classifiers.comment_tree_confusion(spark, odd_data)) == expected


def test_each_new_comment_is_scored_once_per_label(spark, sample_data, scoring_dir):
    scores_df = spark.read.parquet(f"{scoring_dir}/scores")
    cleaned_rows = run_sql(
        load_expected_sql("stream_comment_cleaning"), sample_data
    ).fetchall()
    expected = sorted(
        (row[0], label, row[-1]) for row in cleaned_rows for label in LABELS
    )
    assert rows(scores_df, "comment_id", "label", "n_tokens") == expected
    assert (
        0.05 <= scores_df.where("label = 'toxic'").toPandas().prediction.mean() <= 0.35
    )


def test_saved_models_apply_training_tfidf_weights_to_new_texts(
    spark, sample_data, scoring_dir, matrix, tmp_path
):
    train_records = matrix.records[:50]
    reversed_texts = [" ".join(reversed(text.split())) for text in train_records.text]
    feed_df = create_local_dataframe(
        spark,
        zip(train_records.line_id, reversed_texts),
        "comment_id bigint, text string",
    )
    cleaner = TextCleaner(*read_lexicon(spark, sample_data))
    scores_df = scoring.score_comments(
        feed_df, cleaner, f"{scoring_dir}/model", str(tmp_path)
    )

    scorer = scoring.CommentScorer.load(spark, f"{scoring_dir}/model")
    assert scorer.weights.idf == approx(matrix.idf)
    for label, scored in per_label(
        scores_df.withColumnRenamed("comment_id", "line_id")
    ):
        weights = np.r_[
            scorer.models[label].intercept, scorer.models[label].coefficients
        ]
        assert scored.probability.to_numpy() == approx(
            brute_force.predict_proba(matrix.tfidf[:50], weights)
        )


def test_streaming_moderation_matches_batch_scoring(
    spark, sample_data, scoring_dir, tmp_path
):
    scored_sql = f"""
        FROM '{scoring_dir}/scores/*.parquet'
        JOIN (SELECT DISTINCT * FROM comment_feed) USING (comment_id)
        WHERE label = 'toxic'
    """
    totals_sql = f"SELECT page_id, count(*), sum(prediction), avg(probability) {scored_sql} GROUP BY 1"
    streamed_df = stream_comment_moderation(spark, sample_data)
    assert_same_rows(streamed_df.collect(), run_sql(totals_sql, sample_data).fetchall())

    cleaner = TextCleaner(*read_lexicon(spark, sample_data))
    job = ModerationJob(spark, str(tmp_path), cleaner, f"{scoring_dir}/model")
    job.replay(sample_data, deliveries=2)
    flagged_sql = (
        f"SELECT comment_id, text, probability {scored_sql} AND prediction = 1"
    )
    queue_df = job.review_queue.read().select("comment_id", "text", "probability")
    assert_matches_sql(queue_df, flagged_sql, sample_data)


def test_toxic_document_model_meets_minimum_holdout_auc(spark, data_root):
    scored = document_toxicity_classifier(spark, str(data_root / "sf0.1")).toPandas()
    held_out = scored[scored.split == "test"]
    n_labelled = scored.actual.count()
    assert abs(len(held_out) - n_labelled / 4) <= 2.2 * math.sqrt(n_labelled)
    assert brute_force.roc_auc(held_out.actual, held_out.probability) >= 0.6


def test_every_document_is_scored_regardless_of_label(spark, odd_data):
    scored = {
        row.doc_id: row
        for row in document_toxicity_classifier(spark, odd_data).collect()
    }
    assert sorted(scored) == list(range(15))
    assert {doc_id for doc_id, row in scored.items() if row.split != "unlabelled"} == {
        0,
        3,
        6,
        8,
        10,
    }
    assert scored[5].actual is None
    assert scored[10].n_tokens == 0
    assert scored[3].probability == scored[14].probability
