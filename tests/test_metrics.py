import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from linemill.models import metrics
from linemill.models.logistic import with_prediction
from linemill.sources.inline import create_local_dataframe
from tests import brute_force
from tests.compare import rows

_random = np.random.default_rng(0)
_THRESHOLD_PROBABILITIES = np.arange(101) / 100
_TINY_PROBABILITIES = 10.0 ** -_random.integers(5, 99, 50)
PROBABILITIES = np.r_[
    _THRESHOLD_PROBABILITIES,
    np.nextafter(_THRESHOLD_PROBABILITIES, 1),
    [0.3] * 150,
    _TINY_PROBABILITIES,
]
ACTUAL = (_random.random(len(PROBABILITIES)) < 0.1 + 0.8 * PROBABILITIES).astype(int)


@pytest.fixture
def scored(spark):
    data = [
        ("m", actual, probability) for actual, probability in zip(ACTUAL, PROBABILITIES)
    ]
    df = create_local_dataframe(
        spark, data, "model string, actual int, probability double"
    )
    return metrics.with_empty_groups(with_prediction(df), model=["m", "unused"])


def test_roc_auc_is_exact(many_tasks, scored):
    model_row, unused_row = rows(metrics.evaluate_probabilities(scored, ["model"]))
    predictions = (PROBABILITIES > 0.5).astype(int)
    aucs = [
        brute_force.roc_auc(ACTUAL, predictions),
        brute_force.roc_auc(ACTUAL, PROBABILITIES),
    ]
    expected = [len(ACTUAL), ACTUAL.sum(), np.mean(predictions == ACTUAL), *aucs]
    assert model_row[1:] == approx(expected, abs=1e-12)
    assert unused_row == ("unused", 0, 0, None, None, None)


@pytest.mark.parametrize("limit", [0, 100])
def test_splitting_skewed_bands_does_not_change_metrics(
    many_tasks, scored, monkeypatch, limit
):
    expected = rows(metrics.evaluate_probabilities(scored, ["model"]))
    monkeypatch.setattr(metrics, "_ROWS_PER_BAND", limit)
    assert rows(metrics.evaluate_probabilities(scored, ["model"])) == expected


def test_threshold_sweep_predicts_positive_strictly_above_threshold(scored):
    sweep = metrics.threshold_sweep(scored, ["model"]).collect()
    assert len(sweep) == 202
    for row in sweep:
        predictions = PROBABILITIES > row.threshold_pct / 100
        expected_counts = np.bincount(2 * ACTUAL + predictions, minlength=4) * (
            row.model == "m"
        )
        assert [row.tn, row.fp, row.fn, row.tp] == expected_counts.tolist()
        assert row.precision == (
            row.tp / (row.tp + row.fp) if row.tp + row.fp else None
        )
        assert row.recall == (row.tp / (row.tp + row.fn) if row.tp + row.fn else None)


def test_hard_auc_matches_mllib_on_binary_predictions(scored):
    scored = scored.dropna()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="actual"
    )
    mllib_auc = evaluator.evaluate(
        scored.selectExpr("actual", "double(prediction) AS score")
    )
    confusion = metrics.ConfusionCounts.counted()
    auc, *counts = scored.agg(confusion.hard_auc, *confusion).first()
    assert auc == approx(mllib_auc)
    assert [n for _, _, n in rows(metrics.confusion_matrix(scored))] == counts


def test_log_loss_is_numerically_stable_for_extreme_margins(spark):
    df = create_local_dataframe(
        spark, [(1, 2000.0), (1, -2000.0), (0, 0.0)], "y int, margin double"
    )
    assert df.agg(metrics.log_loss("y", "margin")).first()[0] == approx(
        (2000 + np.log(2)) / 3
    )
