"""Tests for jointly fitting multiple logistic regression models in shared passes over the data."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pytest import approx

from linemill.models import joint_fit, logistic
from linemill.models.features import FeatureSet
from linemill.models.tfidf import hash_terms
from linemill.plans.comments.classifiers import toxic_comment_classification
from linemill.plans.comments.scoring import new_comment_scoring
from linemill.storage import get_size_bytes
from linemill.workspace import checkpoint, new_temp_path
from tests import brute_force
from tests.compare import count_jobs, values

# Eight term counts, an all-zero term and a binary flag. Four outlier rows simulate very long texts.
_random = np.random.default_rng(5)
X = _random.poisson(0.3, size=(2000, 10)).astype(float)
X[:, 8], X[:, 9] = 0, X[:, 9] > 0
Y = {
    name: (_random.logistic(size=2000) < X @ _random.normal(size=10)) * 1
    for name in "yz"
}
X[:4, :8] = _random.poisson(12, size=(4, 8))

TEXT = FeatureSet("vector", 9)
FLAGGED = FeatureSet("vector", 9, ("flag",))
MODEL_SPECS = {
    "a": ("y", TEXT),
    "b": ("y", FLAGGED),
    "c": ("z", FLAGGED),
    "d": ("never", TEXT),
}


@pytest.fixture(scope="module")
def examples(spark):
    def make_row(index):
        nonzero = {i: float(value) for i, value in enumerate(X[index, :9]) if value}
        vector = (
            Vectors.sparse(9, nonzero) if index % 5 else Vectors.dense(X[index, :9])
        )
        return (
            index,
            vector,
            int(X[index, 9]),
            int(Y["y"][index]),
            int(Y["z"][index]),
            0,
        )

    columns = ["id", "vector", "flag", "y", "z", "never"]
    return checkpoint(spark.createDataFrame(map(make_row, range(len(X))), columns))


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    monkeypatch.setattr(logistic, "_ROWS_PER_TASK", 700)


@pytest.mark.parametrize("room", [0, 22, 1000])
def test_models_converge_regardless_of_outlier_limit(examples, monkeypatch, room):
    monkeypatch.setattr(joint_fit, "_MAX_OUTLIER_VALUES", room)
    models = logistic.fit_logistic_variants(examples, MODEL_SPECS)
    assert list(models) == list(MODEL_SPECS) and not models.pop("d").saw_both_classes
    for name, model in models.items():
        indices = [i for i in range(len(model.features)) if i != 8]
        inputs = X[:, indices]
        target = Y[MODEL_SPECS[name][0]]
        expected = brute_force.logistic(inputs, target)
        assert [model.intercept, *np.take(model.coefficients, indices)] == approx(
            expected, abs=2e-3
        )
        assert model.loss == approx(brute_force.log_loss(inputs, target, expected))
        assert model.coefficients[8] == 0 and model.n_examples == len(X)


def test_job_count_is_independent_of_label_count(spark, examples):
    label_copies = {f"copy_{n}": examples["y"] for n in range(6)}
    labelled_df = examples.withColumns(label_copies)

    def count_fit_jobs(labels):
        features = dict.fromkeys(labels, FLAGGED)
        return count_jobs(
            spark, lambda: logistic.fit_logistic_models(labelled_df, features)
        )[1]

    assert count_fit_jobs(label_copies) == count_fit_jobs(["y"]) < 25


def test_fit_checkpoint_size_is_bounded_per_term_count(spark):
    n_examples, n_terms = 20_000, 30
    terms = F.array(*(F.hash("id", F.lit(i)).cast("string") for i in range(n_terms)))
    terms_df = spark.range(n_examples).select(
        terms.alias("terms"), (F.col("id") % 2).alias("y")
    )
    counts_df = checkpoint(hash_terms(terms_df, "terms", 1000))
    checkpoint_dir = new_temp_path(spark, "fit")
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    logistic.fit_logistic_models(
        counts_df, {"y": FeatureSet("counts", 1000)}, max_iterations=1
    )
    assert get_size_bytes(spark, checkpoint_dir) < 6 * n_examples * n_terms


@pytest.mark.parametrize("kind", ["counts", "all different", "all zero"])
def test_sparse_block_loss_statistics_match_dense_computation(kind):
    rng = np.random.default_rng(1)
    dense = rng.poisson(1.5, size=(400, 300)).astype(float)
    dense[0], dense[1], dense[:, 7] = 0, 1, 0
    dense *= {
        "counts": 1,
        "all different": rng.normal(size=dense.shape),
        "all zero": 0,
    }[kind]
    targets = rng.integers(0, 2, (400, 2), np.int8)
    weights = rng.normal(0, 0.1, (301, 2))
    block = joint_fit._SparseBlock.of_entries(
        *np.nonzero(dense), dense[dense != 0], targets
    )
    stats = joint_fit._compute_loss_statistics(
        weights, [0, 1], joint_fit._SparseBlock.from_bytes(block.to_bytes())
    )

    inputs = np.column_stack([dense, np.ones(400)])
    probabilities = 1 / (1 + np.exp(-inputs @ weights))
    assert stats[:-1, 0] == approx(inputs.T @ (probabilities - targets))
    assert stats[:-1, 1] == approx(inputs.T @ (probabilities * (1 - probabilities)))
    assert stats[:-1, 2] == approx(
        np.square(inputs.T) @ (probabilities * (1 - probabilities))
    )


def test_joint_scoring_matches_individual_scoring(examples):
    models = logistic.fit_logistic_variants(examples, MODEL_SPECS)
    joint_df = logistic.with_probabilities(examples, models)
    for name, model in models.items():
        individual_df = examples.withColumn(name, model.probability())
        assert values(joint_df, name, "id") == values(individual_df, name, "id")


def test_new_comment_scoring_has_bounded_job_count(spark, data_root, monkeypatch):
    monkeypatch.setattr(logistic, "_ROWS_PER_TASK", 20_000)
    scores, n_jobs = count_jobs(
        spark, lambda: new_comment_scoring(spark, f"{data_root}/sf0.1")
    )
    assert n_jobs < 150
    assert (
        0.05
        <= scores.filter("label = 'toxic'").groupBy().avg("prediction").first()[0]
        <= 0.35
    )


def test_comment_classification_has_bounded_job_count(spark, data_root, monkeypatch):
    monkeypatch.setattr(logistic, "_ROWS_PER_TASK", 20_000)
    data_dir = f"{data_root}/sf0.1"
    report, n_jobs = count_jobs(
        spark, lambda: toxic_comment_classification(spark, data_dir)
    )
    assert n_jobs < 150 and report.count() == 12
    assert (
        report.filter("label = 'toxic' AND model = 'logistic'").first().test_metric
        >= 0.65
    )
