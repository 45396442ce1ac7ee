import threading
import time
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pytest import approx

from linemill.models import logistic
from linemill.models.features import FeatureSet
from linemill.models.splits import assign_fold, train_test_split
from linemill.models.trees import Tree, fit_trees
from linemill.models.tuning import cross_validate
from linemill.workspace import checkpoint
from tests import brute_force
from tests.compare import rows, values

FEATURES = FeatureSet("vector", 4, ("extra",))

_random = np.random.default_rng(3)
X = _random.integers(-2, 4, size=(400, 5)) * (_random.random((400, 5)) < 0.6) * 0.5
Y = (
    _random.random(400) < brute_force.predict_proba(X, np.array([-0.5, 2, -3, 0, 0, 1]))
).astype(int)
Z = ((X[:, 4] > 0.6) | (X[:, 2] < -0.6)).astype(int)


@pytest.fixture(scope="module")
def examples(spark):
    def make_row(index):
        nonzero = {i: float(value) for i, value in enumerate(X[index, :4]) if value}
        vector = (
            Vectors.sparse(4, nonzero) if index % 5 else Vectors.dense(X[index, :4])
        )
        return index, vector, float(X[index, 4]), int(Y[index]), int(Z[index])

    columns = ["id", "vector", "extra", "y", "z"]
    return checkpoint(spark.createDataFrame(map(make_row, range(len(X))), columns))


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_logistic_fit_matches_newtons_method(examples, penalty):
    model = logistic.fit_logistic(examples, "y", FEATURES, penalty, tolerance=1e-12)
    expected = brute_force.logistic(X, Y, penalty)
    assert [model.intercept, *model.coefficients] == approx(expected, abs=1e-5)
    assert 0 < model.n_iterations < logistic.MAX_ITERATIONS
    assert penalty or model.loss == approx(brute_force.log_loss(X, Y, expected))
    scored_df = examples.withColumn("p", model.probability())
    assert values(scored_df, "p", "id") == approx(
        brute_force.predict_proba(X, expected), abs=1e-5
    )


@pytest.mark.parametrize(
    ("condition", "probability"), [("y = 0", 0), ("y = 1", 1), ("false", 0)]
)
def test_single_class_fit_predicts_constant_probability(
    spark, examples, condition, probability
):
    model = logistic.fit_logistic(examples.filter(condition), "y", FEATURES)
    assert not model.saw_both_classes
    assert rows(examples.select(model.probability()).distinct()) == [(probability,)]
    assert logistic.models_from_table(
        logistic.models_to_table(spark, {"y": model})
    ) == {"y": model}


@pytest.mark.parametrize(
    ("n_rows", "together"), [(0, True), (1000, True), (10**7, False)]
)
def test_only_small_fits_run_concurrently(spark, n_rows, together):
    def fit():
        time.sleep(0.3)
        return threading.get_ident()

    thread_ids = logistic.run_fits(spark, n_rows, dict.fromkeys(range(6), fit))
    assert (len(set(thread_ids.values())) > 1) == together


def test_selective_filter_preserves_scan_parallelism(spark):
    task_attempts = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def record_task(batches):
        task_attempts.add(
            [(TaskContext.get().stageId(), TaskContext.get().partitionId())]
        )
        yield from batches

    corpus_df = spark.range(0, 6000, numPartitions=6).mapInArrow(record_task, "id long")
    labelled_df = corpus_df.filter("id % 100 = 0").selectExpr(
        "id", "int(id % 300 = 0) AS y"
    )
    assert (
        logistic.fit_logistic(labelled_df, "y", FeatureSet(columns=("id",))).n_examples
        == 60
    )
    assert set(Counter(stage for stage, _ in set(task_attempts.value)).values()) == {6}


def test_cross_validation_uses_out_of_fold_predictions(examples):
    folds_df = examples.withColumn("fold", F.col("id") % 2)
    results = cross_validate(folds_df, "y", FEATURES, [0.0, 10.0], 2).collect()
    assert len(results) == 4
    for result in results:
        held_out = np.arange(len(X)) % 2 == result.fold
        weights = brute_force.logistic(X[~held_out], Y[~held_out], result.penalty)
        auc = brute_force.roc_auc(
            Y[held_out], brute_force.predict_proba(X[held_out], weights).round(12)
        )
        assert (result.n, result.roc_auc) == approx((200, auc), abs=1e-3)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_tree_predictions_match_mllib(examples, depth):
    trees = fit_trees(examples, {"y": FEATURES, "z": FEATURES}, depth)
    assembled_df = FEATURES.assemble(examples)
    for label, tree in trees.items():
        mllib_tree = DecisionTreeClassifier(labelCol=label, maxDepth=depth).fit(
            assembled_df
        )
        predictions_df = mllib_tree.transform(assembled_df).withColumn(
            "ours", tree.predict(tree.route(FEATURES))
        )
        assert (tree.num_nodes, tree.depth) == (mllib_tree.numNodes, mllib_tree.depth)
        assert predictions_df.filter("ours != prediction").isEmpty()
        assert (
            predictions_df.filter(F.col("ours") == F.col(label)).count()
            == tree.n_correct
        )


def test_tree_finds_positive_and_negative_thresholds(examples):
    tree = fit_trees(examples, {"z": FEATURES})["z"]
    assert (tree.feature, tree.threshold) == (4, 0.75)
    assert (tree.left.feature, tree.left.threshold) == (2, -0.75)
    assert rows(examples.select(tree.route(FEATURES), "z").distinct()) == [
        ("LL", 1),
        ("LR", 0),
        ("R", 1),
    ]


def test_trees_are_unchanged_when_labels_exceed_key_capacity(examples):
    label_copies = {f"copy_{n}": F.col("yz"[n % 2]) for n in range(24)}
    trees = fit_trees(
        examples.withColumns(label_copies), dict.fromkeys(label_copies, FEATURES)
    )
    original_trees = fit_trees(examples, dict.fromkeys("yz", FEATURES))
    assert list(trees.values()) == list(original_trees.values()) * 12


def test_pure_node_is_not_split(examples):
    tree = fit_trees(examples.filter("y = 1"), {"y": FeatureSet(columns=("extra",))})[
        "y"
    ]
    assert tree == Tree(Y.sum(), Y.sum())


def test_pruning_merges_leaves_with_same_prediction_and_ties_predict_zero():
    assert Tree(10, 3, 0, 0.5, Tree(6, 3), Tree(4, 0)).pruned() == Tree(10, 3)


def test_split_and_fold_assignment_depend_only_on_key(spark):
    def assign_splits(n_partitions):
        keys_df = spark.range(0, 30_000, 3).repartition(n_partitions)
        return rows(
            keys_df.select("id", train_test_split("id", 0.25), assign_fold("id", 3))
        )

    assignments = assign_splits(1)
    assert assignments == assign_splits(7)
    for fold in range(3):
        is_test = [split == "test" for _, split, f in assignments if f == fold]
        assert len(is_test) == approx(10_000 / 3, rel=0.05)
        assert np.mean(is_test) == approx(0.25, abs=0.03)
