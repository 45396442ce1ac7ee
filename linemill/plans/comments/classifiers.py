"""Per-label logistic regression and decision tree classifiers and their predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.concurrency import run_concurrently
from linemill.models.logistic import (
    LogisticModel,
    fit_logistic_models,
    models_to_table,
    predict,
    with_prediction,
)
from linemill.models.metrics import (
    ConfusionCounts,
    confusion_matrix,
    log_loss,
    with_empty_groups,
)
from linemill.models.splits import TEST, is_test, is_train
from linemill.models.trees import Tree, fit_trees
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments.features import (
    COMPACT_BUCKETS,
    N_BUCKETS,
    CommentFeatures,
    comment_features,
    unpivot_labels,
)
from linemill.plans.comments.labels import correlate_with_toxic
from linemill.plans.comments.records import LABELS, check_comments
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.inline import create_local_dataframe
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path

# Predictions stabilize early, but reported coefficients require full convergence.
_MAX_ITERATIONS = 1000

_TREE_REPORT_SCHEMA = (
    "label string, num_nodes int, depth int, root_feature int, root_threshold double, "
    "left_feature int, left_threshold double, right_feature int, right_threshold double, "
    "train_accuracy double"
)
_COEFFICIENT_REPORT_SCHEMA = (
    "label string, position int, coefficient double, n_positive bigint, log_loss double"
)


def score_per_label(
    records: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Return one row per record and label with the ``actual`` value and model ``probability``."""
    return unpivot_labels(
        records, actual=F.col, probability=lambda label: models[label].probability()
    )


def _describe_trees(spark: SparkSession, trees: Mapping[str, Tree]) -> DataFrame:
    def to_row(label: str, tree: Tree) -> tuple:
        nodes = (tree, tree.left or Tree(), tree.right or Tree())
        splits = (value for node in nodes for value in (node.feature, node.threshold))
        accuracy = tree.n_correct / tree.n_examples if tree.n_examples else None
        return (label, tree.num_nodes, tree.depth, *splits, accuracy)

    return create_local_dataframe(
        spark, [to_row(*entry) for entry in trees.items()], _TREE_REPORT_SCHEMA
    )


def comment_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model per label on the training split and score every record."""
    features = comment_features(spark, data_dir)
    records = features.records
    models = fit_logistic_models(
        records.filter(is_train()), features.per_label(with_labels=True)
    )
    return with_prediction(score_per_label(records, models))


def comment_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and log loss of the compact models, fitted on all records.

    Position -1 is the intercept. A label with only one class cannot be fitted and yields nulls.
    """
    features = comment_features(spark, data_dir, COMPACT_BUCKETS)
    records = features.records
    feature_sets = features.per_label(with_labels=True)
    models = fit_logistic_models(records, feature_sets, _MAX_ITERATIONS)
    scored = unpivot_labels(
        records, actual=F.col, margin=lambda label: models[label].margin()
    )
    losses = dict(scored.groupBy("label").agg(log_loss("actual", "margin")).collect())

    rows = []
    for label, model in models.items():
        values, loss = (model.intercept, *model.coefficients), losses.get(label)
        if not model.saw_both_classes:
            values, loss = [None] * (1 + len(model.features)), None
        rows += [
            (label, pos, value, model.n_positive, loss)
            for pos, value in enumerate(values, -1)
        ]
    return create_local_dataframe(spark, rows, _COEFFICIENT_REPORT_SCHEMA)


def comment_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the splits, size and training accuracy of each label's depth-2 decision tree."""
    features = comment_features(spark, data_dir)
    trees = fit_trees(
        features.records.filter(is_train()), features.per_label(with_labels=True)
    )
    return _describe_trees(spark, trees)


def comment_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree per label on the training split and return each record's leaf and prediction."""
    features = comment_features(spark, data_dir)
    records = features.records
    feature_sets = features.per_label(with_labels=True)
    trees = fit_trees(records.filter(is_train()), feature_sets)
    leaves = {label: tree.route(feature_sets[label]) for label, tree in trees.items()}
    return unpivot_labels(
        records,
        actual=F.col,
        leaf=leaves.get,
        prediction=lambda label: trees[label].predict(leaves[label]),
    )


def comment_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's train and test confusion matrices, with one row per non-empty cell."""
    return confusion_matrix(comment_tree_predictions(spark, data_dir), "label", "split")


def classify_comments(
    lines: DataFrame,
    cleaner: TextCleaner,
    output_dir: str,
    n_buckets: int = N_BUCKETS,
    with_labels: bool = True,
) -> DataFrame:
    """Clean and vectorize labelled comments, then fit and evaluate both model types per label.

    The features are ``n_buckets`` hashed terms and, if ``with_labels``, the other five labels.
    Returns ``report``, one row per label and model. The metric is the ROC AUC of the 0/1
    predictions for logistic models and accuracy for trees. Also writes ``quarantine``,
    ``label_correlations``, ``logistic_models``, ``trees`` and ``test_predictions``.
    """
    spark = lines.sparkSession
    validated = check_comments(lines).stored()
    cleaned = cleaner.clean(validated.records, "line_id", in_batches=True)
    features = CommentFeatures.build(cleaned, n_buckets)
    records = features.records
    feature_sets = features.per_label(with_labels)
    train_df = records.filter(is_train())
    results = run_concurrently(
        spark,
        {
            "logistic": lambda: fit_logistic_models(train_df, feature_sets),
            "tree": lambda: fit_trees(train_df, feature_sets),
            "input_reports": lambda: write_outputs(
                output_dir,
                quarantine=validated.rejects,
                label_correlations=correlate_with_toxic(features.counts),
            ),
        },
    )
    models = results["logistic"]
    trees = results["tree"]

    def predict_split(split_df: DataFrame) -> DataFrame:
        predictions = unpivot_labels(
            split_df,
            actual=F.col,
            logistic=lambda label: predict(models[label].probability()),
            tree=lambda label: trees[label].predict(
                trees[label].route(feature_sets[label])
            ),
        )
        return predictions.unpivot(
            ["line_id", "label", "split", "actual"],
            ["logistic", "tree"],
            "model",
            "prediction",
        )

    outputs = write_outputs(
        output_dir,
        logistic_models=models_to_table(spark, models),
        trees=_describe_trees(spark, trees),
        test_predictions=predict_split(records.filter(is_test())).drop("split"),
    )
    test_predictions = outputs["test_predictions"].withColumn("split", F.lit(TEST))
    report = _evaluate_models(predict_split(train_df).unionByName(test_predictions))
    return write_table(report, f"{output_dir}/report")


def _evaluate_models(predictions: DataFrame) -> DataFrame:
    train = ConfusionCounts.counted(is_train())
    test = ConfusionCounts.counted(is_test())

    def select_metric(counts: ConfusionCounts) -> Column:
        return F.when(F.col("model") == "logistic", counts.hard_auc).otherwise(
            counts.accuracy
        )

    return (
        with_empty_groups(predictions, label=LABELS, model=["logistic", "tree"])
        .groupBy("label", "model")
        .agg(
            (train.n + test.n).alias("n_records"),
            (train.n_positive + test.n_positive).alias("n_positive"),
            train.n.alias("n_train"),
            test.n.alias("n_test"),
            *test.columns(),
            select_metric(test).alias("test_metric"),
            select_metric(train).alias("train_metric"),
        )
    )


def toxic_comment_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full classification job on the stored comments; see :func:`classify_comments`."""
    return classify_comments(
        read_table(spark, data_dir, "comment_lines"),
        TextCleaner(*read_lexicon(spark, data_dir)),
        output_dir or new_temp_path(spark, "comment-classification"),
    )


def classify_comments_from_files(
    spark: SparkSession,
    input_dir: str,
    lexicon_dir: str,
    output_dir: str,
    n_buckets: int = N_BUCKETS,
    with_labels: bool = True,
) -> DataFrame:
    """Train and evaluate the twelve classifiers on a directory of labelled comment files."""
    cleaner = TextCleaner(*read_lexicon(spark, lexicon_dir))
    lines = read_lines(spark, input_dir)
    return classify_comments(lines, cleaner, output_dir, n_buckets, with_labels)
