"""K-fold cross-validation for tuning the regularisation penalty of a logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.models.features import FeatureSet
from linemill.models.logistic import TrainingSet, run_fits
from linemill.models.metrics import evaluate_probabilities


def cross_validate(
    examples: DataFrame,
    target: str,
    features: FeatureSet,
    penalties: Sequence[float],
    n_folds: int,
) -> DataFrame:
    """Compute validation metrics for each ``penalty`` and each value of the ``fold`` column.

    All penalties use the same folds, and one pass scores each example with its out-of-fold models.
    """
    fold = F.col("fold")
    train_sets = [
        TrainingSet.prepare(examples.filter(fold != k), [target])
        for k in range(n_folds)
    ]
    fits = {
        (penalty, k): partial(train_sets[k].fit, target, features, penalty)
        for penalty, k in product(penalties, range(n_folds))
    }
    models = run_fits(
        examples.sparkSession, max(training.n_rows for training in train_sets), fits
    )

    def score_out_of_fold(penalty: float) -> Column:
        probs = (
            F.when(fold == k, models[penalty, k].probability()) for k in range(n_folds)
        )
        return F.struct(
            F.lit(penalty).alias("penalty"), F.coalesce(*probs).alias("probability")
        )

    with_scores = examples.withColumn(
        "scores", F.array(*map(score_out_of_fold, penalties))
    )
    scored_df = with_scores.select(
        fold, F.col(target).alias("actual"), F.inline_outer("scores")
    )
    return evaluate_probabilities(scored_df, ["penalty", "fold"])
