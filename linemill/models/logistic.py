"""Binary logistic regression, trained on Spark, stored as plain values and scored in Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.concurrency import MAX_CONCURRENT_ACTIONS, Key, run_concurrently
from linemill.functions.vectors import dot_products
from linemill.models.features import FeatureSet
from linemill.models.joint_fit import fit_jointly
from linemill.sources.inline import create_local_dataframe
from linemill.workspace import checkpoint

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Every iteration is a Spark job, so smaller partitions add more scheduling overhead than they save.
_ROWS_PER_TASK = 100_000
# Once every core has a task, partitions grow to this size before another wave of tasks is added.
_MAX_ROWS_PER_TASK = 1_000_000

_MODEL_SCHEMA = (
    "label string, vector string, width int, columns array<string>, "
    "n_examples bigint, n_positive bigint, intercept double, coefficients array<double>, "
    "n_iterations int, loss double"
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model, with coefficients on the original feature scale.

    Single-class training data yields a model with no coefficients and an infinite intercept, which
    always predicts that class. An empty training set is treated as class 0.

    ``n_iterations`` and ``loss`` record the solver's final state, which helps diagnose a fit that
    stalled or hit the iteration limit.
    """

    features: FeatureSet
    n_examples: int
    n_positive: int
    intercept: float
    coefficients: tuple[float, ...] = ()
    n_iterations: int = 0
    loss: float = 0.0

    @property
    def saw_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_examples

    def margin(self) -> Column:
        """Return the log odds of class 1."""
        if not self.coefficients:
            return F.lit(self.intercept)
        return self.features.dot(self.coefficients) + self.intercept

    def probability(self) -> Column:
        """Return the probability of class 1."""
        return 1 / (1 + F.exp(-self.margin()))


def with_probabilities(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Add a class 1 probability column named after each model, reading the shared vector once."""
    if len(models) < 2:
        return df.withColumns(
            {name: model.probability() for name, model in models.items()}
        )
    all_features = FeatureSet.union([model.features for model in models.values()])
    vector_models = {
        name: model
        for name, model in models.items()
        if model.coefficients and all_features.vector
    }
    probabilities = {
        name: model.probability()
        for name, model in models.items()
        if name not in vector_models
    }
    if vector_models:
        weights = [
            model.coefficients[: all_features.width] for model in vector_models.values()
        ]
        df = df.withColumn("_dots", dot_products(all_features.vector, weights))
    for index, (name, model) in enumerate(vector_models.items()):
        margin = F.col("_dots")[index]
        for column, weight in zip(
            model.features.columns, model.coefficients[all_features.width :]
        ):
            margin += F.col(column) * weight
        probabilities[name] = 1 / (1 + F.exp(-(margin + model.intercept)))
    return df.withColumns(probabilities).drop("_dots")


def predict(probability: Column) -> Column:
    """Return 1 where the probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column by thresholding the ``probability`` column."""
    return scored_df.withColumn("prediction", predict(F.col("probability")))


@dataclass(frozen=True)
class TrainingSet:
    """Training examples that are counted and checkpointed once, then reused across fits."""

    rows: DataFrame
    n_rows: int
    n_examples: int
    n_positive: Mapping[str, int]

    @classmethod
    def prepare(
        cls, examples: DataFrame, targets: Collection[str], repeats: str | None = None
    ) -> TrainingSet:
        """Count and checkpoint the examples; see :meth:`counted` and :meth:`stored`."""
        return cls.counted(examples, targets, repeats).stored()

    @classmethod
    def counted(
        cls, examples: DataFrame, targets: Collection[str], repeats: str | None = None
    ) -> TrainingSet:
        """Count the positives of all binary ``targets`` in one pass, without repartitioning.

        ``repeats`` names a frequency weight column: the number of examples each row represents.
        """
        weight = F.col(repeats) if repeats else F.lit(1)
        weighted_sums = (
            F.sum(weight * value) for value in (F.lit(1), *map(F.col, targets))
        )
        totals_df = examples.agg(F.count("*"), *map(F.zeroifnull, weighted_sums))
        n_rows, n_examples, *n_positive = totals_df.first()
        weighted_df = examples.withColumn("_weight", weight)
        return cls(weighted_df, n_rows, n_examples, dict(zip(targets, n_positive)))

    @property
    def n_tasks(self) -> int:
        """The number of partitions to train on, based on the row count and available cores."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(self.n_rows / (n_cores * _MAX_ROWS_PER_TASK))
        return max(min(math.ceil(self.n_rows / _ROWS_PER_TASK), n_waves * n_cores), 1)

    def stored(self) -> TrainingSet:
        """Repartition the rows into ``n_tasks`` partitions and checkpoint them.

        Because this is a shuffle, the upstream scan and filter keep their full parallelism even
        when few rows pass the filter.
        """
        return replace(self, rows=checkpoint(self.rows.repartition(self.n_tasks)))

    def fit(
        self,
        target: str,
        features: FeatureSet,
        penalty: float = 0.0,
        tolerance: float = TOLERANCE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> LogisticModel:
        """Minimise the mean log loss of one target, with an unregularised intercept.

        ``penalty`` is the L2 regularisation strength: the loss gains ``penalty / 2`` times the sum
        of squared coefficients, with the features scaled to unit variance.
        """
        counts = self.n_examples, self.n_positive[target]
        if self.n_positive[target] in (0, self.n_examples):
            intercept = math.inf if self.n_positive[target] else -math.inf
            return LogisticModel(features, *counts, intercept)

        estimator = LogisticRegression(
            weightCol="_weight", regParam=penalty, tol=tolerance, maxIter=max_iterations
        )
        assembled_df = features.assemble(self.rows)
        model = estimator.fit(
            assembled_df.select("features", F.col(target).alias("label"), "_weight")
        )
        coefficients = tuple(model.coefficients.toArray().tolist())
        solver_stats = model.summary.totalIterations, model.summary.objectiveHistory[-1]
        return LogisticModel(
            features, *counts, model.intercept, coefficients, *solver_stats
        )


def fit_logistic(
    examples: DataFrame,
    target: str,
    features: FeatureSet,
    penalty: float = 0.0,
    tolerance: float = TOLERANCE,
    repeats: str | None = None,
) -> LogisticModel:
    """Fit a single model; see :class:`TrainingSet`."""
    return TrainingSet.prepare(examples, [target], repeats).fit(
        target, features, penalty, tolerance
    )


def fit_logistic_models(
    examples: DataFrame,
    features: Mapping[str, FeatureSet],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, LogisticModel]:
    """Fit an independent, unregularised model for each label column."""
    specs = {label: (label, feature_set) for label, feature_set in features.items()}
    return fit_logistic_variants(examples, specs, max_iterations)


def fit_logistic_variants(
    examples: DataFrame,
    specs: Mapping[Key, tuple[str, FeatureSet]],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[Key, LogisticModel]:
    """Fit an independent, unregularised model for each ``(label column, features)`` pair.

    If the examples need more than one task and all models use the same vector column, the models
    are trained jointly and share each pass over the data. Otherwise MLlib fits each model
    separately; small datasets are cheap to rescan.
    """
    training_set = TrainingSet.counted(examples, dict(specs.values()))
    n = training_set.n_examples
    n_positive = training_set.n_positive
    vector_specs = {
        (feature_set.vector, feature_set.width) for _, feature_set in specs.values()
    }
    models = {}
    if training_set.n_rows > _ROWS_PER_TASK and len(vector_specs) == 1:
        joint_specs = {
            key: (label, feature_set, n_positive[label] / n)
            for key, (label, feature_set) in specs.items()
            if 0 < n_positive[label] < n
        }
        results = fit_jointly(
            examples,
            list(joint_specs.values()),
            TOLERANCE,
            max_iterations,
            training_set.n_tasks,
        )
        for (key, (label, feature_set, _)), result in zip(joint_specs.items(), results):
            models[key] = LogisticModel(feature_set, n, n_positive[label], *result)
    else:
        training_set = training_set.stored()
    fits = {
        key: partial(
            training_set.fit, label, feature_set, max_iterations=max_iterations
        )
        for key, (label, feature_set) in specs.items()
        if key not in models
    }
    models |= run_fits(examples.sparkSession, training_set.n_rows, fits)
    return {key: models[key] for key in specs}


def run_fits(
    spark: SparkSession, n_rows: int, fits: Mapping[Key, Callable[[], LogisticModel]]
) -> dict[Key, LogisticModel]:
    """Run several fits of ``n_rows`` rows each, with enough concurrency to saturate the cores.

    MLlib caches a copy of the examples for each running fit, so large fits run sequentially to
    avoid evicting each other's cached data.
    """
    rows_to_fill_cores = 2 * spark.sparkContext.defaultParallelism * _ROWS_PER_TASK
    concurrency = math.ceil(rows_to_fill_cores / max(n_rows, 1))
    return run_concurrently(spark, fits, min(concurrency, MAX_CONCURRENT_ACTIONS))


def models_to_table(
    spark: SparkSession, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Convert models to a DataFrame with one row per label, for reporting and persistence."""
    rows = [
        (label, *astuple(model.features), *astuple(model)[1:])
        for label, model in models.items()
    ]
    return create_local_dataframe(spark, rows, _MODEL_SCHEMA)


def models_from_table(table: DataFrame) -> dict[str, LogisticModel]:
    """Load models from the output of :func:`models_to_table`, sorted by label."""
    return {
        row.label: LogisticModel(
            FeatureSet(row.vector, row.width, tuple(row.columns)),
            row.n_examples,
            row.n_positive,
            row.intercept,
            tuple(row.coefficients),
            row.n_iterations,
            row.loss,
        )
        for row in sorted(table.collect())
    }
