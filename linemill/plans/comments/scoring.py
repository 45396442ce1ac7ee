"""Training and persistence of text-only models, and batch scoring of new comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.models.logistic import (
    LogisticModel,
    fit_logistic_models,
    models_from_table,
    models_to_table,
    with_prediction,
    with_probabilities,
)
from linemill.models.tfidf import IdfModel, hash_terms
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments.features import CommentFeatures
from linemill.plans.comments.feed import deduplicate_comments
from linemill.plans.comments.records import LABELS, check_comments, comment_records
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import scan_table
from linemill.storage import glob
from linemill.workspace import new_temp_path


@dataclass(frozen=True)
class CommentScorer:
    """The IDF weights and per-label logistic models needed to score cleaned text."""

    weights: IdfModel
    models: Mapping[str, LogisticModel]

    @classmethod
    def train(
        cls, records: DataFrame, cleaner: TextCleaner, labels: Sequence[str] = LABELS
    ) -> CommentScorer:
        """Train on all labelled records using text features only."""
        features = CommentFeatures.build(
            cleaner.clean(records, "line_id", in_batches=True)
        )
        feature_sets = features.per_label(with_labels=False)
        models = fit_logistic_models(
            features.records, {label: feature_sets[label] for label in labels}
        )
        return cls(features.weights, models)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the small ``term_weights`` and ``models`` tables; the last write commits both."""
        write_table(self.weights.to_table(spark), f"{folder}/term_weights")
        write_table(models_to_table(spark, self.models), f"{folder}/models")

    @staticmethod
    def saved_in(spark: SparkSession, pattern: str) -> list[str]:
        """List the directories matching a glob pattern in which :meth:`save` completed."""
        success_marker = "/models/_SUCCESS"
        return [
            path.removesuffix(success_marker)
            for path in glob(spark, pattern + success_marker)
        ]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CommentScorer:
        """Load a scorer written by :meth:`save`."""
        return cls(
            IdfModel.from_table(spark.read.parquet(f"{folder}/term_weights")),
            models_from_table(spark.read.parquet(f"{folder}/models")),
        )

    def score(self, cleaned: DataFrame) -> DataFrame:
        """Replace ``lemmas`` with a row per ``label`` with ``n_tokens``, probability and prediction.

        The IDF weights come from the training data, so each comment is scored independently.
        """
        passthrough_cols = [name for name in cleaned.columns if name != "lemmas"]
        with_token_count = cleaned.withColumn("n_tokens", F.size("lemmas"))
        tfidf_df = self.weights.rescale(
            hash_terms(with_token_count, "lemmas", self.weights.n_buckets)
        )
        scores = with_probabilities(tfidf_df, self.models).unpivot(
            [*passthrough_cols, "n_tokens"], list(self.models), "label", "probability"
        )
        return with_prediction(
            scores.select(*passthrough_cols, "label", "n_tokens", "probability")
        )


def score_comments(
    feed: DataFrame, cleaner: TextCleaner, model_dir: str, output_dir: str
) -> DataFrame:
    """Score each distinct comment with the saved models and write the ``scores`` table."""
    scorer = CommentScorer.load(feed.sparkSession, model_dir)
    cleaned = cleaner.clean(deduplicate_comments(feed), "comment_id", in_batches=True)
    return write_table(scorer.score(cleaned), f"{output_dir}/scores")


def new_comment_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled comments, save to ``model``, then reload it to score the feed."""
    output_dir = output_dir or new_temp_path(spark, "comment-scoring")
    model_dir = f"{output_dir}/model"
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    CommentScorer.train(comment_records(spark, data_dir), cleaner).save(
        spark, model_dir
    )
    feed = scan_table(spark, data_dir, "comment_feed")
    return score_comments(feed, cleaner, model_dir, output_dir)


def train_scorer_from_files(
    spark: SparkSession, input_dir: str, lexicon_dir: str, model_dir: str
) -> DataFrame:
    """Train and save the six text-only models from a directory of labelled comment files."""
    validated = check_comments(read_lines(spark, input_dir)).stored()
    write_outputs(model_dir, quarantine=validated.rejects)
    scorer = CommentScorer.train(
        validated.records, TextCleaner(*read_lexicon(spark, lexicon_dir))
    )
    scorer.save(spark, model_dir)
    return models_to_table(spark, scorer.models).drop("coefficients")


def score_comments_from_files(
    spark: SparkSession,
    feed_path: str,
    lexicon_dir: str,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Score a Parquet table of new comments with saved models, without training."""
    cleaner = TextCleaner(*read_lexicon(spark, lexicon_dir))
    return score_comments(spark.read.parquet(feed_path), cleaner, model_dir, output_dir)
