"""Feature extraction for the comment classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.vectors import array_sum, active_values
from linemill.models.features import FeatureSet
from linemill.models.tfidf import IdfModel, explode_counts, hash_terms
from linemill.plans.comments.cleaning import cleaned_comments
from linemill.plans.comments.records import LABELS, with_split
from linemill.sinks.outputs import write_table
from linemill.workspace import checkpoint

# Hash bucket counts for the full feature set and for a compact one small enough to inspect.
N_BUCKETS = 1000
COMPACT_BUCKETS = 20


@dataclass(frozen=True)
class CommentFeatures:
    """Hashed term counts and labels for each record, plus the IDF weights fitted on the counts.

    The counts are checkpointed, so text cleaning runs once no matter how many models are fitted.
    """

    counts: DataFrame
    weights: IdfModel

    @classmethod
    def build(cls, cleaned: DataFrame, n_buckets: int = N_BUCKETS) -> CommentFeatures:
        """Build features from records with ``line_id``, ``lemmas`` and the six label columns."""
        hashed = hash_terms(
            cleaned.select("line_id", *LABELS, "lemmas"), "lemmas", n_buckets
        )
        counts = checkpoint(hashed)
        return cls(counts, IdfModel.fit(counts, n_buckets))

    @property
    def records(self) -> DataFrame:
        """Each record's ``line_id``, labels, ``split`` and ``tfidf`` vector."""
        return with_split(self.weights.rescale(self.counts))

    def per_label(self, with_labels: bool) -> dict[str, FeatureSet]:
        """Return each label's feature set: TF-IDF, then the other five labels if ``with_labels``.

        Label features help audit existing labels but are unavailable when scoring new comments.
        """
        n_buckets = self.weights.n_buckets
        return {
            label: FeatureSet(
                "tfidf", n_buckets, _other_labels(label) if with_labels else ()
            )
            for label in LABELS
        }

    def labelled_sets(self) -> DataFrame:
        """Return one row per record and ``label`` with its ``target`` and ``features`` vector.

        This is the input format that MLlib estimators expect.
        """
        other_label_fns = {
            f"other_{index}": lambda label, index=index: F.col(
                _other_labels(label)[index]
            )
            for index in range(len(LABELS) - 1)
        }
        unpivoted = unpivot_labels(
            self.records, "tfidf", target=F.col, **other_label_fns
        )
        assembled = FeatureSet(
            "tfidf", self.weights.n_buckets, tuple(other_label_fns)
        ).assemble(unpivoted)
        return assembled.select("line_id", "label", "split", "target", "features")


def _other_labels(label: str) -> tuple[str, ...]:
    return tuple(other for other in LABELS if other != label)


def unpivot_labels(
    records: DataFrame, *keep_cols: str, **columns: Callable[[str], Column]
) -> DataFrame:
    """Return one row ``(line_id, label, split, *keep_cols, *columns)`` per record and label.

    Each function in ``columns`` maps a label to that column's expression. The values are computed
    in wide format first, because a projection evaluates them faster than a generator does.
    """
    wide_cols = {
        f"{name}_of_{label}": columns[name](label)
        for label in LABELS
        for name in columns
    }

    def build_struct(label: str) -> Column:
        fields = (F.col(f"{name}_of_{label}").alias(name) for name in columns)
        return F.struct(F.lit(label).alias("label"), *fields)

    unpivoted = records.withColumns(wide_cols).select(
        "*", F.inline(F.array(*map(build_struct, LABELS)))
    )
    return unpivoted.select("line_id", "label", "split", *keep_cols, *columns)


def comment_features(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> CommentFeatures:
    """Build the features for the stored comments."""
    return CommentFeatures.build(
        cleaned_comments(spark, data_dir, in_batches=True), n_buckets
    )


def comment_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw term counts, hashed into the compact feature set's 20 buckets."""
    hashed = hash_terms(cleaned_comments(spark, data_dir), "lemmas", COMPACT_BUCKETS)
    return explode_counts(hashed, "line_id")


def comment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency and TF-IDF weight of each record's non-empty buckets."""
    features = comment_features(spark, data_dir)
    weight = F.col("tf") * features.weights.of_bucket(F.col("bucket"))
    return explode_counts(features.counts, "line_id").withColumn("weight", weight)


def comment_label_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize every feature vector in the six labelled datasets.

    The datasets are registered for training as the temp view ``comment_examples``. They hold six
    copies of each TF-IDF vector, so they are written (partitioned by label) only on request.
    """
    examples = comment_features(spark, data_dir).labelled_sets()
    if output_dir:
        examples = write_table(
            examples, f"{output_dir}/comment_examples", partition_by="label"
        )
    examples.createOrReplaceTempView("comment_examples")
    features = FeatureSet("features", N_BUCKETS + len(LABELS) - 1)
    values = active_values("features")
    label_flags = (
        features.value_at(i).cast("int") for i in range(N_BUCKETS, len(features))
    )
    return examples.select(
        "line_id",
        "label",
        "target",
        F.size(F.array_remove(values, 0.0)).alias("n_nonzero"),
        array_sum(values).alias("feature_sum"),
        features.dot(range(1, len(features) + 1)).alias("position_sum"),
        F.concat_ws("", *label_flags).alias("other_labels"),
    )
