"""Document-label joins and toxicity classification for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import count_words
from linemill.models.features import FeatureSet
from linemill.models.logistic import fit_logistic, with_prediction
from linemill.models.splits import is_train, train_test_split
from linemill.models.tfidf import IdfModel, hash_terms
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments.features import N_BUCKETS
from linemill.plans.comments.records import TEST_FRACTION
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import read_table, scan_table
from linemill.workspace import checkpoint


def document_label_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join documents and labels on ``doc_id``; ``side`` shows which are present.

    Words are counted before the join to avoid shuffling the document text.
    """
    word_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", count_words("text").alias("n_words")
    )
    labels = scan_table(spark, data_dir, "labels").withColumn("labelled", F.lit(True))
    join_side = (
        F.when(F.isnull("n_words"), "label_only")
        .when(F.isnull("labelled"), "text_only")
        .otherwise("both")
    )
    joined = word_counts.join(labels, "doc_id", "full")
    return joined.select("doc_id", join_side.alias("side"), "n_words", "toxic")


def document_toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 75% of the labelled documents.

    ``split`` is ``train``, ``test``, or ``unlabelled`` for documents without a 0/1 label.
    """
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    cleaned = cleaner.clean(read_table(spark, data_dir, "documents"), "doc_id")
    hashed = hash_terms(
        cleaned.withColumn("n_tokens", F.size("lemmas")), "lemmas", N_BUCKETS
    )
    labels = scan_table(spark, data_dir, "labels").filter(F.col("toxic").isin(0, 1))
    counts = checkpoint(hashed.join(labels, "doc_id", "left"))

    split = F.when(F.isnull("toxic"), "unlabelled").otherwise(
        train_test_split("doc_id", TEST_FRACTION)
    )
    examples = (
        IdfModel.fit(counts, N_BUCKETS).rescale(counts).withColumn("split", split)
    )
    model = fit_logistic(
        examples.filter(is_train()), "toxic", FeatureSet("tfidf", N_BUCKETS)
    )
    probability = model.probability().alias("probability")
    return with_prediction(
        examples.select(
            "doc_id", "split", F.col("toxic").alias("actual"), "n_tokens", probability
        )
    )
