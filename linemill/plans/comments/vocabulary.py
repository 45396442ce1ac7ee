"""Vocabulary statistics for the labelled comments by page, label and hash bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.statistics import phi_coefficient
from linemill.models.tfidf import inverse_document_frequency, with_bucket
from linemill.operators.frequencies import DocumentFrequencies
from linemill.operators.ordering import top_per_group
from linemill.operators.partitioning import split_skewed_keys
from linemill.operators.projection import explode_once
from linemill.operators.subtotals import group_by_levels
from linemill.operators.words import find_frequent_words, count_terms
from linemill.plans.comments.cleaning import cleaned_comments
from linemill.plans.comments.features import N_BUCKETS
from linemill.plans.comments.records import LABELS, comment_records
from linemill.session import session_with_small_tasks
from linemill.sources.tables import table_path
from linemill.storage import get_size_bytes
from linemill.workspace import checkpoint

# 2**14 registers give a standard error of 0.8%. A small page's sketch stays small and exact.
_SKETCH_BITS = 14

# Counting lemmas by page takes about 15 times their input size in task memory.
_LEMMA_BYTES_PER_TASK = 3 << 20


def _desc_rounded(column: str, decimals: int) -> Column:
    """Return a descending sort key at limited precision, avoiding slow decimal arithmetic."""
    return F.rint(F.col(column) * 10**decimals).desc()


def page_keywords(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` lemmas per page by TF-IDF score.

    Scores are compared at six decimals so that equal scores tie, and ties are broken by term. There
    are nearly as many (page, term) pairs as tokens, so the job and its result use a cloned session
    whose task count scales with the input size.

    For the same reason, comments are shuffled rather than pairs: the task that receives a page's
    comments counts all its terms, and only its top ``n`` are shuffled again. Skewed pages that are
    too large for one task are partitioned by term.
    """
    n_bytes = get_size_bytes(spark, table_path(data_dir, "comment_lines"))
    spark = session_with_small_tasks(spark, n_bytes)
    # Serialized as JSON, the lemmas take half the space of an array, where Spark pads each element.
    comments = checkpoint(
        cleaned_comments(spark, data_dir).select(
            "page_id", F.to_json("lemmas").alias("lemmas")
        )
    )
    row_bytes = F.octet_length("lemmas")
    non_skewed, skewed = split_skewed_keys(
        comments, "page_id", row_bytes, _LEMMA_BYTES_PER_TASK
    )
    page_terms = _count_lemmas(non_skewed, "page_id").unionByName(
        _count_lemmas(skewed, "page_id")
    )
    # Checkpoint so that no task needs memory for both the aggregation and the sort.
    counts = checkpoint(page_terms.drop("n_records"))
    doc_freqs = checkpoint(
        _count_lemmas(comments).select("term", F.col("n_records").alias("doc_freq"))
    )
    n_records = doc_freqs.filter(F.isnull("term")).select("doc_freq").scalar()
    scored = (
        DocumentFrequencies(doc_freqs)
        .attach(counts.dropna())
        .select(
            "page_id",
            "term",
            "n",
            (
                F.col("n") * inverse_document_frequency(n_records, F.col("doc_freq"))
            ).alias("score"),
        )
    )
    top_terms = top_per_group(
        scored, n, ["page_id"], [_desc_rounded("score", 6), "term"]
    )
    return top_terms.select("page_id", "position", "term", "n", "score")


def _count_lemmas(comments: DataFrame, *group_by: str) -> DataFrame:
    """Count the terms in comments whose ``lemmas`` column is JSON-encoded."""
    lemmas = F.from_json("lemmas", "array<string>")
    return count_terms(comments.withColumn("lemmas", lemmas), "lemmas", group_by)


def label_top_terms(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Return the ``n`` lemmas whose presence correlates most with each label.

    Correlations are compared at nine decimals so that equal ones tie, and ties are broken by term.
    """
    counts = checkpoint(
        count_terms(cleaned_comments(spark, data_dir), "lemmas", flags=LABELS)
    )
    totals = counts.filter(F.isnull("term")).first() or dict.fromkeys(counts.columns, 0)
    label_structs = (
        F.struct(
            F.lit(label).alias("label"),
            F.col(label).alias("n_positive"),
            phi_coefficient(
                F.lit(totals["n_records"]),
                F.lit(totals[label]),
                F.col("n_records"),
                F.col(label),
            ).alias("correlation"),
        )
        for label in LABELS
    )
    correlations = counts.select(
        "term", "n_records", F.inline(F.array(*label_structs))
    ).dropna()
    top_terms = top_per_group(
        correlations, n, ["label"], [_desc_rounded("correlation", 9), "term"]
    )
    return top_terms.select(
        "label", "position", "term", "n_records", "n_positive", "correlation"
    )


def bucket_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lemmas collide in each hash bucket and which is the most frequent."""
    terms = explode_once(cleaned_comments(spark, data_dir), "lemmas", "term")
    counts = with_bucket(terms.groupBy("term").count(), "term", N_BUCKETS)
    all_buckets = spark.range(N_BUCKETS, numPartitions=1).select(
        F.col("id").cast("int")
    )
    most_frequent = F.min(
        F.when(F.isnotnull("term"), F.struct(-F.col("count"), "term"))
    )
    return (
        counts.unionByName(all_buckets.toDF("bucket"), allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.count("term").alias("n_terms"),
            F.zeroifnull(F.sum("count")).alias("n_tokens"),
            most_frequent["term"].alias("top_term"),
            F.max("count").alias("top_term_n"),
        )
    )


def approx_page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and estimate distinct lemmas, per page and overall, to size the feature space.

    The overall estimate comes from the union of the per-page HyperLogLog sketches.
    """
    page_sketches = (
        cleaned_comments(spark, data_dir)
        .select("page_id", F.explode_outer("lemmas").alias("term"))
        .groupBy("page_id")
        .agg(
            F.count("term").alias("n"),
            F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    return group_by_levels(page_sketches, {"page": ["page_id"]}).agg(
        F.zeroifnull(F.sum("n")).alias("n_tokens"),
        F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias(
            "approx_terms"
        ),
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: raw words that make up at least 0.1% of the comment text."""
    records = comment_records(spark, data_dir)
    return find_frequent_words(records, "text", min_share=0.001, max_error=0.0002)
