"""Feature drift between new comments and the labelled baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal
from linemill.models.tfidf import with_bucket
from linemill.operators.cleaning import TextCleaner
from linemill.operators.projection import explode_once
from linemill.plans.comments.features import N_BUCKETS
from linemill.plans.comments.records import comment_records
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import scan_table
from linemill.workspace import checkpoint

# Sentinel term appended to each comment so that one aggregation counts both lemmas and comments.
# Lemmas are never empty, so it cannot collide with one.
_ALL_COMMENTS_MARKER = ""


def comment_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen lemmas and divergence from the labelled baseline for each day of new comments.

    The metric is the Jensen-Shannon divergence, in bits, between the distributions of the hashed
    features that the models use. A rising value means the models need retraining. Both sides are
    pre-aggregated to counts per lemma before the join, so common words do not cause skew.
    """
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    labelled = cleaner.clean(comment_records(spark, data_dir), "line_id")
    baseline_counts = checkpoint(
        explode_once(labelled, "lemmas", "term").groupBy("term").count()
    )

    feed = scan_table(spark, data_dir, "comment_feed").dropDuplicates(["comment_id"])
    feed_terms = cleaner.clean(feed, "comment_id").select(
        F.col("received_at").cast("date").alias("received_date"),
        F.array_append("lemmas", _ALL_COMMENTS_MARKER).alias("terms"),
    )
    daily_terms = explode_once(feed_terms, "terms", "term").groupBy(
        "received_date", "term"
    )
    joined = daily_terms.agg(F.count("*").alias("n")).join(
        baseline_counts, "term", "left"
    )

    n = F.col("n")
    is_lemma = F.col("term") != _ALL_COMMENTS_MARKER
    is_unseen = is_lemma & F.isnull("count")
    conditions = {"n_comments": ~is_lemma, "n_tokens": is_lemma, "n_unseen": is_unseen}
    buckets = (
        with_bucket(joined, "term", N_BUCKETS)
        .groupBy("received_date", "bucket")
        .agg(
            *(
                F.sum(F.when(cond, n).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            F.min(F.when(is_unseen, F.struct(-n, "term"))).alias("top"),
        )
    )
    day_tokens = F.sum("n_tokens").over(Window.partitionBy("received_date"))
    distributions = buckets.withColumns(
        {"p": F.try_divide("n_tokens", day_tokens), "q": _bucket_share(baseline_counts)}
    )
    return distributions.groupBy("received_date").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.min("top")["term"].alias("top_unseen"),
        _js_divergence(F.col("p"), F.col("q")).alias("divergence"),
    )


def _bucket_share(term_counts: DataFrame) -> Column:
    """Return the fraction of all term occurrences in a row's ``bucket``; null if there are none."""
    hashed = with_bucket(term_counts, "term", N_BUCKETS)
    counts = dict(hashed.groupBy("bucket").agg(F.sum("count")).collect())
    per_bucket = nested_literal(
        [counts.get(b, 0) for b in range(N_BUCKETS)], "array<bigint>"
    )
    return F.try_divide(per_bucket[F.col("bucket")], F.lit(sum(counts.values())))


def _js_divergence(p: Column, q: Column) -> Column:
    """Aggregate the Jensen-Shannon divergence over buckets. A bucket in only one distribution adds
    half its probability, so the result is 1 minus the overlap and only shared buckets need rows.
    """
    overlap = p * F.log2((p + q) / p) + q * F.log2((p + q) / q)
    return F.abs(1 - F.sum(F.when(p * q > 0, overlap).when(p * q == 0, 0.0)) / 2)
