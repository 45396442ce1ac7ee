"""Streaming jobs on the comment feed, which has at-least-once delivery.

The only streaming state is the set of ids used for deduplication. Aggregates are not kept in state:
each batch writes its own partial sums, so its cost depends on the batch size rather than on the
number of words or pages seen so far.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import count_words
from linemill.operators.cleaning import TextCleaner, clean_text_columns
from linemill.operators.copies import deduplicate_within_batches
from linemill.operators.words import word_counts
from linemill.plans.comments.records import comment_records
from linemill.plans.comments.scoring import CommentScorer
from linemill.sinks.versioned import VersionedTable, sum_by
from linemill.sources.lexicon import read_lexicon
from linemill.streaming.job import StreamJob, reused
from linemill.workspace import new_temp_path


class FeedJob(StreamJob):
    """Base job that deduplicates comments in any arrival order by keeping all ids in state.

    Set ``thin_copies`` if a single comment may be delivered millions of times. Each task then drops
    duplicates locally before the shuffle, at the cost of passing its rows through Python.
    """

    source = "comment_feed"
    arrival = "received_at"
    thin_copies = False

    def transform(self, stream: DataFrame) -> DataFrame:
        if self.thin_copies:
            stream = deduplicate_within_batches(stream, "comment_id")
        return stream.dropDuplicates(["comment_id"])


class WordCountJob(FeedJob):
    """Incrementally maintains the ``word_counts`` table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = VersionedTable(spark, f"{folder}/word_counts", sum_by("word"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(word_counts(batch, "text"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CleaningJob(FeedJob):
    """Appends each comment's cleaned text to ``clean_comments``."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: TextCleaner) -> None:
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.comments = VersionedTable(spark, f"{folder}/clean_comments")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = self.cleaner.clean(batch, "comment_id")
        output_df = cleaned.select(
            "comment_id", "page_id", "posted_at", *clean_text_columns()
        )
        self.comments.add(output_df, batch_id)

    def result(self) -> DataFrame:
        return self.comments.read()


class HourlyCountJob(FeedJob):
    """Maintains comment and word counts per page and posting hour in ``hourly_counts``.

    Comments that have no ``posted_at`` or arrive over an hour after it go to ``late_comments``.
    Lateness is evaluated per row because the sender's clock can be heavily skewed, so an event-time
    watermark would drop on-time comments.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        merge_counts = sum_by("page_id", "hour_start")
        self.counts = VersionedTable(spark, f"{folder}/hourly_counts", merge_counts)
        self.late_comments = VersionedTable(spark, f"{folder}/late_comments")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deadline = F.col("posted_at") + F.expr("INTERVAL 1 HOUR")
        is_on_time = deadline.isNotNull() & (F.col("received_at") <= deadline)
        with reused(batch) as comments:
            counts = (
                comments.filter(is_on_time)
                .groupBy("page_id", _truncate_to_hour("posted_at").alias("hour_start"))
                .agg(
                    F.count("*").alias("n_comments"),
                    F.sum(count_words("text")).alias("n_words"),
                )
            )
            self.counts.add(counts, batch_id)
            self.late_comments.add(comments.filter(~is_on_time), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return F.col(time_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


class ModerationJob(FeedJob):
    """Scores comments with a saved toxicity model, writing ``review_queue`` and ``page_totals``."""

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: TextCleaner, model_dir: str
    ) -> None:
        super().__init__(spark, folder)
        saved_scorer = CommentScorer.load(spark, model_dir)
        self.scorer = CommentScorer(
            saved_scorer.weights, {"toxic": saved_scorer.models["toxic"]}
        )
        self.cleaner = cleaner
        self.review_queue = VersionedTable(spark, f"{folder}/review_queue")
        self.totals = VersionedTable(spark, f"{folder}/page_totals", sum_by("page_id"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with_working_text = batch.withColumn("working_text", F.col("text"))
        cleaned = self.cleaner.clean(with_working_text, "comment_id", "working_text")
        with reused(self.scorer.score(cleaned)) as scored:
            totals = scored.groupBy("page_id").agg(
                F.count("*").alias("n_comments"),
                F.sum("prediction").alias("n_flagged"),
                F.sum("probability").alias("probability_sum"),
            )
            self.totals.add(totals, batch_id)
            flagged = scored.filter(F.col("prediction") == 1)
            self.review_queue.add(
                flagged.select(*batch.columns, "probability"), batch_id
            )

    def result(self) -> DataFrame:
        mean_probability = (F.col("probability_sum") / F.col("n_comments")).alias(
            "mean_probability"
        )
        return self.totals.read().select(
            "page_id", "n_comments", "n_flagged", mean_probability
        )


def stream_word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through :class:`WordCountJob` and return the word counts."""
    folder = output_dir or new_temp_path(spark, "word-stream")
    return WordCountJob(spark, folder).replay(data_dir)


def stream_comment_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through :class:`CleaningJob` and return the cleaned comments."""
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    folder = output_dir or new_temp_path(spark, "cleaning-stream")
    return CleaningJob(spark, folder, cleaner).replay(data_dir)


def stream_page_hourly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through :class:`HourlyCountJob` and return the hourly counts."""
    folder = output_dir or new_temp_path(spark, "hourly-stream")
    return HourlyCountJob(spark, folder).replay(data_dir)


def stream_comment_moderation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through :class:`ModerationJob`, training the toxicity model once.

    A resumed run loads the saved model. Each save attempt writes to a separate directory.
    """
    folder = output_dir or new_temp_path(spark, "moderation-stream")
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    model_dir = min(CommentScorer.saved_in(spark, f"{folder}/model/*"), default=None)
    if model_dir is None:
        model_dir = f"{folder}/model/{uuid4().hex}"
        scorer = CommentScorer.train(
            comment_records(spark, data_dir), cleaner, ["toxic"]
        )
        scorer.save(spark, model_dir)
    return ModerationJob(spark, folder, cleaner, model_dir).replay(data_dir)
