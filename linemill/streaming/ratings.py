"""Incremental ingestion of rating files, either appended or upserted to one rating per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.plans.films.catalogue import latest_ratings
from linemill.plans.films.tables import RATINGS
from linemill.sinks.versioned import VersionedTable
from linemill.streaming.job import StreamJob
from linemill.workspace import new_temp_path


class RatingAppendJob(StreamJob):
    """Appends each parsed rating row to ``ratings`` exactly once."""

    source = RATINGS.line_table

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = VersionedTable(spark, f"{folder}/ratings")

    def transform(self, stream: DataFrame) -> DataFrame:
        return RATINGS.parse(stream).select(
            "line_id", "file_name", *RATINGS.layout.names
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


class RatingUpsertJob(StreamJob):
    """Upserts the latest rating for each title into ``current_ratings``.

    Each batch inserts new titles and updates existing ones. The most recent export takes
    precedence, so a late or redelivered file never overwrites a newer rating.
    """

    source = RATINGS.line_table

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = VersionedTable(
            spark, f"{folder}/current_ratings", latest_ratings
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return RATINGS.parse(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings.add(latest_ratings(batch), batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


def rating_append_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the append job with two restarts and return row, rating and vote counts per file."""
    folder = output_dir or new_temp_path(spark, "rating-append")
    ratings_df = RatingAppendJob(spark, folder).replay(data_dir)
    return ratings_df.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count("averagerating").alias("n_rated"),
        F.zeroifnull(F.sum("numvotes")).alias("total_votes"),
    )


def rating_latest_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating files in arrival order and return the current rating for each title."""
    folder = output_dir or new_temp_path(spark, "rating-upsert")
    return RatingUpsertJob(spark, folder).replay(data_dir)
