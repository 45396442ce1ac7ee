"""Entry points for launching a streaming job by name, for example from a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.cleaning import TextCleaner
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import scan_table
from linemill.streaming import feed, ratings, refresh
from linemill.streaming.job import StreamJob


def build_job(
    spark: SparkSession,
    name: str,
    folder: str,
    data_dir: str | None = None,
    model_dir: str | None = None,
) -> StreamJob:
    """Build a job by name. ``data_dir`` holds the lexicon or ``depts`` for jobs that use them."""

    def require_option(option: str, value: str | None) -> str:
        if value is None:
            raise ValueError(f"The job {name!r} needs {option}.")
        return value

    def build_cleaner() -> TextCleaner:
        return TextCleaner(*read_lexicon(spark, require_option("data_dir", data_dir)))

    builders = {
        "word-counts": lambda: feed.WordCountJob(spark, folder),
        "hourly-counts": lambda: feed.HourlyCountJob(spark, folder),
        "cleaning": lambda: feed.CleaningJob(spark, folder, build_cleaner()),
        "moderation": lambda: feed.ModerationJob(
            spark, folder, build_cleaner(), require_option("model_dir", model_dir)
        ),
        "term-weights": lambda: refresh.TermWeightJob(spark, folder, build_cleaner()),
        "departments": lambda: refresh.DepartmentReportJob(
            spark,
            folder,
            scan_table(spark, require_option("data_dir", data_dir), "depts"),
        ),
        "fuel-model": lambda: refresh.FuelModelJob(spark, folder),
        "append-ratings": lambda: ratings.RatingAppendJob(spark, folder),
        "merge-ratings": lambda: ratings.RatingUpsertJob(spark, folder),
    }
    if name not in builders:
        raise ValueError(
            f"There is no job {name!r}. Choose from: {', '.join(builders)}."
        )
    return builders[name]()


def catch_up_job(
    spark: SparkSession,
    job: str,
    inbox: str,
    output_dir: str,
    data_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files that have landed since its last run."""
    stream_job = build_job(spark, job, output_dir, data_dir, model_dir)
    stream_job.catch_up(inbox)
    return stream_job.result()
