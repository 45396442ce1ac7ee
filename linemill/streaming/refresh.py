"""Streaming jobs that refresh reports, IDF weights and models as new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.models.tfidf import bucket_frequencies, hash_terms, idf_table
from linemill.operators.cleaning import TextCleaner
from linemill.plans.comments.features import N_BUCKETS
from linemill.plans.comments.records import check_comments
from linemill.plans.fuel.records import check_fuel
from linemill.plans.fuel.regression import MPG_MODEL
from linemill.plans.staff.departments import (
    filter_known_departments,
    summarize_older_staff,
)
from linemill.plans.staff.records import check_staff
from linemill.sinks.versioned import VersionedTable, sum_by
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import scan_table
from linemill.streaming.job import StreamJob, reused
from linemill.workspace import new_temp_path


class TermWeightJob(StreamJob):
    """Maintain the document frequency of each hashed feature, used to compute its IDF weight."""

    source = "comment_lines"

    def __init__(self, spark: SparkSession, folder: str, cleaner: TextCleaner) -> None:
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.frequencies = VersionedTable(
            spark, f"{folder}/frequencies", sum_by("bucket")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return check_comments(stream).records.select("line_id", "text")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        term_counts = hash_terms(
            self.cleaner.clean(batch, "line_id"), "lemmas", N_BUCKETS
        )
        self.frequencies.add(bucket_frequencies(term_counts), batch_id)

    def result(self) -> DataFrame:
        return idf_table(self.frequencies.read(), N_BUCKETS)


class DepartmentReportJob(StreamJob):
    """Maintain the ``report`` table on employees over 30, with one state row per department."""

    source = "employee_lines"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, depts: DataFrame) -> None:
        super().__init__(spark, folder)
        self.depts = depts
        self.report = VersionedTable(spark, f"{folder}/report")

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize_older_staff(check_staff(stream).records)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch) as summary:
            # Force a full scan: a join may skip one side, but Spark only commits streaming state
            # if the whole batch is consumed.
            summary.count()
            self.report.replace(filter_known_departments(summary, self.depts), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class FuelModelJob(StreamJob):
    """Maintain the fuel-economy model's ``history``: a cumulative fit for each day with new data.

    The state holds one row of sufficient statistics per day, so earlier records are never reread.
    """

    source = "fuel_lines"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = VersionedTable(spark, f"{folder}/history")

    def transform(self, stream: DataFrame) -> DataFrame:
        landed_date = F.col("landed_at").cast("date").alias("landed_date")
        return MPG_MODEL.summarize(check_fuel(stream).records, landed_date)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        models = MPG_MODEL.solve(MPG_MODEL.accumulate(batch, "landed_date"))
        self.history.replace(models.drop("r2", "rmse"), batch_id)

    def result(self) -> DataFrame:
        return self.history.read()


def stream_idf_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the comment lines through :class:`TermWeightJob` and return the IDF weights."""
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    job_dir = output_dir or new_temp_path(spark, "weight-stream")
    return TermWeightJob(spark, job_dir, cleaner).replay(data_dir)


def stream_dept_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the employee lines through :class:`DepartmentReportJob` and return the report."""
    depts = scan_table(spark, data_dir, "depts")
    job_dir = output_dir or new_temp_path(spark, "staff-stream")
    return DepartmentReportJob(spark, job_dir, depts).replay(data_dir)


def stream_fuel_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the fuel lines through :class:`FuelModelJob` and return the model history."""
    job_dir = output_dir or new_temp_path(spark, "fuel-stream")
    return FuelModelJob(spark, job_dir).replay(data_dir)
