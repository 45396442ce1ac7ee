"""Test that streaming job output is unaffected by restarts, crashes and out-of-order input."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from linemill.expected_sql import load_expected_sql
from linemill.operators.copies import deduplicate_within_batches
from linemill.streaming import feed, ratings
from tests.compare import assert_matches_sql, get_query_plan, rows, run_sql
from tests.tables import day, write_rows, write_tables

# Maps each job to the SQL query that defines the expected final contents of its table.
JOBS = {
    "word-counts": "stream_word_count",
    "cleaning": "stream_comment_cleaning",
    "term-weights": "stream_idf_refresh",
    "departments": "stream_dept_report",
    "fuel-model": "stream_fuel_regression",
    "merge-ratings": "rating_latest_upsert",
    "append-ratings": "rating_table_load",
}


def run_until_crash(job, input_dir, after_writing):
    """Run the job and simulate a crash in its next micro-batch, before Spark commits that batch."""
    original_write_batch = job.write_batch

    def failing_write_batch(batch, batch_id):
        if after_writing:
            original_write_batch(batch, batch_id)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "write_batch", failing_write_batch)
        job.catch_up(input_dir)


def test_hot_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    )
    deduplicated_rows = rows(deduplicate_within_batches(skewed_df, "id"))
    assert set(deduplicated_rows) == set(rows(skewed_df))
    assert deduplicated_rows.count((0,)) == 3


def test_backfill_resumes_after_crash_and_is_idempotent(
    spark, odd_data, small_data, tmp_path
):
    class FailingAppendJob(ratings.RatingAppendJob):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == 1:
                raise OSError("simulated crash")

    with pytest.raises(StreamingQueryException):
        FailingAppendJob(spark, str(tmp_path)).replay(odd_data)
    resumed_df = ratings.rating_append_restart(spark, odd_data, str(tmp_path))
    assert_matches_sql(resumed_df, load_expected_sql("rating_append_restart"), odd_data)

    rerun_df = ratings.rating_append_restart(spark, odd_data, str(tmp_path))
    assert sorted(rerun_df.inputFiles()) == sorted(resumed_df.inputFiles())
    with pytest.raises(ValueError, match="another table"):
        ratings.rating_append_restart(spark, small_data, str(tmp_path))


def test_rating_upsert_is_idempotent(spark, odd_data, tmp_path):
    job = ratings.RatingUpsertJob(spark, str(tmp_path))
    merged_rows = rows(job.replay(odd_data, deliveries=2))
    duplicate_rows = run_sql("FROM rating_lines", odd_data).fetchall()
    write_rows(tmp_path / "inbox" / "again.parquet", job.source, duplicate_rows)
    job.catch_up(str(tmp_path / "inbox"))
    assert rows(job.result()) == merged_rows


def test_late_and_null_timestamp_comments_are_quarantined_exactly_once(
    spark, odd_data, tmp_path
):
    job = feed.HourlyCountJob(spark, str(tmp_path))
    initial_counts = rows(job.replay(odd_data, deliveries=2))

    inbox = str(tmp_path / "inbox")
    duplicates = run_sql("FROM comment_feed", odd_data).fetchall()
    write_rows(
        f"{inbox}/copies.parquet",
        job.source,
        [*duplicates, (105, 5, None, day(21), "new")],
    )
    run_until_crash(job, inbox, after_writing=True)
    job.catch_up(inbox)
    assert rows(job.result()) == initial_counts
    assert rows(job.late_comments.read(), "comment_id") == [
        (100,),
        (102,),
        (104,),
        (105,),
    ]


def test_no_comments_are_lost_with_out_of_order_single_file_batches(
    spark, sample_data, tmp_path
):
    comments = run_sql("FROM comment_feed", sample_data).fetchall()
    for n in range(4):
        write_rows(tmp_path / "inbox" / f"{n}.parquet", "comment_feed", comments[n::4])
    job = feed.HourlyCountJob(spark, str(tmp_path))
    job.catch_up(str(tmp_path / "inbox"), maxFilesPerTrigger="1")
    assert_matches_sql(
        job.result(), load_expected_sql("stream_page_hourly_counts"), sample_data
    )
    n_counted = sum(n for (n,) in rows(job.result(), "n_comments"))
    assert n_counted + job.late_comments.read().count() == len(
        {row[0] for row in comments}
    )


@pytest.mark.parametrize("thin_copies", [False, True])
def test_arrow_deduplication_is_opt_in(spark, tmp_path, thin_copies):
    job = feed.WordCountJob(spark, str(tmp_path))
    assert not job.thin_copies
    job.thin_copies = thin_copies
    assert (
        "Arrow" in get_query_plan(job.transform(spark.range(1).toDF("comment_id")))
    ) == thin_copies


def test_hourly_windows_are_independent_of_session_time_zone(
    spark, configure, tmp_path
):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_comment = (1, 5, day(9, 2.5), day(9, 3.5), "two words")
    data_dir = write_tables(tmp_path, comment_feed=[dst_gap_comment])
    assert rows(feed.stream_page_hourly_counts(spark, data_dir)) == [
        (5, day(9, 2), 1, 2)
    ]


def test_job_leaves_session_config_unchanged(spark, odd_data, tmp_path):
    original_conf = spark.conf.getAll
    ratings.RatingAppendJob(spark, str(tmp_path)).replay(odd_data, deliveries=1)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
