"""Test that backfills read their table in place, in bounded batches, and resume after failures."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linemill.expected_sql import load_expected_sql, has_expected_sql
from linemill.plans.comments import scoring
from linemill.queries import all_queries
from linemill.sinks.versioned import VersionedTable
from linemill.sources.tables import scan_table, table_path
from linemill.streaming import job as stream_job
from linemill.streaming.backfill import plan_slices
from linemill.streaming.feed import stream_comment_moderation
from linemill.streaming.ratings import RatingAppendJob
from tests.ahead import run_in_background
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.tables import make_file_rows, write_rows

STREAMING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if ".streaming." in query.__module__
}


@pytest.fixture(scope="module")
def fatal_paths():
    """Yield a set of path prefixes for fault injection. The first write under each one fails."""
    prefixes = set()

    def inject_failure(write):
        def wrapper(*args):
            bound_args = inspect.signature(write).bind(*args).arguments
            path = (
                bound_args.get("path")
                or f"{Path(bound_args['self'].path).parent}/batch-{bound_args['last']}"
            )
            for prefix in filter(path.startswith, list(prefixes)):
                prefixes.remove(prefix)
                raise OSError("simulated crash")
            return write(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            stream_job, "publish_text", inject_failure(stream_job.publish_text)
        )
        patch.setattr(scoring, "write_table", inject_failure(scoring.write_table))
        patch.setattr(VersionedTable, "_write", inject_failure(VersionedTable._write))
        yield prefixes


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd_data, tmp_path_factory, fatal_paths):
    root = tmp_path_factory.mktemp("interrupted")

    def crash_and_resume(name):
        query = STREAMING_QUERIES[name]
        job_dir = str(root / name)
        for failure_point in ("backfill/00000001", "batch-1", "backfill/_finished"):
            fatal_paths.add(f"{job_dir}/{failure_point}")
            with pytest.raises(
                (OSError, StreamingQueryException), match="simulated crash"
            ):
                query(spark, odd_data, job_dir)
        resumed_df = query(spark, odd_data, job_dir)
        if has_expected_sql(name):
            assert_matches_sql(resumed_df, load_expected_sql(name), odd_data)
        else:
            assert_same_rows(resumed_df.collect(), query(spark, odd_data).collect())

    yield from run_in_background(request, crash_and_resume)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_query_resumes_after_delivery_and_batch_failures(interrupted_runs, name):
    interrupted_runs[name].result()


def test_moderation_reuses_first_complete_model_and_queues_comments_exactly_once(
    spark, small_data, tmp_path, fatal_paths
):
    # Simulate the partial output of a run that crashed between writing the model's two tables.
    (tmp_path / "model" / "0" / "term_weights").mkdir(parents=True)
    fatal_paths.add(f"{tmp_path}/batch-2")
    with pytest.raises(StreamingQueryException):
        stream_comment_moderation(spark, small_data, str(tmp_path))
    totals_df = stream_comment_moderation(spark, small_data, str(tmp_path))
    assert len(list(tmp_path.glob("model/*/models"))) == 1
    queued_ids = rows(
        VersionedTable(spark, f"{tmp_path}/review_queue").read(), "comment_id"
    )
    assert (
        len(queued_ids)
        == len(set(queued_ids))
        == sum(n for (n,) in rows(totals_df, "n_flagged"))
        > 0
    )


@pytest.fixture
def four_files(tmp_path):
    for day in (1, 2, 3, 4):
        path = (
            f"{table_path(str(tmp_path / 'da ta'), 'rating_lines')}/{9 - day}.parquet"
        )
        write_rows(
            path,
            "rating_lines",
            make_file_rows(f"{day}.tsv", ["header", f"tx{day}\t5\t1"], day),
        )
    return str(tmp_path / "da ta")


def test_large_table_is_replayed_file_by_file_in_arrival_order(
    spark, four_files, tmp_path
):
    slices = plan_slices(
        scan_table(spark, four_files, "rating_lines"), "landed_at", 3, max_bytes=1
    )
    assert [(Path(*s.files).stem, s.start, s.end) for s in slices.values()] == [
        (stem, None, None) for stem in "8765"
    ]
    ratings_df = RatingAppendJob(spark, str(tmp_path / "job")).replay(
        four_files, batch_bytes=1
    )
    assert rows(ratings_df, "tconst") == [("tx1",), ("tx2",), ("tx3",), ("tx4",)]
    batch_dirs = {path.parent for path in (tmp_path / "job").rglob("*.parquet")}
    assert [batch_dir.parent.name for batch_dir in batch_dirs] == ["ratings"] * 4


def test_stopping_stream_externally_aborts_backfill(spark, four_files, tmp_path):
    class ImmediatelyStoppedJob(RatingAppendJob):
        def start(self, stream, **trigger):
            query = super().start(stream, **trigger)
            query.stop()
            return query

    job_dir = str(tmp_path / "job")
    with pytest.raises((InterruptedError, StreamingQueryException)):
        ImmediatelyStoppedJob(spark, job_dir).replay(four_files)
    with pytest.raises(RuntimeError, match="finished first"):
        RatingAppendJob(spark, job_dir).catch_up(four_files)
    assert RatingAppendJob(spark, job_dir).replay(four_files).count() == 4
