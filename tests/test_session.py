from linemill import session
from linemill.plans.comments.vocabulary import page_keywords
from linemill.sources.tables import table_path
from linemill.storage import get_size_bytes
from tests.compare import get_query_plan, rows


def test_session_with_small_tasks_preserves_other_config(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = spark.conf.getAll
    small, large = (
        session.session_with_small_tasks(spark, size) for size in (0, 8 << 30)
    )
    assert (
        small.conf.get("spark.sql.shuffle.partitions")
        == original_conf["spark.sql.shuffle.partitions"]
    )
    assert large.conf.get("spark.sql.shuffle.partitions") == "1024"
    assert large.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.getAll == original_conf


def test_keyword_shuffle_partitions_scale_with_input_size(
    spark, small_data, monkeypatch
):
    expected = rows(page_keywords(spark, small_data))
    n_bytes = get_size_bytes(spark, table_path(small_data, "comment_lines"))
    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", n_bytes // 19 + 1)
    keywords_df = page_keywords(spark, small_data)
    assert ", 19), ENSURE_REQUIREMENTS" in get_query_plan(keywords_df)
    assert rows(keywords_df) == expected
