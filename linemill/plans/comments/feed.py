"""Feed of new, unlabelled comments. Delivery is at-least-once, so it may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.ordering import with_row_number
from linemill.operators.words import word_counts
from linemill.sources.tables import scan_table


def deduplicate_comments(feed: DataFrame) -> DataFrame:
    """Return each distinct comment's ID and text, deduplicating map-side before the shuffle."""
    return feed.select("comment_id", "text").dropDuplicates(["comment_id"])


def sorted_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the new comments and number them in code point order."""
    counts = word_counts(
        deduplicate_comments(scan_table(spark, data_dir, "comment_feed")), "text"
    )
    return with_row_number(counts, ["word"], "position", start=1)
