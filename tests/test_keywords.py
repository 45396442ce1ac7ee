import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemill.operators import joins
from linemill.operators.ordering import top_per_group
from linemill.operators.partitioning import split_skewed_keys
from linemill.plans.comments import vocabulary
from linemill.plans.comments.cleaning import cleaned_comments
from linemill.plans.comments.vocabulary import page_keywords
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.tables import make_comment_line, make_file_rows, assign_pages, write_tables


@pytest.fixture(scope="module")
def comments(tmp_path_factory):
    # The comments and the lexicon, including the edge cases, are synthetic test data.
    texts = [
        *((1, f"common busy{i % 7} pair{i // 2} once{i} once{i}") for i in range(60)),
        *((10 + i % 20, f"common pair{i} quiet{i % 3}") for i in range(30)),
        (None, "common pair3 nowhere"),
        (None, "shared"),
        (2, "shared comics comics s quotes naïve 😀 \x00"),
        (3, "s"),
        (4, ""),
        (5, "the ?!"),
        (6, "f e d c b a"),
    ]
    lines = make_file_rows(
        "a.csv", [*(make_comment_line(text) for _, text in texts), "malformed", None]
    )
    lines = assign_pages(lines, [page for page, _ in texts])
    base_forms = {"comics": "comic strip", "quotes": '\\",\n"'}
    return write_tables(
        tmp_path_factory.mktemp("keywords"),
        comment_lines=lines + lines[58:62],
        stop_words=[("the",)],
        noun_forms=[
            *base_forms.items(),
            *((noun, None) for noun in ["", *base_forms.values()]),
        ],
    )


@pytest.fixture(scope="module")
def ranking(spark, comments):
    """Compute the expected TF-IDF rank of every lemma on each page in plain Python."""
    records = cleaned_comments(spark, comments).select("page_id", "lemmas").collect()
    doc_freq = Counter(term for _, lemmas in records for term in set(lemmas))
    ranked = []
    for page in {page for page, _ in records} - {None}:
        counts = Counter(
            term for page_id, lemmas in records if page_id == page for term in lemmas
        )
        scored = [
            (term, n, n * math.log((len(records) + 1) / (doc_freq[term] + 1)))
            for term, n in counts.items()
        ]
        scored.sort(key=lambda row: (-round(row[2], 6), row[0]))
        ranked += [
            (page, position, *row) for position, row in enumerate(scored, start=1)
        ]
    assert {"", "comic strip", '\\",\n"'} <= {row[2] for row in ranked}
    return ranked


@pytest.mark.parametrize("n", [5, 200])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 500, 0])
def test_edge_case_keywords_match_reference_at_any_broadcast_threshold(
    spark, comments, ranking, monkeypatch, broadcast_bytes, n
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expected = [row for row in ranking if row[1] <= n]
    assert_same_rows(page_keywords(spark, comments, n).collect(), expected)


def test_single_document_terms_do_not_force_shuffle_join(spark, comments, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    assert "SortMergeJoin" not in get_query_plan(page_keywords(spark, comments))


def test_large_vocabulary_shuffles_only_rare_terms(spark, comments, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    plan = get_query_plan(page_keywords(spark, comments))
    assert "SortMergeJoin" in plan
    assert "Condition : isnull(doc_freq" in plan


def test_only_skewed_pages_are_ranked_across_multiple_partitions(
    spark, comments, many_tasks, monkeypatch
):
    partition_counts = {}

    def spy_top_per_group(scored_df, *args):
        page_partitions_df = scored_df.select(
            "page_id", F.spark_partition_id()
        ).distinct()
        partition_counts.update(rows(page_partitions_df.groupBy("page_id").count()))
        return top_per_group(scored_df, *args)

    monkeypatch.setattr(vocabulary, "top_per_group", spy_top_per_group)
    page_keywords(spark, comments)
    assert partition_counts[1] > 1
    assert {partition_counts[page] for page in range(10, 30)} == {1}


def test_keys_with_many_or_large_rows_are_treated_as_skewed(spark):
    regular_rows = [(key, 10) for key in range(100) for _ in range(2)]
    skewed_rows = [(100, 10)] * 100 + [(101, 1000)]
    df = spark.createDataFrame(
        [*regular_rows, *skewed_rows, (None, 5000)], "key bigint, size int"
    )
    regular_df, skewed_df = split_skewed_keys(df, "key", F.col("size"), 200)
    assert (rows(regular_df), rows(skewed_df)) == (regular_rows, skewed_rows)
    assert regular_df.rdd.getNumPartitions() == 20
