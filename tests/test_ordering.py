from random import Random

import pytest
from pyspark.sql import functions as F

from linemill.operators import ordering
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, partitions
):
    words = [
        f"{prefix}{n}" for prefix in ("a", "Z", "é", "\uff45", "😠") for n in range(200)
    ]
    df = create_local_dataframe(
        spark, [(word,) for word in words], "word string"
    ).repartition(partitions)
    numbered_df = ordering.with_row_number(df, ["word"], "place", start=1)
    assert rows(numbered_df, "place", "word") == list(enumerate(sorted(words), start=1))


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_totals_for_groups_spanning_range_partitions(spark, group_by):
    rng = Random(0)
    keys = ["hot"] * 6 + [None] * 3 + list("abcde")
    data = [(rng.choice(keys), step, rng.randint(-5, 9)) for step in range(600)]
    df = create_local_dataframe(spark, data, "key string, step int, amount int")

    totals_df = ordering.with_running_totals(
        df, group_by, [F.desc("step")], {"x": F.col("amount")}
    )

    def expected_row(key, step):
        group = [row for row in data if row[0] == key or not group_by]
        return (
            step,
            sum(a for _, s, a in group if s > step),
            sum(a for _, _, a in group),
        )

    assert rows(totals_df, "step", "x_before", "x_total") == [
        expected_row(k, s) for k, s, _ in data
    ]


def test_top_n_rows_overall_and_per_group(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    assert values(ordering.top_n_rows(df, 3, [F.desc("id")]), "id", "position") == [
        99,
        98,
        97,
    ]
    top_df = ordering.top_per_group(df, 2, ["key"], ["id"])
    assert rows(top_df, "key", "position", "id") == [
        (0, 1, 0),
        (0, 2, 2),
        (1, 1, 1),
        (1, 2, 3),
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    data = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("b", 0, 0, "only"),
    ]
    df = create_local_dataframe(
        spark, data, "key string, day int, serial int, value string"
    )
    latest_df = ordering.latest_per_key(df, "key", ["day", "serial"])
    assert rows(latest_df) == data[2:]
