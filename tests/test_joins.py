import pytest
from pyspark.sql import functions as F

from linemill.operators import joins
from linemill.sources.inline import create_local_dataframe
from tests.compare import get_query_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and a third have null keys."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    return spark.range(6000).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    entries = [(key, f"v{key}") for key in range(0, 600, 2)] + [
        (0, "again"),
        (None, "no key"),
    ]
    return create_local_dataframe(spark, entries, "key bigint, value string")


@pytest.fixture
def large_lookups(monkeypatch, many_tasks):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_query_plan(
        joins.join_lookup(facts, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(large_lookups, facts, lookup, how):
    joined_df = joins.join_lookup(facts, lookup, ["key"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert rows(joined_df) == rows(facts.join(lookup, "key", how))


def test_hot_keys_are_salted_across_partitions(large_lookups, facts, lookup):
    joined_df = joins.join_lookup(facts, lookup, ["key"], "left")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_keys_beyond_salting_limit_still_join(
    large_lookups, monkeypatch, facts, lookup
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    assert rows(joins.join_lookup(facts, lookup, ["key"])) == rows(
        facts.join(lookup, "key")
    )


def test_full_outer_join_is_rejected(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.join_lookup(facts, lookup, ["key"], "full")
