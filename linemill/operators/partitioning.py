"""Skew-aware partitioning by key, for data where a few keys may be too large for one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import join_lookup
from linemill.workspace import checkpoint

# Hash partitioning can assign several large keys to the same task, so leave room for them.
_LARGE_KEYS_PER_TASK = 4


def split_skewed_keys(
    df: DataFrame, key: str, row_bytes: Column, bytes_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows, repartitioned by key, and skewed rows, not repartitioned.

    Grouping within a key needs no further shuffle in the first DataFrame. A key is skewed if it
    exceeds a quarter of the average task size, so there are only a few such keys per task. Rows
    with a null key are dropped. ``df`` is read three times, so checkpoint it if it is expensive.
    """
    df = df.dropna(subset=key)
    key_sizes = checkpoint(df.groupBy(key).agg(F.sum(row_bytes).alias("_bytes")))
    total_bytes = key_sizes.agg(F.sum("_bytes")).first()[0] or 0
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(math.ceil(total_bytes / bytes_per_task), shuffle_partitions)
    skewed_keys = key_sizes.filter(
        F.col("_bytes") > total_bytes / n_tasks / _LARGE_KEYS_PER_TASK
    ).select(key)
    return (
        join_lookup(df, skewed_keys, [key], "left_anti").repartition(n_tasks, key),
        join_lookup(df, skewed_keys, [key], "left_semi"),
    )
