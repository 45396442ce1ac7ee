"""Multi-level subtotals, similar to SQL grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linemill.sources.inline import create_local_dataframe

GRAND_TOTAL = "all"


def group_by_levels(
    partial_aggs: DataFrame, levels: Mapping[str, Sequence[str]]
) -> GroupedData:
    """Group partial aggregates by the keys of each ``level``, plus the grand total level ``all``.

    Keys that a level does not use are null. Unlike Spark's ``rollup``, this produces a grand total
    even for empty input. To do so it adds a placeholder row of nulls, which aggregates must ignore.
    """
    keys = dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    levels_by_key = {
        key: [level for level in levels if key in levels[level]] for key in keys
    }
    masked_keys = {
        key: F.when(F.col("level").isin(levels_by_key[key]), F.col(key)) for key in keys
    }
    exploded = partial_aggs.withColumn(
        "level", F.explode(F.lit([*levels, GRAND_TOTAL]))
    )
    placeholder = create_local_dataframe(
        partial_aggs.sparkSession, [(GRAND_TOTAL,)], "level string"
    )
    rows = exploded.withColumns(masked_keys).unionByName(
        placeholder, allowMissingColumns=True
    )
    return rows.groupBy("level", *keys)
