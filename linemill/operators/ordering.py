"""Row numbers, running totals and top-N, without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal
from linemill.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def top_n_rows(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits at most ``n`` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_per_group(
    df: DataFrame, n: int, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark also applies the
    limit before the shuffle, so even a skewed group shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Uses map-side aggregation."""
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    The rows are range-partitioned, sorted and checkpointed, with one range per shuffle partition.
    Each partition numbers its own rows, offset by the row count of the preceding partitions. Range
    partitioning reads the input twice, so checkpoint it first if it is expensive to compute.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(
                    _PARTITION_OFFSET_MASK
                ),
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = nested_literal(
        list(accumulate(preceding_sizes, initial=start)), "array<bigint>"
    )
    return partitioned.select(
        *df.columns, (offsets[F.col("_range")] + F.col("_place")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's exclusive running sum, ``<name>_before``, and group sum, ``<name>_total``.

    ``order_by`` must have no ties within a group, so aggregate tied rows first. A window over a
    whole group would run in a single task. Instead, the rows are range-partitioned into roughly
    equal sizes and the window runs per segment (a group's rows within one partition). Groups that
    span several partitions then add the sums of their other segments.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_part", F.struct(F.spark_partition_id().alias("_range"), *group_by)
        )
    )
    segment_window = Window.partitionBy("_part").orderBy(*order_by)
    all_rows = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = segment_window.rowsBetween(Window.unboundedPreceding, -1)

    totals = {}
    for name, value in values.items():
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        totals[before_col] = F.zeroifnull(before_col) + F.zeroifnull(
            F.sum(value).over(preceding_rows)
        )
        totals[total_col] = F.coalesce(total_col, F.sum(value).over(all_rows))
    boundary_totals = F.broadcast(
        _partition_boundary_totals(partitioned, group_by, values)
    )
    return (
        partitioned.join(boundary_totals, "_part", "left")
        .withColumns(totals)
        .drop("_part")
    )


def _partition_boundary_totals(
    partitioned: DataFrame, group_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Return totals for the segments of groups that span partitions, at most two per partition."""
    segments = partitioned.groupBy("_part").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    group_window = Window.partitionBy(*(f"_part.{key}" for key in group_by)).orderBy(
        "_part._range"
    )
    all_segments = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_segments = group_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.select(
        "_part",
        F.count("*").over(all_segments).alias("_n_parts"),
        *(
            F.sum(name).over(preceding_segments).alias(f"{name}_before")
            for name in values
        ),
        *(F.sum(name).over(all_segments).alias(f"{name}_total") for name in values),
    )
    return totals.filter(F.col("_n_parts") > 1).drop("_n_parts")
