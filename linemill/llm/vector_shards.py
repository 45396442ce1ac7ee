"""Sharded vector search, in which each block of queries is run against each shard's index.

Shards and blocks are hash-partitioned by id and have a bounded size, so heavily duplicated vectors
do not cause skew, and neither side is ever broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import to_ragged_values
from linemill.operators.ordering import top_per_group

Arrays = dict[str, np.ndarray]


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def to_padded_matrix(vectors: pa.ChunkedArray, n_dimensions: int = 1) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the larger of ``n_dimensions`` and the longest one."""
    values, offsets = to_ragged_values(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=n_dimensions)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def hash_partition_id(column: str, n_partitions: int) -> Column:
    """Hash an id column into one of ``n_partitions`` shards or blocks."""
    return F.pmod(F.xxhash64(column, F.lit(column)), F.lit(n_partitions))


def required_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return the number of shards or blocks needed to hold ``df``."""
    return max(ceil(df.count() / rows_per_partition), 1)


def top_k_per_query(candidates_df: DataFrame, k: int, score_order: Column) -> DataFrame:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``. Lower ids win ties."""
    ranked_df = top_per_group(candidates_df, k, ["query_id"], [score_order, "vec_id"])
    return ranked_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def deduplicate_embeddings(
    df: DataFrame, id_column: str, element_type: str
) -> DataFrame:
    """Return one row per id with its maximum ``embedding``. Rows with a null id are dropped."""
    max_embedding = F.max(F.col("embedding").cast(f"array<{element_type}>")).alias(
        "embedding"
    )
    valid_df = df.filter(F.col(id_column).isNotNull())
    return valid_df.groupBy(F.col(id_column).cast("long").alias(id_column)).agg(
        max_embedding
    )


@dataclass(frozen=True)
class ShardedIndex:
    """A ``(shard, arrays)`` table with one row holding the index of each non-empty shard."""

    table: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        n_shards: int,
        build_fn: Callable[[np.ndarray, np.ndarray], Arrays],
        store_fn: Callable[[DataFrame], DataFrame],
    ) -> ShardedIndex:
        """Build the index by calling ``build_fn(ids, matrix)`` on each shard, sorted by id."""

        def build_shard(vectors: pa.Table) -> pa.Table:
            vectors = vectors.sort_by("vec_id")
            buffer = BytesIO()
            np.savez(
                buffer,
                **build_fn(
                    vectors["vec_id"].to_numpy(), to_padded_matrix(vectors["embedding"])
                ),
            )
            return pa.table(
                {"shard": vectors["shard"][:1], "arrays": [buffer.getvalue()]}
            )

        shards = vectors_df.withColumn(
            "shard", hash_partition_id("vec_id", n_shards)
        ).groupBy("shard")
        return cls(
            store_fn(shards.applyInArrow(build_shard, "shard long, arrays binary")),
            n_shards,
        )

    def every_shard(self) -> Column:
        """Return a column that explodes each row into one row per shard id."""
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.n_shards - 1)))

    def search(
        self,
        routed_queries_df: DataFrame,
        n_blocks: int,
        search_fn: Callable[[Arrays, pa.Table], pa.Table],
        score_type: str,
    ) -> DataFrame:
        """Call ``search_fn(arrays, queries)`` for each block of queries routed to a ``shard``."""

        def search_shard(queries: pa.Table, index: pa.Table) -> pa.Table:
            if not (queries.num_rows and index.num_rows):
                return pa.table({})
            return search_fn(
                dict(np.load(BytesIO(index["arrays"][0].as_py()))), queries
            )

        all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
        # Search is expensive relative to the data size, so AQE must not coalesce these partitions.
        shuffle_partitions = int(
            routed_queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(self.n_shards * n_blocks * 2, shuffle_partitions)
        queries_df, indexes_df = (
            df.withColumn("block", block).repartition(n_partitions, "shard", "block")
            for df, block in (
                (routed_queries_df, hash_partition_id("query_id", n_blocks)),
                (self.table, all_blocks),
            )
        )
        cogrouped = queries_df.groupBy("shard", "block").cogroup(
            indexes_df.groupBy("shard", "block")
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        return cogrouped.applyInArrow(search_shard, schema)
