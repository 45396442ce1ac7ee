"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.projection_forest import build_forest, tune_leaf_count, search_forest
from linemill.llm.scratch import store_at
from linemill.llm.vector_shards import (
    Arrays,
    ShardedIndex,
    to_padded_matrix,
    top_k_per_query,
    required_partitions,
    is_finite,
    deduplicate_embeddings,
)
from linemill.workspace import new_temp_path


@dataclass(frozen=True)
class NeighbourIndex:
    """A persisted index with one forest per shard, each tuned to find the ``k`` nearest vectors.

    Vectors and queries are dropped if their id or vector is null, if the vector is all zeros, or if
    a component is null or not finite. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored.
    """

    shards: ShardedIndex
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        n_trees: int = 24,
        leaf_rows: int = 64,
        shard_rows: int = 16_384,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Build an index over ``(vec_id, embedding)`` and write it to the shared directory.

        Each shard calibrates against brute force how many leaves a search must visit to reach
        ``recall``, so searches visit few leaves for clustered vectors and more for scattered ones.
        """
        if min(k, n_trees, leaf_rows) < 1 or not 0 <= recall <= 1:
            raise ValueError(
                "k, n_trees and leaf_rows must be positive, and recall a share."
            )
        vectors = _filter_valid_vectors(vectors)

        def build_shard(ids: np.ndarray, matrix: np.ndarray) -> Arrays:
            forest = build_forest(ids, matrix, n_trees, leaf_rows, seed)
            return {
                **forest,
                "n_leaves": np.array(tune_leaf_count(forest, k, recall, seed)),
            }

        store = partial(
            store_at, path=new_temp_path(vectors.sparkSession, "neighbour-index")
        )
        deduplicated = deduplicate_embeddings(vectors, "vec_id", "double")
        n_shards = required_partitions(vectors, shard_rows)
        return cls(ShardedIndex.build(deduplicated, n_shards, build_shard, store), k)

    def search(
        self, queries: DataFrame, exact: bool = False, block_rows: int = 4096
    ) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each ``(query_id, embedding)`` row.

        Returns ``(query_id, rank, vec_id, score)``, where the score is the exact distance in double
        precision and ties are broken by the smaller id. Vectors with the query's own id are
        excluded. If there are fewer than ``k`` other vectors, all are returned, so empty input
        gives an empty result. Set ``exact`` to run a brute-force search instead.
        """
        queries = _filter_valid_vectors(queries)
        deduplicated = deduplicate_embeddings(queries, "query_id", "double")
        shard_queries = deduplicated.withColumn("shard", self.shards.every_shard())
        search = partial(_search_block, k=self.k, exact=exact)
        hits = self.shards.search(
            shard_queries, required_partitions(queries, block_rows), search, "double"
        )
        return top_k_per_query(hits, self.k, F.asc("score"))

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of true neighbours that a search finds, or 1 if there are none."""
        hits = self.search(queries).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        ground_truth = self.search(queries, exact=True).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
        ).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(is_finite("embedding") & F.exists("embedding", lambda x: x != 0))


def _search_block(forest: Arrays, block: pa.Table, k: int, exact: bool) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    queries = to_padded_matrix(block["embedding"], forest["points"].shape[1])
    n_leaves = None if exact else int(forest["n_leaves"])
    ids, distances = zip(*search_forest(forest, query_ids, queries, k, n_leaves))
    hits = {"vec_id": np.concatenate(ids), "score": np.concatenate(distances)}
    return pa.table(
        {"query_id": np.repeat(query_ids, [len(row) for row in ids]), **hits}
    )
