"""Exact top-k search by inner product, with a KD-tree per shard.

Each node splits its points at the median of their widest dimension and stores their bounding box.
The box's highest-scoring corner is an upper bound on the score of any point inside it, so the
search visits nodes in descending order of that bound and prunes those below the current kth score.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.scratch import ScratchDirectory
from linemill.llm.vector_shards import (
    Arrays,
    ShardedIndex,
    to_padded_matrix,
    top_k_per_query,
    required_partitions,
    is_finite,
    deduplicate_embeddings,
)

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``, both with an integer ``embedding``;
    see :func:`quantize`. Vectors with the query's own id are excluded, and ties are broken by the
    smaller id. Each query searches one shard first, then uses the kth score from that shard as a
    pruning threshold on all the others.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and scores are clipped to the int64 range.
    If there are fewer than ``k`` candidates, all are returned, so empty input gives an empty
    result. Other columns are ignored, and the three ``*_rows`` parameters only affect performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, queries = (df.filter(is_finite("embedding")) for df in (vectors, queries))
    with ScratchDirectory(vectors.sparkSession, "top-inner-products") as scratch:
        index = ShardedIndex.build(
            deduplicate_embeddings(vectors, "vec_id", "long"),
            required_partitions(vectors, shard_rows),
            partial(build_tree, leaf_rows=leaf_rows),
            scratch.store,
        )
        first_shard = F.pmod(F.xxhash64("query_id"), F.lit(index.n_shards))
        queries = scratch.store(deduplicate_embeddings(queries, "query_id", "long"))
        n_blocks = required_partitions(queries, block_rows)
        search = partial(_search_block, k=k)

        first_pass = queries.withColumns(
            {"shard": first_shard, "floor": F.lit(_INT64_INFO.min)}
        )
        first_hits = index.search(
            first_pass, -(-n_blocks // index.n_shards), search, "long"
        )
        first_hits = scratch.store(top_k_per_query(first_hits, k, F.desc("score")))
        thresholds = first_hits.filter(F.col("rank") == k).select("query_id", "score")
        second_pass = (
            queries.join(thresholds, "query_id", "left")
            .select(
                *queries.columns,
                F.coalesce("score", F.lit(_INT64_INFO.min)).alias("floor"),
            )
            .withColumn("shard", index.every_shard())
            .filter(F.col("shard") != first_shard)
        )
        hits = first_hits.drop("rank").union(
            index.search(second_pass, n_blocks, search, "long")
        )
        return scratch.keep(top_k_per_query(hits, k, F.desc("score")))


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> Arrays:
    """Build a KD-tree. Node ``i`` covers the reordered points ``spans[i]``, bounded by ``lows[i]``
    and ``highs[i]``. Its children are ``children[i]`` and ``children[i] + 1``; 0 marks a leaf.
    """
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    lows = []
    highs = []
    children = []
    for start, end in spans:
        node_points = points[order[start:end]]
        lows.append(node_points.min(axis=0))
        highs.append(node_points.max(axis=0))
        children.append(len(spans) if end - start > leaf_rows else 0)
        if children[-1]:
            split_dim = np.argmax(highs[-1].astype(float) - lows[-1])
            half = (end - start) // 2
            order[start:end] = order[start:end][
                np.argpartition(node_points[:, split_dim], half)
            ]
            spans += [(start, start + half), (start + half, end)]
    nodes = {"spans": spans, "lows": lows, "highs": highs, "children": children}
    return {"ids": ids[order], "points": points[order]} | {
        n: np.array(v) for n, v in nodes.items()
    }


def search_tree(
    tree: Arrays,
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` ids and scores, and the total number of points scored.

    Scores below a query's threshold are excluded, and missing results score negative infinity.
    The queries traverse the tree as a batch: each priority queue entry holds a node and the
    queries still active for it, prioritized by the highest of their upper bounds.
    """
    max_abs = [
        max(-float(values.min()), float(values.max()))
        for values in (queries, tree["points"])
    ]
    dtype = (
        np.float64
        if max_abs[0] * max_abs[1] * queries.shape[1] < 2**53
        else np.longdouble
    )
    queries, thresholds = queries.astype(dtype), thresholds.astype(dtype)
    positive_part = np.maximum(queries, 0)
    negative_part = np.minimum(queries, 0)
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), -np.inf, dtype)

    n_scored = 0
    queue = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while queue:
        _, node, active, bounds = heapq.heappop(queue)
        active = active[bounds >= thresholds[active]]
        if not len(active):
            continue
        if first_child := tree["children"][node]:
            for child in (first_child, first_child + 1):
                low = tree["lows"][child]
                high = tree["highs"][child]
                max_scores = positive_part[active] @ high + negative_part[active] @ low
                heapq.heappush(
                    queue,
                    (-max_scores.max(), child, active, _clip_to_int64(max_scores)),
                )
            continue

        leaf = slice(*tree["spans"][node])
        scores = _clip_to_int64(queries[active] @ tree["points"][leaf].T.astype(dtype))
        n_scored += scores.size
        is_hit = (scores >= thresholds[active, None]) & (
            query_ids[active, None] != tree["ids"][leaf]
        )
        has_hit = is_hit.any(axis=1)
        active = active[has_hit]
        scores = np.hstack(
            [top_scores[active], np.where(is_hit[has_hit], scores[has_hit], -np.inf)]
        )
        ids = np.hstack([top_ids[active], np.tile(tree["ids"][leaf], (len(active), 1))])
        top = np.lexsort((ids, -scores))[:, :k]
        top_scores[active], top_ids[active] = (
            np.take_along_axis(v, top, 1) for v in (scores, ids)
        )
        thresholds[active] = np.maximum(thresholds[active], top_scores[active, -1])
    return top_ids, top_scores, n_scored


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(
        scores, scores.dtype.type(_INT64_INFO.min), scores.dtype.type(_INT64_INFO.max)
    )


def _search_block(tree: Arrays, block: pa.Table, k: int) -> pa.Table:
    n_dimensions = tree["points"].shape[1]
    query_ids = block["query_id"].to_numpy()
    queries = to_padded_matrix(block["embedding"], n_dimensions)[:, :n_dimensions]
    ids, scores, _ = search_tree(tree, query_ids, queries, block["floor"].to_numpy(), k)
    row, rank = np.nonzero(np.isfinite(scores))
    hits = {"vec_id": ids[row, rank], "score": scores[row, rank].astype(np.int64)}
    return pa.table({"query_id": query_ids[row], **hits})
