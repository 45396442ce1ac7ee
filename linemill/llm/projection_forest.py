"""A forest of random-projection trees over one shard of vectors.

Each node projects its points onto the line through two randomly chosen pivot points and splits them
at the median. The trees are complete and use a binary heap layout: the root is node 1, and node
``i`` has children ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

from linemill.llm.arrays import lengths_to_offsets, concat_ranges
from linemill.llm.vector_shards import Arrays

_N_PROBES = 100
_QUERIES_PER_BATCH = 256


def build_forest(
    ids: np.ndarray, vectors: np.ndarray, n_trees: int, leaf_rows: int, seed: int
) -> Arrays:
    """Build a forest over the distinct vectors, storing each vector's ids in input order."""
    points, inverse = np.unique(vectors, axis=0, return_inverse=True)
    n = len(points)
    depth = min(((n - 1) // leaf_rows).bit_length(), n.bit_length() - 1)
    rng = np.random.default_rng(seed)
    pivots = np.zeros((n_trees, 1 << depth, 2), np.int32)
    medians = np.zeros((n_trees, 1 << depth))
    orders = np.tile(np.arange(n, dtype=np.int32), (n_trees, 1))
    for tree, order in enumerate(orders):
        for level in range(depth):
            boundaries = _node_boundaries(n, level + 1)
            starts = boundaries[:-1:2]
            midpoints = boundaries[1::2]
            sizes = np.diff(boundaries[::2])
            nodes = slice(1 << level, 2 << level)
            first = rng.integers(sizes)
            second = (first + rng.integers(1, sizes)) % sizes
            pivots[tree, nodes] = order[
                np.column_stack([starts + first, starts + second])
            ]

            # Node sizes differ by at most one, so project all nodes as rows of one padded array.
            slots = np.arange(sizes.max())
            is_valid = slots < sizes[:, None]
            members = order.take(starts[:, None] + slots, mode="clip")
            projections = (
                points[members]
                @ _split_directions(points, pivots[tree, nodes])[..., None]
            )[..., 0]
            sort_order = np.argsort(
                np.where(is_valid, np.nan_to_num(projections), np.inf), axis=1
            )
            order[:], projections = (
                np.take_along_axis(v, sort_order, 1)[is_valid]
                for v in (members, projections)
            )
            medians[tree, nodes] = (
                projections[midpoints - 1] + projections[midpoints]
            ) / 2
    return {
        "points": points,
        "ids": ids[np.argsort(inverse.ravel(), kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(inverse.ravel())),
        "poles": pivots,
        "medians": medians,
        "orders": orders,
    }


def visit_leaves(forest: Arrays, queries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the point indices of every leaf in best-first order, with one row per query.

    Each query has a single priority queue across all trees. Every step pops the lowest-cost branch,
    descends to a leaf and enqueues the siblings along the path. A branch's cost is the sum of the
    squared margins of the splits that must be crossed to reach it.
    """
    points = forest["points"]
    orders = forest["orders"]
    n_trees, n_leaves = forest["medians"].shape
    leaf_boundaries = _node_boundaries(len(points), n_leaves.bit_length() - 1)
    slots = np.arange(np.diff(leaf_boundaries).max())
    query_indices = np.arange(len(queries))
    costs = np.zeros((len(queries), n_trees))
    branches = np.tile(np.arange(n_trees) * 2 * n_leaves + 1, (len(queries), 1))
    n_queued = np.full(len(queries), n_trees)

    for _ in range(n_trees * n_leaves):
        while n_queued.max() + n_leaves.bit_length() > costs.shape[1]:
            costs = np.hstack([costs, np.full_like(costs, np.inf)])
            branches = np.hstack([branches, branches])
        cheapest = costs[:, : n_queued.max()].argmin(axis=1)
        cost = costs[query_indices, cheapest]
        tree, node = np.divmod(branches[query_indices, cheapest], 2 * n_leaves)
        costs[query_indices, cheapest] = np.inf

        while len(active := np.flatnonzero(node < n_leaves)):
            index = tree[active], node[active]
            direction = _split_directions(points, forest["poles"][index])
            margin = (
                np.einsum("ij,ij->i", queries[active], direction)
                - forest["medians"][index]
            )
            node[active] = 2 * node[active] + (margin > 0)
            costs[active, n_queued[active]] = cost[active] + margin**2
            branches[active, n_queued[active]] = tree[active] * 2 * n_leaves + (
                node[active] ^ 1
            )
            n_queued[active] += 1
        start = leaf_boundaries[node - n_leaves]
        end = leaf_boundaries[node - n_leaves + 1]
        yield orders[
            tree[:, None], np.minimum(start[:, None] + slots, end[:, None] - 1)
        ]


def tune_leaf_count(forest: Arrays, k: int, recall: float, seed: int) -> int:
    """Return how many leaves a search must visit to reach ``recall``, at least one per tree.

    Recall is measured against brute force, using up to ``_N_PROBES`` indexed points as queries.
    """
    points = forest["points"]
    n_trees = len(forest["orders"])
    probes = np.random.default_rng(seed).permutation(len(points))[:_N_PROBES]
    rows = np.arange(len(probes))[:, None]
    centred = points - points.mean(axis=0)
    distance_keys = (
        np.einsum("ij,ij->i", centred, centred) - 2 * centred[probes] @ centred.T
    )
    distance_keys[rows[:, 0], probes] = np.inf
    n_neighbours = min(k, len(points) - 1)
    nearest = np.argpartition(distance_keys, n_neighbours, axis=1)[:, :n_neighbours]

    seen = np.zeros(distance_keys.shape, bool)
    for n_visited, leaves in enumerate(visit_leaves(forest, points[probes]), start=1):
        seen[rows, leaves] = True
        if seen[rows, nearest].sum() >= recall * nearest.size:
            break
    return max(n_visited, n_trees)


def search_forest(
    forest: Arrays,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    n_leaves: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and exact distances of the ``k`` nearest candidates for each query.

    Candidates come from the first ``n_leaves`` leaves visited. The search falls back to all points
    if ``n_leaves`` is ``None`` or those leaves hold too few. Queries may have more dimensions than
    the points.
    """
    n_points, n_dimensions = forest["points"].shape
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        seen = np.full((len(queries[batch]), n_points), n_leaves is None)
        for leaves in islice(
            visit_leaves(forest, queries[batch, :n_dimensions]), n_leaves or 0
        ):
            np.put_along_axis(seen, leaves, True, axis=1)
        seen[seen.sum(axis=1) <= k] = True
        for query_id, query, is_candidate in zip(
            query_ids[batch], queries[batch], seen
        ):
            yield _rerank(forest, query_id, query, np.flatnonzero(is_candidate), k)


def _rerank(
    forest: Arrays, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    deltas = forest["points"][candidates]
    deltas -= query[: deltas.shape[1]]
    extra_dims = query[deltas.shape[1] :]
    distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas) + extra_dims @ extra_dims)
    kth = min(k, len(distances) - 1)
    is_near = distances <= np.partition(distances, kth)[kth]

    starts = forest["id_offsets"][candidates[is_near]]
    n_ids = np.minimum(forest["id_offsets"][candidates[is_near] + 1] - starts, k + 1)
    ids = forest["ids"][concat_ranges(starts, n_ids)]
    distances = np.repeat(distances[is_near], n_ids)
    order = np.lexsort((ids, distances))
    top = order[ids[order] != query_id][:k]
    return ids[top], distances[top]


def _node_boundaries(n_points: int, level: int) -> np.ndarray:
    """Return the offsets that delimit the nodes of ``level`` in a tree's point order."""
    return (np.arange((1 << level) + 1) * n_points) >> level


def _split_directions(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the unit direction vector between each pair of pivot points."""
    deltas = points[pivots[:, 0]] - points[pivots[:, 1]]
    norms = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
    return deltas / np.maximum(norms, np.finfo(float).tiny)[:, None]
