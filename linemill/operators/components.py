"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.joins import join_lookup
from linemill.workspace import checkpoint

LINKS_PER_CHUNK = 1_000_000

# Pickle the executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node in ``edges``, which has non-null ``(a, b)``.

    A component's ID is its smallest node. A node with only a self-loop is a singleton component.

    Each iteration contracts the graph: tasks merge their local edges into clusters, which become
    the nodes of the next iteration and are connected wherever they share a node. A cluster's ID is
    a randomly chosen member, so even a long chain shrinks by a constant factor per iteration.
    """
    levels = []
    for seed in count():
        memberships = checkpoint(_assign_clusters(edges, seed))
        is_primary = F.col("cluster") == F.col("home")
        levels.append(memberships.filter(is_primary).select("node", "cluster"))
        edges = memberships.filter(~is_primary).select("cluster", "home").toDF("a", "b")
        if edges.isEmpty():
            break
        edges = edges.distinct()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.toDF("cluster", "merged")
        resolved = join_lookup(level, parent_labels, ["cluster"], "left")
        labels = checkpoint(
            resolved.select("node", F.coalesce("merged", "cluster").alias("cluster"))
        )

    components = checkpoint(
        labels.groupBy("cluster").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return join_lookup(labels, components, ["cluster"]).select(
        "node", "component", "size"
    )


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, cluster, home)`` per cluster of a node; ``home`` is its primary cluster.

    Each chunk emits a node once, so a high-degree node adds one row per chunk, not one per edge.
    Edges are sorted first so that a retried task produces the same chunks.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    memberships = ranked.sortWithinPartitions("rank_a", "rank_b").mapInArrow(
        partial(_cluster_chunks, chunk_size=LINKS_PER_CHUNK),
        f"node {node_type}, cluster {node_type}",
    )
    window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.lit(seed), "cluster"), "cluster"
    )
    is_new = ~F.lag("cluster").over(window).eqNullSafe(F.col("cluster"))
    assigned = memberships.withColumns(
        {"home": F.first("cluster").over(window), "is_new": is_new}
    )
    return assigned.filter("is_new").drop("is_new")


def _cluster_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Cluster a partition's edges in chunks of bounded size."""
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_size:
            yield _cluster_links(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _cluster_links(pa.Table.from_batches(chunk))


def _cluster_links(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node reachable within that chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    clusters = nodes.take(label_components(a, b, len(nodes)))
    return pa.record_batch({"node": nodes, "cluster": clusters})


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node reachable via edges (a, b)."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
