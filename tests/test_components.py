from random import Random

import pytest

from linemill.operators import components, joins
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def random_edges(n_nodes, n_edges):
    rng = Random(n_edges)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


GRAPHS = {
    "chain": [(n, n + 1) for n in range(400)],
    "hub": [(7, n) for n in range(300)] + [(900, 900), (901, 902), (902, 901)],
    "sparse": random_edges(500, 280),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_across_many_partitions(spark, many_tasks, shape):
    edges_df = create_local_dataframe(spark, GRAPHS[shape], "a int, b int").repartition(
        8
    )
    assert rows(components.connected_components(edges_df)) == reference_components(
        GRAPHS[shape]
    )


def test_components_with_small_chunks_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    edges = [(f"é{a}", f"é{b}") for a, b in random_edges(100, 80)]
    edges_df = create_local_dataframe(spark, edges, "a string, b string").coalesce(2)
    assert rows(components.connected_components(edges_df)) == reference_components(
        edges
    )
