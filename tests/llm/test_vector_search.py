import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from linemill.llm.kd_search import build_tree, search_tree, top_inner_products
from linemill.llm.nearest_neighbours import NeighbourIndex
from linemill.llm.projection_forest import build_forest, tune_leaf_count, visit_leaves
from linemill.llm.queries import highest_inner_products, nearest_vectors
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns, write_corpus

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    (200, None),
    (300, [1.0, None]),
    (400, [NAN, 1.0]),
    (5, [-INFINITY, 1.0]),
    (None, [1.0]),
]


def make_vector_and_query_dfs(
    spark: SparkSession, points: np.ndarray, query_stride: int
) -> tuple[DataFrame, DataFrame]:
    element_type = "long" if points.dtype.kind == "i" else "double"
    df = create_local_dataframe(
        spark,
        enumerate(points.tolist()),
        f"vec_id long, embedding array<{element_type}>",
    )
    vectors_df = with_conflicting_columns(
        df, "shard", "block", "score", "rank", "floor"
    )
    return vectors_df, vectors_df.filter(
        f"vec_id % {query_stride} = 0"
    ).withColumnRenamed("vec_id", "query_id")


def top_k_neighbors(costs: np.ndarray, query_id: int, k: int) -> list[int]:
    return [i for i in np.argsort(costs, kind="stable").tolist() if i != query_id][:k]


@pytest.mark.parametrize(("n_dimensions", "spread"), [(2, 4), (24, 200)])
def test_top_inner_products_match_brute_force(spark, many_tasks, n_dimensions, spread):
    points = np.random.default_rng(1).integers(-spread, spread, (1500, n_dimensions))
    points[::3] = points[0]
    result_df = top_inner_products(
        *make_vector_and_query_dfs(spark, points, 10),
        5,
        shard_rows=400,
        block_rows=40,
        leaf_rows=8,
    )
    assert rows(result_df) == [
        (query, rank, neighbor, points[query] @ points[neighbor])
        for query in range(0, 1500, 10)
        for rank, neighbor in enumerate(
            top_k_neighbors(-points @ points[query], query, 5), start=1
        )
    ]


def test_tight_bounding_boxes_and_score_threshold_prune_search():
    points = np.random.default_rng(2).integers(-999, 999, (20_000, 3))
    ids = np.arange(20_000)
    tree = build_tree(ids, points, 16)
    for (start, end), low, high in zip(tree["spans"][:50], tree["lows"], tree["highs"]):
        node_points = tree["points"][start:end]
        assert (node_points.min(axis=0) == low).all() and (
            node_points.max(axis=0) == high
        ).all()

    top_ids, top_scores, n_scored = search_tree(
        tree, ids[:50], points[:50], np.full(50, -np.inf), 5
    )
    ids_with_threshold, _, n_scored_with_threshold = search_tree(
        tree, ids[:50], points[:50], top_scores[:, -1], 5
    )
    expected = [
        top_k_neighbors(-points @ points[query], query, 5) for query in range(50)
    ]
    assert top_ids.tolist() == ids_with_threshold.tolist() == expected
    assert n_scored_with_threshold < n_scored < 0.05 * 50 * 20_000


def test_highest_inner_products_handles_edge_case_vectors(spark, tmp_path):
    valid_vectors = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.0]),
        (1, [0.5, 0.0]),
        (2, [0.5]),
        (3, [0.0, 0.0]),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        embeddings=[*valid_vectors, (4, [3e38, 0.0, 7.0]), *INVALID_VECTORS],
    )
    assert rows(highest_inner_products(spark, data_dir)) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 256 * 128),
        (0, 4, 3, 0),
    ]


def test_index_has_high_recall_and_exact_scores_on_random_vectors(spark, many_tasks):
    points = np.random.default_rng(3).normal(size=(6000, 48))
    points[1::3] = points[1]
    vectors_df, queries_df = make_vector_and_query_dfs(spark, points, 20)
    index = NeighbourIndex.build(vectors_df, k=10, shard_rows=3000, leaf_rows=16)
    results = rows(index.search(queries_df, block_rows=100))
    assert len(results) == 3000

    n_correct = 0
    for query in range(0, 6000, 20):
        distances = np.linalg.norm(points - points[query], axis=1)
        neighbors = [
            (score, vec_id)
            for query_id, _, vec_id, score in results
            if query_id == query
        ]
        ids = [vec_id for _, vec_id in neighbors]
        assert neighbors == sorted(neighbors) and [
            score for score, _ in neighbors
        ] == pytest.approx(distances[ids])
        assert query % 3 != 1 or ids == top_k_neighbors(distances, query, 10)
        n_correct += len(set(ids) & set(top_k_neighbors(distances, query, 10)))
    assert 0.9 <= n_correct / 3000 == pytest.approx(index.recall(queries_df))


def test_tuned_leaf_count_is_small_for_clustered_vectors():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 32)).repeat(40, axis=0) + 0.05 * rng.normal(
        size=(8000, 32)
    )
    forest = build_forest(np.arange(8000), points, n_trees=8, leaf_rows=32, seed=0)
    assert 32 * tune_leaf_count(forest, 10, 0.95, seed=0) < 0.05 * 8000


@pytest.mark.parametrize("n_points", [1, 2, 3, 37])
def test_traversal_visits_every_leaf_of_every_tree_once(n_points):
    points = np.random.default_rng(5).normal(size=(n_points, 3))
    forest = build_forest(np.arange(n_points), points, n_trees=3, leaf_rows=1, seed=0)
    visited = [
        point for leaves in visit_leaves(forest, points[:1]) for point in set(leaves[0])
    ]
    assert np.bincount(visited).tolist() == [3] * n_points


def test_nearest_vectors_handles_edge_case_vectors(spark, tmp_path):
    valid_vectors = [
        (0, [1.0, 0.0]),
        (3, [4.0, 4.0]),
        (3, [4.0, 4.0]),
        (2, [1.0, 3.0, 4.0]),
        (1, [2.0]),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        embeddings=[*valid_vectors, (100, [0.0, 0.0]), (6, []), *INVALID_VECTORS],
    )
    assert rows(nearest_vectors(spark, data_dir)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 5.0),
        (0, 3, 3, 5.0),
    ]
