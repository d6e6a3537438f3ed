"""Test top-k search against brute-force scoring of every vector."""

import numpy as np
import pytest

from planchet.llm.kd_search import EUCLIDEAN, INNER_PRODUCT, KdTree, search_top_k
from tests.llm.corpus import make_embeddings_df
from tests.support import assert_same_rows

SCORE_FUNCTIONS = {
    INNER_PRODUCT: lambda a, b: sum(x * y for x, y in zip(a, b)),
    EUCLIDEAN: lambda a, b: -sum((x - y) ** 2 for x, y in zip(a, b)),
}


def brute_force_knn(points, query_ids, k, metric):
    for query_id in query_ids:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](points[query_id], point), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "metric, width, spread",
    [
        (INNER_PRODUCT, 3, 2),
        (INNER_PRODUCT, 64, 200),
        (INNER_PRODUCT, 4, 10**9),
        (EUCLIDEAN, 3, 4),
    ],
    ids=["many ties", "many dimensions", "beyond doubles", "distance"],
)
def test_top_k_matches_brute_force(scattered, metric, width, spread):
    points = dict(
        enumerate(
            np.random.default_rng(width)
            .integers(-spread, spread + 1, (700, width))
            .tolist(),
            -30,
        )
    )
    vectors_df = make_embeddings_df(scattered, points.items(), "long")
    result_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, metric, leaf_rows=4
    )
    assert_same_rows(
        result_df.collect(), brute_force_knn(points, range(-20, 670, 20), 5, metric)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_points = {1: [1.0, 2.0], 2: [-0.5], 3: [0.0, 0.0]}
    ignored_rows = [
        (1, [1.0, 2.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [9.0]),
    ]
    vectors_df = make_embeddings_df(spark, [*valid_points.items(), *ignored_rows])
    assert_same_rows(
        search_top_k(vectors_df, vectors_df, 5).collect(),
        brute_force_knn(valid_points, valid_points, 5, INNER_PRODUCT),
    )


def test_bounding_boxes_and_score_threshold_prune_leaves(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    tree = KdTree(np.arange(len(points)), points, EUCLIDEAN, leaf_rows=32)
    visited = []
    monkeypatch.setattr(
        tree,
        "scores",
        lambda node, queries: visited.append(node)
        or KdTree.scores(tree, node, queries),
    )
    assert len(tree.search(np.array([0]), points[:1], np.array([-(10**18)]), 5)) == 5
    assert 0 < len(visited) < 20

    visited.clear()
    assert (
        len(tree.search(np.array([0]), points[:1] + 5000, np.array([-100]), 5))
        == 0
        == len(visited)
    )
