"""Tests comparing dual-tree search with brute-force inner product search on synthetic vectors."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchflow.llm.search import CoverTree, DualTreeSearch, quantise, top_inner_products
from merchflow.session import create_small_df
from tests.comparing import sort_rows


def generate_clustered_vectors(
    num_vectors: int, num_dims: int, noise: int, seed: int = 1
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (25, num_dims))
    return centres[rng.integers(25, size=num_vectors)] + rng.integers(
        -noise, noise + 1, (num_vectors, num_dims)
    )


def find_exact_neighbours(
    queries: np.ndarray, data: np.ndarray, k: int
) -> list[list[int]]:
    """Return each query's top-k row indices by inner product, excluding self-matches.

    `queries` must be the first rows of `data`.
    """
    rankings = np.argsort(-(queries @ data.T), axis=1, kind="stable").tolist()
    return [
        [index for index in ranking if index != query_index][:k]
        for query_index, ranking in enumerate(rankings)
    ]


def vectors(spark, rows, element_type="bigint"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = generate_clustered_vectors(600, 3, 20)
    tree = CoverTree(points, leaf_size=4)
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))[0]) == list(range(600))
    for node in np.flatnonzero(~tree.is_leaf)[:, None]:
        children, radius = tree.children(node), tree.radius[node][0]
        assert np.linalg.norm(
            points[tree.members(node)[0]] - tree.centre[node], axis=1
        ).max() == pytest.approx(radius)
        assert (tree.centre[children[0]] == tree.centre[node]).all() and tree.radius[
            children
        ].max() < radius
        assert (
            min(math.dist(*pair) for pair in combinations(tree.centre[children], 2))
            > tree.radius[children].max()
        )


@pytest.mark.parametrize(("width", "noise"), [(2, 0), (2, 3), (5, 40), (32, 400)])
@pytest.mark.parametrize("leaf_size", [1, 16])
def test_search_is_exact_with_ties_and_duplicates(width, noise, leaf_size):
    data = generate_clustered_vectors(2_500, width, noise)
    search = DualTreeSearch(
        data[:90], data, np.arange(90)[:, None] + [0, 1], 5, leaf_size
    )
    assert search.rows.tolist() == find_exact_neighbours(data[:90], data, 5)


def test_prunes_most_candidates_on_clustered_data():
    data = generate_clustered_vectors(20_000, 16, 5).astype(float)
    search = DualTreeSearch(
        data[:2_000], data, np.zeros((2_000, 2), int), 5, leaf_size=32
    )
    assert search.products < 0.15 * 2_000 * 20_000


def test_skips_duplicate_vectors_that_cannot_reach_top_k():
    data = generate_clustered_vectors(9_000, 8, 40)
    data[::3] = 500
    search = DualTreeSearch(data[:1], data, np.array([[0, 1]]), 5)
    assert (
        search.rows.tolist()
        == find_exact_neighbours(data[:1], data, 5)
        == [[3, 6, 9, 12, 15]]
    )
    assert search.products < len(data[::3])


@pytest.mark.usefixtures("as_if_large")
def test_blockwise_search_matches_exact_ranking(spark):
    data = generate_clustered_vectors(500, 4, 1)
    df = vectors(spark, enumerate(data.tolist()))
    result_df = top_inner_products(
        df.where("vec_id < 150"), df, 3, block_components=400
    )
    exact_neighbours = enumerate(find_exact_neighbours(data[:150], data, 3))
    expected = [
        (query_id, rank, vec_id, data[query_id] @ data[vec_id])
        for query_id, neighbours in exact_neighbours
        for rank, vec_id in enumerate(neighbours, 1)
    ]
    assert sort_rows(result_df) == expected


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [9.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
    ]
    df = vectors(
        spark,
        [(1, [1.0, 2.0]), (2, [-0.5]), (2, [-0.5]), (3, []), *invalid_rows],
        "float",
    )
    df = df.withColumns({"id": F.lit(0), "score": F.lit(0)})
    queries_df = df.where("vec_id NOT IN (2, 3)")
    assert sort_rows(top_inner_products(queries_df, df, 5)) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -0.5),
    ]
    assert sort_rows(top_inner_products(queries_df, df, 1, exclude_own=False)) == [
        (1, 1, 1, 5.0)
    ]
    assert (
        top_inner_products(df.limit(0), df, 5).isEmpty()
        and top_inner_products(df, df.limit(0), 5).isEmpty()
    )
    quantised = [row[0] for row in df.select(quantise("embedding", 3)).collect()]
    assert quantised == [[3, 6], [-2], [-2], [], [27], *[None] * 4]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    df = vectors(spark, [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2])])
    result_df = top_inner_products(df.where("vec_id = 1"), df, 2)
    assert sort_rows(result_df) == [(1, 1, 3, 2**60 + 2), (1, 2, 2, 2**60 + 1)]
