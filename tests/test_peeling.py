"""Test the k-core computation against brute-force iterative peeling."""

from collections import Counter
from itertools import product

import pytest

from starloom.operators.peeling import dense_core
from starloom.plans import preparation
from tests.helpers import assert_same_rows, create_ratings_df, read_valid_ratings_pandas

CLIQUE = list(product([-1, -2, -3], repeat=2))


def _count_degrees(edges: set[tuple]) -> Counter:
    return Counter(
        node for user, movie in edges for node in (("user", user), ("movie", movie))
    )


def _peel_brute_force(edges) -> list[tuple]:
    remaining_edges = set(edges)
    initial_degrees = _count_degrees(remaining_edges)
    while (degrees := _count_degrees(remaining_edges)) and min(degrees.values()) <= 2:
        remaining_edges = {
            (user, movie)
            for user, movie in remaining_edges
            if degrees["user", user] > 2 and degrees["movie", movie] > 2
        }
    return [(*node, initial_degrees[node], degree) for node, degree in degrees.items()]


def _build_chain(length: int) -> list[tuple]:
    """Build a path whose nodes each have one edge to the clique, so peeling cascades node by node."""
    path = [(step // 2, (step + 1) // 2) for step in range(2 * length - 1)]
    return (
        CLIQUE
        + path
        + [edge for node in range(length) for edge in ((node, -1), (-1, node))]
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_k_core_matches_brute_force_on_full_datasets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = read_valid_ratings_pandas(data_dir)
    assert_same_rows(
        preparation.dense_core(spark, data_dir),
        _peel_brute_force(zip(ratings.user_id, ratings.movie_id)),
    )


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param(CLIQUE[1:] * 3, id="repeats do not count"),
        pytest.param(_build_chain(400), id="a long chain falls"),
        pytest.param([*_build_chain(20), (19, 0)], id="a ring stands"),
    ],
)
def test_k_core_matches_brute_force_on_synthetic_graphs(spark, no_broadcasts, pairs):
    assert_same_rows(
        dense_core(create_ratings_df(spark, pairs)), _peel_brute_force(pairs)
    )
