from itertools import pairwise
from random import Random

import pytest

from shelfwright.operators.graphs import find_roots, connected_components, page_rank
from tests.support.frames import create_df, collect_sorted_tuples


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(100), 100)
    star = [(250, leaf) for leaf in range(200, 250)]
    edges = create_df(spark, [*pairwise(chain), *star, *star, (300, 300)], "a b")
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 251)
    ]
    assert collect_sorted_tuples(connected_components(edges)) == expected


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 41)]
    cyclic = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    roots_df = find_roots(create_df(spark, chain + cyclic, "node parent"))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cyclic
    ]
    assert collect_sorted_tuples(roots_df) == expected


def test_page_rank_single_iteration_matches_manual_calculation(spark):
    edges = create_df(spark, [("a", "b", 3), ("b", "c", 1)], "one other weight")
    scores = dict(
        collect_sorted_tuples(
            page_rank(edges, iterations=1, damping=0.85), "node", "score"
        )
    )
    contribs = {"a": 1 / 4, "b": 2 / 3, "c": 1 / 12}
    assert scores == pytest.approx(
        {node: 0.05 + 0.85 * contrib for node, contrib in contribs.items()}
    )
