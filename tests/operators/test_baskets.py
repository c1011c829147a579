"""Compare co-occurrence counts and frequent itemsets against brute-force enumeration."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from shelfwright.operators.cooccurrence import (
    SMALL_TILE_SIZE,
    collect_basket_items,
    count_cooccurrences,
)
from shelfwright.operators.itemsets import find_frequent_itemsets
from tests.support.frames import create_df, collect_sorted_tuples


def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket item")


def generate_baskets(sizes: list[int], items: str) -> list[list[str]]:
    rng = Random(1)
    return [sorted(rng.sample(items, size)) for size in sizes]


@pytest.mark.parametrize(("at_least", "tile_size"), [(1, 4), (2, 4), (3, 4), (2, 512)])
def test_pair_counts_are_exact_when_baskets_exceed_tile_size(
    spark, at_least, tile_size
):
    baskets = generate_baskets(
        [1, 2, 3, 4] * 8 + [5, 9, 13, 17, 20], "abcdefghijklmnopqrst"
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= at_least
    )
    assert (
        collect_sorted_tuples(
            count_cooccurrences(members(spark, baskets), at_least, tile_size)
        )
        == expected
    )


def test_collect_basket_items_returns_null_for_oversized_baskets(spark):
    baskets_df = collect_basket_items(
        members(spark, ["a", "cba", "abcd", "abcdefgh"]), tile_size=3
    )
    assert collect_sorted_tuples(baskets_df) == [
        (0, ["a"]),
        (1, ["a", "b", "c"]),
        (2, None),
        (3, None),
    ]


def test_counts_duplicate_baskets_regardless_of_size(spark):
    baskets = (
        [range(SMALL_TILE_SIZE)] * 2
        + [range(SMALL_TILE_SIZE + 1)] * 3
        + [range(SMALL_TILE_SIZE + 2)]
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted((*pair, count) for pair, count in counts.items())
    assert (
        collect_sorted_tuples(count_cooccurrences(members(spark, baskets), 1))
        == expected
    )


@pytest.mark.parametrize("tile_size", [2, 512])
def test_ignores_null_items_and_groups_null_basket_keys(spark, tile_size):
    rows = [(basket, item) for basket in (1, None) for item in (None, "a", "b", "c")]
    pairs_df = count_cooccurrences(create_df(spark, rows, "basket item"), 2, tile_size)
    assert collect_sorted_tuples(pairs_df) == [
        ("a", "b", 2),
        ("a", "c", 2),
        ("b", "c", 2),
    ]


def test_counts_single_huge_basket_without_pair_explosion(spark):
    baskets = [list(range(100_000)), [1, 2, 3], [2, 3], [7, 100_001]]
    assert collect_sorted_tuples(count_cooccurrences(members(spark, baskets), 2)) == [
        (1, 2, 2),
        (1, 3, 2),
        (2, 3, 3),
    ]


def test_pair_counts_are_exact_for_hot_item_in_large_baskets(spark):
    baskets = [[0, 1, 10 + i] for i in range(400)] + [[0, 2, 3]] * 299
    assert collect_sorted_tuples(
        count_cooccurrences(members(spark, baskets), 300, tile_size=2)
    ) == [(0, 1, 400)]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = (
        generate_baskets([1, 2, 3, 5] * 8 + [9], "abcdefghi") + [list("acegi")] * 3
    )
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 10)
        for itemset in combinations(basket, n)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert (
        collect_sorted_tuples(find_frequent_itemsets(members(spark, baskets), 4))
        == expected
    )
