"""Tests for the similarity joins against a brute-force all-pairs comparison."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from shelfwright.operators.edits import (
    find_one_edit_neighbours,
    with_shared_typo_keys,
    with_typo_keys,
)
from shelfwright.operators.similarity import (
    find_prefix_filter_candidates,
    jaccard_similarity_join,
)
from tests.support.frames import create_df, collect_sorted_tuples


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def neighbours(spark, texts, words, **options) -> list[tuple]:
    texts = create_df(spark, list(zip(texts)), "text")
    words = create_df(spark, list(zip(words)), "word")
    return collect_sorted_tuples(find_one_edit_neighbours(texts, words, **options))


@pytest.mark.parametrize("block_length", [1, 3, 128])
def test_one_edit_neighbours_are_each_counted_once(spark, block_length):
    rng = Random(1)
    strings = sorted(
        {"".join(rng.choices("aa😀 ", k=rng.randrange(8))) for _ in range(500)}
    )
    texts, words = strings[::2], strings[1::2]
    matches_by_text = {
        text: [word for word in words if is_one_edit_apart(text, word)]
        for text in texts
    }
    expected = [
        (text, len(matches), min(matches))
        for text, matches in matches_by_text.items()
        if matches
    ]
    assert neighbours(spark, texts, words, block_length=block_length) == expected


def test_very_long_strings_are_compared_in_full(spark):
    text = "x" * 10_000
    words = [text + "x", text[1:] + "y", "y" + text[2:] + "y"]
    assert neighbours(spark, [text], words) == [(text, 2, text + "x")]


@pytest.mark.parametrize("prefix", ["", "xy" * 63])
def test_texts_share_typo_key_only_if_one_edit_or_transposition_apart(spark, prefix):
    rng = Random(3)
    texts = {
        prefix + "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(90)
    }
    texts_by_key = defaultdict(set)
    for text, typo_key in with_typo_keys(
        create_df(spark, list(zip(texts, texts)), "own text")
    ).collect():
        texts_by_key[typo_key].add(text)
    transpositions = {
        t: {t[:n] + t[n : n + 2][::-1] + t[n + 2 :] for n in range(len(t))}
        for t in texts
    }
    assert {
        pair
        for group in texts_by_key.values()
        for pair in combinations(sorted(group), 2)
    } == {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if is_one_edit_apart(a, b) or b in transpositions[a]
    }


@pytest.mark.parametrize("few", [1, 12, 1000])
def test_shared_typo_keys_match_same_pairs_as_all_typo_keys(spark, few):
    def collect_matched_pairs(typo_keys_df) -> set[tuple[int, int]]:
        ids_by_key = defaultdict(set)
        for block, typo_key, text_id in collect_sorted_tuples(
            typo_keys_df, "block", "slip", "number"
        ):
            ids_by_key[block, typo_key].add(text_id)
        return {
            pair
            for group in ids_by_key.values()
            for pair in combinations(sorted(group), 2)
        }

    rng = Random(4)
    texts = {
        (block, prefix + "".join(rng.choices("aabAé😀", k=rng.randrange(6))))
        for block, prefix in enumerate(["", "", "elm", "xy" * 62])
        for _ in range(200)
    }
    df = create_df(
        spark, [(n, *text) for n, text in enumerate(sorted(texts))], "number block text"
    )
    expected = collect_matched_pairs(with_typo_keys(df))
    assert (
        len(expected) > 1000
        and collect_matched_pairs(with_shared_typo_keys(df, few)) == expected
    )


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "19/20", "1"])
def test_jaccard_join_finds_all_similar_pairs_across_set_sizes(spark, threshold):
    rng = Random(2)
    vocabulary = [f"w{index}" for index in range(60)]
    sets = []
    for size in (1, 2, 4, 5, 6, 9, 13, 14, 15, 16, 20, 21, 40, 44, 46):
        base = rng.sample(vocabulary, size)
        for num_dropped, num_added in [(0, 0)] * 3 + [
            (1, 0),
            (0, 1),
            (1, 1),
            (2, 0),
            (0, 3),
        ]:
            sets.append(
                {*base[num_dropped:], *rng.sample(vocabulary, num_added)} or {"w0"}
            )
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if Fraction(len(left & right), len(left | right)) >= Fraction(threshold)
    ]
    df = create_df(
        spark,
        [(set_id, sorted(words)) for set_id, words in enumerate(sets)],
        "id words",
    )
    assert (
        collect_sorted_tuples(
            jaccard_similarity_join(df, Fraction(threshold), tile_size=2)
        )
        == expected
    )


def test_jaccard_join_does_not_pair_many_sets_sharing_only_a_template(spark):
    template = [f"common{index}" for index in range(12)]
    sets = [sorted([*template, f"a{n}", f"b{n}", f"c{n}"]) for n in range(20_000)]
    df = create_df(spark, list(enumerate([*sets, sets[7][1:]])), "id words")
    assert collect_sorted_tuples(jaccard_similarity_join(df, Fraction(4, 5))) == [
        (7, 20_000, 14 / 15)
    ]


def test_prefix_filter_yields_few_false_positives_for_large_sets_from_small_vocabulary(
    spark,
):
    def count_candidates(num_sets: int) -> int:
        rng = Random(num_sets)
        sets = [sorted(map(str, rng.sample(range(300), 16))) for _ in range(num_sets)]
        rows = [
            (n, words, len(words))
            for n, words in enumerate(sets + [s[1:] for s in sets])
        ]
        rows = create_df(spark, rows, "entry words size")
        return find_prefix_filter_candidates(rows, Fraction(4, 5), 14).count()

    small_count = count_candidates(500)
    large_count = count_candidates(1000)
    assert 500 <= small_count < 600 and 1000 <= large_count < 2.3 * small_count
