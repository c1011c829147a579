import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.radix import to_radix_digits, find_first_prefix_match
from shelfwright.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    reference_substring_dedup,
    generate_text,
    table,
    with_conflicting_columns,
)


def repeats(documents, window, **tuning):
    rows = remove_repeated_bytes(documents, window, **tuning).collect()
    return to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passage = generate_text(rng, 20)
    page = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 8)} {passage} {generate_text(rng, 8)}" for _ in range(30)
    ]
    texts += [apply_random_edits(rng, page, rng.randint(0, 5)) for _ in range(15)]
    texts += [
        "ab" * 400,
        "ba" * 100,
        "\x00" * 60,
        "\x00" * 70,
        "é" * 25,
        "é" * 24,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [generate_text(rng, 9000) + page]
    ids = rng.sample(range(-500, 500), len(texts))
    duplicate_id_rows = [
        (600, page),
        (600, page),
        (600, passage * 2),
        (-600, "z" * 70),
        (-600, "z" * 90),
    ]
    return [
        *zip(ids, texts),
        *duplicate_id_rows,
        (None, page),
        (2**63 - 1, page),
        (-(2**63), "ab" * 30),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_radix_sort_maps_each_window_to_its_first_occurrence(values, depth):
    data = bytes(values * 2)
    starts = np.arange(len(data) - depth + 1)
    first_matches = find_first_prefix_match(
        to_radix_digits(np.frombuffer(data, np.uint8)), starts, 0 * starts, depth
    )
    assert first_matches.tolist() == [
        data.find(data[start : start + depth]) for start in starts
    ]


@pytest.mark.parametrize(
    ("window", "tuning"),
    [
        (50, {}),
        (50, {"bucket_bytes": 900, "fan_out": 5, "max_tasks": 4}),
        (50, {"bucket_bytes": 20_000, "fan_out": 3, "hot_documents": 3}),
        (7, {"hot_documents": 10}),
        (101, {}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, rows, window, tuning):
    assert repeats(table(spark, rows), window, **tuning) == to_multiset(
        reference_substring_dedup(rows, window)
    )


def test_match_requires_full_window_within_one_earlier_document(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "-abc-abcd-efghabcd")]
    assert repeats(table(spark, rows).coalesce(1), 4) == to_multiset(
        [
            (1, (), b"abcd"),
            (2, (), b"efgh"),
            (3, (), b"cdef"),
            (4, ((5, 9), (10, 18)), b"-abc--"),
        ]
    )


def test_deduplicates_very_long_periodic_texts(spark):
    rows = [(n, f"{n}" + "a" * 1_000_000) for n in (3, 1, 2)]
    expected = [
        (1, (), rows[1][1].encode()),
        *((n, ((1, 1_000_001),), b"%d" % n) for n in (2, 3)),
    ]
    assert repeats(table(spark, rows), 50, bucket_bytes=2**18) == to_multiset(expected)


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    documents = with_conflicting_columns(
        table(spark, [(1, "abcé"), (2, "abcè!"), (3, None)]), "owner cut end"
    )
    cleaned_df = remove_repeated_passages(documents, window=4).drop("removed_spans")
    extra_values = ("mine",) * 3
    assert to_multiset(cleaned_df) == to_multiset(
        [(1, "abcé", *extra_values), (2, "!", *extra_values), (3, None, *extra_values)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (2, None)]])
def test_handles_empty_and_null_input(spark, rows):
    assert repeats(table(spark, rows), 50) == to_multiset(
        (doc_id, (), b"") for doc_id, _ in rows
    )
