import random

import numpy as np
import pytest

from shelfwright.llm import hyperminhash
from shelfwright.llm.components import find_connected_components
from shelfwright.llm.minhash_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    reference_connected_components,
    reference_near_duplicates,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_sketch_pairs(num_pairs: int, shared: int, own: int) -> list[np.ndarray]:
    """Return registers for pairs of random sets with `shared` common and `own` unique items each."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, shared + 2 * own), dtype="u8"
    )
    offsets = np.arange(num_pairs + 1) * (shared + own)
    sides = hashes[:, : shared + own], hashes[:, own:]
    return [
        hyperminhash.compute_registers(np.sort(side).ravel(), offsets) for side in sides
    ]


def test_register_encodes_leading_one_position_and_mantissa():
    hashes = np.array([0x03_1_FFC << 40, 0x03_8 << 52, 0xFF_C << 52], np.uint64)
    (registers,) = hyperminhash.compute_registers(hashes, np.array([0, 3]))
    assert np.flatnonzero(registers).tolist() == [3, 255]
    assert registers[[3, 255]].tolist() == [4 * 1024 + 1023, 1 * 1024 + 512]


def test_jaccard_estimate_corrects_for_expected_collisions():
    left, right = generate_sketch_pairs(4000, shared=0, own=1000)
    sizes = np.full(4000, 1000)
    observed = ((left == right) & (left != 0)).sum(axis=1).mean()
    assert hyperminhash.expected_collisions(sizes, sizes).mean() == pytest.approx(
        observed, rel=0.25
    )
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert abs(estimates.mean()) < observed / 256 / 4


@pytest.mark.parametrize("scale", [1, 10, 200])
def test_pairs_at_threshold_are_candidates(scale):
    left, right = generate_sketch_pairs(1000, shared=8 * scale, own=scale)
    band_rows = hyperminhash.rows_per_band(0.8)
    sizes = np.full(1000, 9 * scale)
    assert (
        (
            hyperminhash.compute_band_keys(left, band_rows)
            == hyperminhash.compute_band_keys(right, band_rows)
        )
        .any(1)
        .all()
    )
    assert hyperminhash.is_candidate_pair(0.8, left, right, sizes, sizes).all()


@pytest.mark.parametrize(
    ("size", "percent", "tile_documents"), [(3, 85, 4), (5, 80, 256)]
)
def test_clusters_match_brute_force(spark, size, percent, tile_documents):
    rng = random.Random(2)
    template = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 50_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(60)]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB ",
        "É b",
        "é b",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [
        (None, template),
        (300, "one text"),
        (300, "another"),
        (301, "another"),
        rows[0],
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "node sketch bucket component kept"
    )
    clusters_df = cluster_near_duplicates(
        documents, size, percent / 100, tile_documents
    )
    assert to_multiset(clusters_df) == to_multiset(
        reference_near_duplicates(rows, size, percent)
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (1, words[:20]),
        (1, words[:20]),
        (2, words[:17]),
        (3, words[20:]),
        (4, words[20:36]),
    ]
    rows = [
        *((doc_id, " ".join(doc_words)) for doc_id, doc_words in rows),
        (3, None),
        (None, "w0"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "row kept count"), 1, 0.85
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*rows[i], "mine", "mine", "mine") for i in (0, 3, 4, 6)
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("links_at_once", [7, 50, 1000])
def test_components_are_independent_of_edge_batch_size(spark, links_at_once):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    actual_df = find_connected_components(
        table(spark, edges, "a long, b long"), links_at_once
    )
    expected = reference_connected_components(range(200), edges).items()
    assert to_multiset(actual_df) == to_multiset(
        (node, root) for node, root in expected if node != root
    )


def test_chain_and_star_spanning_all_partitions_form_two_components(spark):
    chain_df = spark.range(1, 30_000, numPartitions=5).selectExpr("id", "id - 1")
    star_df = spark.range(40_000, 70_000, numPartitions=5).selectExpr("id", "70000L")
    sizes_df = (
        find_connected_components(chain_df.union(star_df), links_at_once=2500)
        .groupBy("component")
        .count()
    )
    assert to_multiset(sizes_df) == to_multiset([(0, 29_999), (40_000, 30_000)])
