from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfwright.llm.embedding_dedup import cluster_similar_embeddings
from shelfwright.llm.neighbours import OneBitIndex, block_size
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    to_multiset,
    reference_connected_components,
    reference_nearest_neighbours,
    table,
    with_conflicting_columns,
)


def generate_clustered_vectors(
    count: int, dimensions: int, first_id: int = 0
) -> list[tuple]:
    """Generate clustered vectors with varying norms and many cosine similarities near 0.93."""
    rng = np.random.default_rng(dimensions)
    centers = rng.standard_normal((6, dimensions))[rng.geometric(0.4, count) % 6]
    vectors = centers + 0.27 * rng.standard_normal((count, dimensions))
    vectors *= rng.uniform(0.5, 2, (count, 1))
    vectors[::7] = vectors[0]
    return [
        (first_id + n, vector.tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("cell_vectors", [6, 4096])
def test_degrees_and_clusters_match_brute_force(spark, cell_vectors):
    rows = (
        generate_clustered_vectors(250, 64)
        + generate_clustered_vectors(60, 11, 1000)
        + generate_clustered_vectors(30, 2, 2000)
    )
    unit_vectors = [
        (n, np.divide(v, np.linalg.norm(v)), (label, len(v))) for n, v, label in rows
    ]
    edges = [
        (a, b)
        for (a, u, x), (b, v, y) in combinations(unit_vectors, 2)
        if x == y and u @ v >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = reference_connected_components([row[0] for row in rows], edges)
    result_df = cluster_similar_embeddings(
        table(spark, rows, EMBEDDINGS_SCHEMA), cell_vectors=cell_vectors
    )
    assert len(edges) > 1000
    assert to_multiset(result_df) == to_multiset(
        (n, degrees[n], cluster_ids[n], cluster_ids[n] == n) for n in cluster_ids
    )


def test_clustering_handles_edge_case_rows(spark):
    isolated = [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    isolated += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    isolated += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    connected = [
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        *[(32, [1.0, 0.0], 1)] * 2,
    ]
    embeddings_df = table(
        spark,
        [*isolated, *connected, (32, [0.0, 1.0], 1), (33, [0.0, 2.0], 1)],
        EMBEDDINGS_SCHEMA,
    )
    expected = [(n, 0, n, True) for n, *_ in isolated] + [
        (n, 3, 30, n == 30) for n, *_ in connected
    ]
    result_df = cluster_similar_embeddings(
        with_conflicting_columns(embeddings_df, "node digest space dimensions kept")
    )
    assert to_multiset(result_df) == to_multiset(
        [*expected, (32, 1, 30, False), (33, 1, 30, False)]
    )


@pytest.mark.parametrize("block_values", [64 * 25, 2**19])
def test_search_has_high_recall_and_exact_scores(spark, block_values):
    random_vectors = np.random.default_rng(0).standard_normal((1200, 64)) + 3
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(random_vectors)]
    rows += generate_clustered_vectors(300, 64, 2000)
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    queries = [row for row in rows if row[0] % 50 == 0]
    index = OneBitIndex.build(embeddings_df)
    actual = index.search(
        table(spark, queries, EMBEDDINGS_SCHEMA), block_values=block_values
    ).collect()
    expected = reference_nearest_neighbours(rows, queries, 10)
    vectors = {n: vector for n, vector, _ in rows}
    assert sorted((row.query_id, row.rank) for row in actual) == sorted(expected)
    expected_pairs = {
        (query_id, vec_id) for (query_id, _), (vec_id, _) in expected.items()
    }
    assert sum(
        (row.query_id, row.vec_id) in expected_pairs for row in actual
    ) >= 0.98 * len(expected)
    for row in actual:
        diff = np.subtract(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(np.linalg.norm(diff), rel=1e-14)
    assert {len(row.bits) for row in index.codes.select("bits").collect()} == {8}


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_rows(spark):
    rows = [(n, [3.0, 4.0], None) for n in range(60, 0, -1)]
    rows += [(100 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (None, [3.0, 4.0], 1),
        (200, [1.0], 1),
        *[(201, [3.0], 1)] * 2,
        (300, [1.0] * 3, 1),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "bits length rank score dimensions"
    )
    queries_df = embeddings_df.filter("vec_id = 2 OR vec_id >= 100 OR vec_id IS NULL")
    assert to_multiset(
        OneBitIndex.build(embeddings_df).search(queries_df, k=3)
    ) == to_multiset(
        [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0)]
        + [(200, 1, 201, 2.0), (200, 2, 201, 2.0), (201, 1, 200, 2.0)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert cluster_similar_embeddings(empty_df).collect() == []
    assert OneBitIndex.build(empty_df).search(empty_df).collect() == []
    assert (
        OneBitIndex.build(table(spark, [(1, [1.0], 1)], EMBEDDINGS_SCHEMA))
        .search(empty_df)
        .isEmpty()
    )


def test_index_save_and_load_preserves_search_results(spark, tmp_path):
    embeddings_df = table(
        spark,
        generate_clustered_vectors(300, 64) + generate_clustered_vectors(30, 3, 1000),
        EMBEDDINGS_SCHEMA,
    )
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    index = OneBitIndex.build(embeddings_df, seed=5)
    index.save(str(tmp_path))
    actual = to_multiset(OneBitIndex.load(spark, str(tmp_path)).search(queries_df))
    assert actual.total() == 40 and actual == to_multiset(index.search(queries_df))


def test_block_size_scales_with_workload_up_to_limit():
    assert block_size({}, 0, 200) == block_size({64: 100_000}, 1000, 200) == 2**19
    assert block_size({64: 2**23}, 2**17, 256) == 2**21
    assert block_size({64: 10**9}, 10**7, 8000) == 2**22
