"""Compare query results on the sample tables against reference implementations."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwright.llm import queries
from shelfwright.llm.line_dedup import BOILERPLATE_FREE_TEXTS_SQL
from tests.llm.corpus import (
    to_multiset,
    reference_near_duplicates,
    reference_nearest_neighbours,
    reference_substring_dedup,
)


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return sorted(zip(*(table[column].to_pylist() for column in columns)))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def documents(small_dir) -> list[tuple]:
    return read(small_dir, "documents", "doc_id", "text")


def test_repeated_passages(adaptive_spark, small_dir, documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents}
    assert to_multiset(
        queries.repeated_passages(adaptive_spark, small_dir)
    ) == to_multiset(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(documents, 50)
    )


def test_near_duplicates(adaptive_spark, small_dir, documents):
    actual_df = queries.near_duplicates(adaptive_spark, small_dir)
    assert to_multiset(actual_df) == to_multiset(
        reference_near_duplicates(documents, 3, 85)
    )


def test_sentence_piece_ids(adaptive_spark, small_dir, documents):
    actual_df = queries.sentence_piece_ids(adaptive_spark, small_dir).select(
        "doc_id", "round_trip"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, True) for doc_id, _ in documents
    )


def test_packed_pieces(adaptive_spark, small_dir, documents, token_ids):
    actual_df = queries.packed_pieces(adaptive_spark, small_dir).drop(
        "sequence_id", "offset"
    )
    assert to_multiset(actual_df) == to_multiset(
        (
            doc_id,
            start,
            len(piece := ids[start : start + 1024]),
            checksum(piece),
            len(ids),
        )
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in documents)
        for start in range(0, len(ids), 1024)
    )


def test_stored_token_ids(adaptive_spark, small_dir, documents, token_ids):
    encoded = {doc_id: token_ids(text) for doc_id, text in documents}
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert to_multiset(
        queries.stored_token_ids(adaptive_spark, small_dir)
    ) == to_multiset(
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    )


def test_quality_scores_are_accurate_without_label_leakage(
    adaptive_spark, sample_dir, tmp_path
):
    scored_df = queries.quality_scores(adaptive_spark, sample_dir)
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = read(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        scores[doc_id].predicted == label
        for doc_id, label in labels
        if scores[doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ scores[doc_id].held_out) for doc_id, label in labels
    ]
    flipped_labels = adaptive_spark.createDataFrame(
        flipped_labels, "doc_id long, quality int"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    for row in queries.quality_scores(adaptive_spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)


def test_embedding_queries(adaptive_spark, small_dir):
    rows = read(small_dir, "embeddings", "vec_id", "embedding")
    clusters_df = queries.embedding_duplicates(adaptive_spark, small_dir)
    assert to_multiset(clusters_df.select("vec_id")) == to_multiset(
        (row[0],) for row in rows
    )
    expected = reference_nearest_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    actual = to_multiset(
        queries.nearest_neighbours(adaptive_spark, small_dir).select(
            "query_id", "vec_id"
        )
    )
    assert actual.total() == len(expected)
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual
                for (query_id, _), (vec_id, _) in expected.items()
            ]
        )
        > 0.95
    )


def test_boilerplate_free_texts(adaptive_spark, sample_dir, capsys):
    actual_df = queries.boilerplate_free_texts(adaptive_spark, sample_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(BOILERPLATE_FREE_TEXTS_SQL).fetchall()
    assert any(row[-1] for row in expected) and to_multiset(actual_df) == to_multiset(
        expected
    )
    actual_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_document_licenses(adaptive_spark, sample_dir, capsys):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    actual_df = queries.document_licenses(adaptive_spark, sample_dir)
    assert to_multiset(
        actual_df.selectExpr("doc_id", "explode(licenses)")
    ) == to_multiset(
        (doc_id, license_id)
        for doc_id, text in read(sample_dir, "documents", "doc_id", "text")
        for notice, license_id in license_by_notice.items()
        if notice in text
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
