import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwright.llm import word_cache
from shelfwright.llm.best_fit import best_fit_decreasing
from shelfwright.llm.packing import (
    pack_documents,
    pack_pieces,
    build_training_sequences,
)
from shelfwright.llm.queries import get_tokenizer_path
from shelfwright.llm.token_store import TokenStore
from shelfwright.llm.tokens import DocumentEncoder
from shelfwright.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　a1.!'×é漢🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_per_word_encoding_matches_reference_tokenizer(
    vocabulary_path, token_ids, monkeypatch
):
    monkeypatch.setattr(word_cache, "SLOTS", 300)
    encoder = DocumentEncoder(Path(vocabulary_path).read_text(), 0)
    rng = random.Random(7)
    for _ in range(60):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(40)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
            map(token_ids, texts)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Some  MIXED case\ntext"
    ids, offsets = DocumentEncoder(Path(path).read_text(), 7).encode(
        pa.array([text, None])
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert (ids.tolist(), offsets[1]) == ([*expected, 7, 7], len(expected) + 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_naive_best_fit_decreasing(lengths):
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in expected_loads if load + length <= 24]:
            expected_loads[expected_loads.index(max(candidates))] += length
        else:
            expected_loads.append(length)
    planned_loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), 24):
        for i in range(step.pieces):
            window = step.first_window + i // step.per_window
            assert (
                planned_loads[window]
                == step.first_offset + i % step.per_window * step.length
            )
            planned_loads[window] += step.length
    assert sorted(
        planned_loads[window] for window in range(len(planned_loads))
    ) == sorted(expected_loads)


def test_packing_places_each_token_once_without_gaps(spark, vocabulary_path, token_ids):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(200)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 30_000), " a" * 63]),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "length start ids offset sequence_id"
    )
    pieces = pack_documents(documents, vocabulary_path, capacity=64).collect()
    ids_by_doc = defaultdict(list)
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_doc == {doc_id: token_ids(text) for doc_id, text in rows}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 64 and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= seq_lengths.total() / 64 + 5
    assert to_multiset(
        pack_documents(documents.repartition(2), vocabulary_path, 64)
    ) == to_multiset(pieces)


def test_duplicate_rows_are_packed_and_padded(spark, vocabulary_path, token_ids):
    documents = table(spark, [(1, " a" * 4)] * 2 + [(2, " b" * 3)])
    sequences_df = build_training_sequences(
        pack_documents(documents, vocabulary_path, 8), 8, pad_id=9
    )
    actual = [
        (row.doc_ids, unpack_token_ids(row.ids))
        for row in sequences_df.sort("sequence_id").collect()
    ]
    assert actual == [([1], [*token_ids(" a" * 4), 9, 9, 9])] * 2 + [
        ([2], token_ids(" b" * 3))
    ]


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(table(spark, [(9,)], "length long"), capacity=8)


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (511, 1), (512, 5), (3000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(length, largest):
    ids = np.random.default_rng(length).zipf(1.2, length) % (largest + 1)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.all_ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = [*ids[:20].tolist(), 0, -1, largest + 1, 2**40]
    assert matrix.count(np.array(query_ids)).tolist() == [
        (ids == token_id).sum() for token_id in query_ids
    ]
    for token_id in query_ids:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )


def test_token_store_round_trip_and_lookups(
    spark, vocabulary_path, token_ids, output_dir
):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 90_000),
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    rows = [(None, "no id"), *enumerate(texts, start=-5), *[(2**40, "twice!")] * 2]
    documents = with_conflicting_columns(
        table(spark, rng.sample(rows, len(rows))), "shard start ids"
    )
    TokenStore(spark, output_dir).write(documents, vocabulary_path, shard_tokens=1000)
    assert len(list(Path(output_dir, "shards").glob("*.zstd.parquet"))) > 4

    store = TokenStore(spark, output_dir)
    encoded = [token_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    actual = [
        (*row[:3], unpack_token_ids(row.ids))
        for row in store.documents().sort("start").collect()
    ]
    assert actual == [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    stream = [
        (token, row[0], i)
        for row, ids in zip(rows, encoded)
        for i, token in enumerate(ids)
    ]
    counts = Counter(token for token, *_ in stream)
    top_token = counts.most_common(1)[0][0]
    assert to_multiset(store.counts([0, top_token, 2**20])) == to_multiset(
        (token, counts[token]) for token in (0, top_token, 2**20)
    )
    eos_occurrences = [
        (position, *location)
        for position, (token, *location) in enumerate(stream)
        if token == 0
    ]
    assert to_multiset(store.occurrences(0)) == to_multiset(eos_occurrences)
    valid_positions = {0, len(stream) - 1, *rng.sample(range(len(stream)), 300)}
    positions_df = table(
        spark, zip([*valid_positions, 0, -1, None, len(stream)]), "position long"
    )
    assert to_multiset(store.tokens_at(positions_df)) == to_multiset(
        (i, stream[i][0]) for i in valid_positions
    )
    with pytest.raises(Exception, match="already exists"):
        store.write(documents, vocabulary_path)


def test_handles_empty_input(spark, vocabulary_path, output_dir):
    empty_df = table(spark, [])
    assert pack_documents(empty_df, vocabulary_path).collect() == []
    assert (
        TokenStore(spark, output_dir)
        .write(empty_df, vocabulary_path)
        .documents()
        .collect()
        == []
    )
