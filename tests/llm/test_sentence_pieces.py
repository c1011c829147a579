import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import sentencepiece_model_pb2

from shelfwright.llm.max_plus import find_best_path
from shelfwright.llm.piece_model import PieceModel
from shelfwright.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from shelfwright.llm.sentence_pieces import SentencePieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module")
def pieces(spark) -> SentencePieceTokenizer:
    return SentencePieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL_FILE))


def generate_ambiguous_texts() -> list[str]:
    """Generate texts with many possible tokenizations at chunk boundaries."""
    rng = random.Random(4)
    fragments = [
        "inter",
        "nation",
        "al",
        " ",
        "  ",
        "ing",
        "the",
        "a",
        "=",
        "\n",
        "🙂",
        "\U0010ffff",
    ]
    random_texts = ["".join(rng.choices(fragments, k=120)) for _ in range(15)]
    return [
        *random_texts,
        "a" * 301,
        " " * 203,
        "=" * 250,
        generate_text(rng, 80).replace(" ", ""),
    ]


def encode_with_scan(model: PieceModel, text: str, chunk_size: int) -> list[int]:
    chunks = [
        (c["chunk"], c["entries"], c["exits"])
        for c in model.chunks(text, chunk_size, slack=0)
    ]
    states = find_best_path([model.transfer_matrix(*chunk) for chunk in chunks])
    transitions = zip(chunks, states, states[1:])
    return [
        int(token_id)
        for (text, entries, exits), a, b in transitions
        for token_id in model.path(text, entries[a], exits[b])
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 6, 7])
def test_best_path_matches_brute_force(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(2, 4, length - 1), 1]
    matrices = [rng.standard_normal(shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))

    assert find_best_path(matrices) == list(
        max(product(*map(range, sizes)), key=score_path)
    )


@pytest.mark.parametrize("size", [32, 33, 47])
def test_chunked_bpe_matches_sentencepiece(content, size):
    model = PieceModel(content)
    for text in generate_ambiguous_texts():
        assert encode_with_scan(model, text, size) == model.whole.encode(text)


def test_chunked_viterbi_score_matches_sentencepiece(content):
    # Reuse the vocabulary as a unigram model with synthetic log probabilities.
    unigram = sentencepiece_model_pb2.ModelProto.FromString(content)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    rng = random.Random(5)
    for piece in unigram.pieces[259:]:
        piece.score = -rng.uniform(3, 14)
    model = PieceModel(unigram.SerializeToString())
    for text in generate_ambiguous_texts():
        actual, expected = encode_with_scan(model, text, 40), model.whole.encode(text)
        assert model.whole.decode(actual) == text
        scores = [
            sum(unigram.pieces[token_id].score for token_id in ids)
            for ids in (actual, expected)
        ]
        assert scores[0] == pytest.approx(scores[1], abs=1e-3)


@pytest.mark.parametrize("tuning", [{"chunk_characters": 40, "slack": 0}, {}])
def test_token_ids_match_sentencepiece_and_round_trip(spark, content, pieces, tuning):
    long_text = generate_text(random.Random(6), 300 if tuning else 100_000)
    rows = [
        *enumerate([*generate_ambiguous_texts(), *EDGE_CASE_TEXTS]),
        (None, long_text),
        *[(99, long_text), (98, "hi")] * 2,
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "ids round_trip others number"
    )
    encoded_df = pieces.encode(documents, verify=True, **tuning)
    actual_df = encoded_df.select(
        "doc_id", pieces.decode(col("ids")), "others", "round_trip", "ids"
    )
    reference_encode = PieceModel(content).whole.encode
    assert to_multiset(
        (*row[:4], str(row.ids)) for row in actual_df.collect()
    ) == to_multiset(
        (
            doc_id,
            text,
            "mine",
            True,
            str(None if text is None else reference_encode(text)),
        )
        for doc_id, text in rows
    )


def test_text_containing_whitespace_marker_fails_round_trip(spark, pieces):
    texts_df = table(spark, [("a\u2581b",), ("a\u2581b " * 100,)], "text string")
    assert to_multiset(
        pieces.encode(texts_df, verify=True, chunk_characters=64).drop("ids")
    ) == {(False,): 2}


def test_decodes_invalid_ids_to_null_and_handles_empty_input(spark, pieces):
    ids_df = table(
        spark,
        [([1, None],), ([-1],), ([32_000],), (None,), ([1, 2],)],
        "ids array<int>",
    )
    assert to_multiset(ids_df.select(pieces.decode(col("ids")))) == {
        (None,): 4,
        ("",): 1,
    }
    assert pieces.encode(table(spark, [])).collect() == []
