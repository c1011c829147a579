"""Executor-side SentencePiece model that can encode the chunks of a text independently.

A state at a chunk boundary is the text span of a piece that could cover the boundary character.
A transfer matrix holds the segmentation score for each pair of an entry state (at the start of a
chunk) and an exit state (at its end).

For a unigram model this is the best score, and the best path through the matrices is the Viterbi
segmentation. A BPE segmentation is instead the unique one in which every two adjacent pieces encode
to those same pieces in isolation. For BPE the score is therefore negative infinity unless the text
spanning two states encodes to a sequence that starts and ends with exactly their pieces, which
leaves a single valid path.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shelfwright.llm.arrays import to_flat_bytes, lengths_to_offsets
from shelfwright.llm.word_cache import EncodedWords, WordCache

Span = tuple[int, int]

# SentencePiece's whitespace marker. Pieces and normalised texts in this module use plain spaces.
_SPACE_MARKER = "\u2581"


class PieceModel:
    """Wraps a serialized SentencePiece model. `whole` is the unmodified library processor."""

    def __init__(self, content: bytes):
        self.whole = SentencePieceProcessor(model_proto=content)
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self._merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        raw_pieces = (
            p.piece for p in model.pieces if p.type in (p.NORMAL, p.USER_DEFINED)
        )
        self._pieces = {piece.replace(_SPACE_MARKER, " ") for piece in raw_pieces}
        self._longest = max(map(len, self._pieces))
        self._scores = np.array([piece.score for piece in model.pieces])
        self._never_joined = _never_joined(
            self._pieces, model.trainer_spec.byte_fallback
        )
        self._id_type = np.min_scalar_type(len(model.pieces))
        self._cache = WordCache(self._encode_words, self._id_type)
        # Chunks come from normalised text, which must not be normalised or prefixed again.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self._bare = SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalised(self, text: str) -> str:
        return self.whole.normalize(text).replace(_SPACE_MARKER, " ")

    def encode(self, normalised_texts: Sequence[str]) -> EncodedWords:
        """Encode normalised texts, or substrings of them, into token ids."""
        data, offsets = to_flat_bytes(pa.array(normalised_texts, pa.string()))
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._never_joined[data[:-1], data[1:]]
        return self._cache.encode(data, offsets, is_boundary)

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is outside the vocabulary."""
        all_in_vocab = ids.min(initial=0) >= 0 and ids.max(initial=0) < len(
            self._scores
        )
        return (self.whole.decode(ids.tolist()) or "") if all_in_vocab else None

    def chunks(self, text: str, chunk_size: int, slack: int) -> Iterator[dict]:
        """Yield chunks of about `chunk_size` characters, each with its `entries` and `exits`.

        Each boundary shifts by up to `slack` characters to minimise its number of states. Adjacent
        chunks overlap by the spans of those states. The start and end of the text are empty spans.
        """
        text = self.normalised(text)
        entries = [(0, 0)]
        for boundary in range(chunk_size, max(len(text), 1) + chunk_size, chunk_size):
            positions = range(boundary, min(boundary + slack + 1, len(text)))
            candidates = (self._states(text, position) for position in positions)
            exits = min(candidates, key=len, default=[(len(text), len(text))])
            start, end = min(start for start, _ in entries), max(
                end for _, end in exits
            )
            yield {
                "chunk": text[start:end],
                "entries": (np.array(entries) - start).tolist(),
                "exits": (np.array(exits) - start).tolist(),
            }
            entries = exits

    def least_chunk(self, slack: int) -> int:
        """Return the minimum chunk size at which pieces at adjacent boundaries can't overlap."""
        return 2 * self._longest + slack

    def transfer_matrix(
        self, chunk: str, entries: list[Span], exits: list[Span]
    ) -> np.ndarray:
        paths = self._paths(chunk, list(product(entries, exits)))
        scores = [-np.inf if ids is None else self._scores[ids].sum() for ids in paths]
        return np.reshape(scores, (len(entries), len(exits)))

    def path(self, chunk: str, entry_span: Span, exit_span: Span) -> np.ndarray | None:
        """Return the ids from `entry_span` up to `exit_span` (exclusive), or None if unreachable."""
        return next(self._paths(chunk, [(entry_span, exit_span)]))

    def _paths(
        self, chunk: str, endpoints: list[tuple[Span, Span]]
    ) -> Iterator[np.ndarray | None]:
        def encode_spans(spans: list[Span]) -> list[np.ndarray]:
            ids, offsets = self.encode([chunk[start:end] for start, end in spans])
            return np.split(ids, offsets[1:-1])

        if not self._merges:
            yield from encode_spans(
                [(entry_span[0], exit_span[0]) for entry_span, exit_span in endpoints]
            )
            return
        spans = [
            span
            for entry_span, exit_span in endpoints
            for span in ((entry_span[0], exit_span[1]), entry_span, exit_span)
        ]
        for ids, entry_ids, exit_ids in batched(encode_spans(spans), 3):
            exit_start = len(ids) - len(exit_ids)
            is_valid = np.array_equal(
                ids[: len(entry_ids)], entry_ids
            ) and np.array_equal(ids[exit_start:], exit_ids)
            yield ids[:exit_start] if is_valid else None

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        id_lists = self._bare.encode(words.cast(pa.string()).to_pylist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        return ids, lengths_to_offsets(list(map(len, id_lists)))

    def _states(self, text: str, position: int) -> list[Span]:
        """Return the spans covering `position`: its character, even if unknown, and longer pieces."""
        return [
            (start, end)
            for start in range(max(0, position - self._longest + 1), position + 1)
            for end in range(position + 1, min(start + self._longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._pieces
        ]


def _never_joined(pieces: set[str], byte_fallback: bool) -> np.ndarray:
    """Build a lookup table of byte pairs that always have a token boundary between them.

    A pair qualifies if its second byte is ASCII and no piece contains the pair.
    """
    is_boundary = np.zeros((256, 256), bool)
    # Without byte fallback, adjacent unknown characters are merged into one id.
    is_boundary[:, :128] = [byte_fallback or chr(byte) in pieces for byte in range(128)]
    for piece in pieces:
        piece_bytes = list(piece.encode())
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    return is_boundary
