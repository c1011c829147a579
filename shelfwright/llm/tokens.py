"""Encode documents as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwright.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from shelfwright.llm.frames import WorkerSingleton
from shelfwright.llm.memory import release_freed_memory
from shelfwright.llm.word_cache import EncodedWords, WordCache

# Batch sizes: how much text a task encodes per chunk, and how much it passes per tokenizer call.
_CHUNK_BYTES = 2**20
_CALL_BYTES = 2**16
_WORDS_PER_STRING = 256


class DocumentEncoder:
    """Encode texts like `Tokenizer.encode` without adding special tokens, then append `end_id`."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocab = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(end_id, *vocab.values()))
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        use_word_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._cache = (
            WordCache(self._encode_words, self._id_type) if use_word_cache else None
        )

    def encode(self, texts: pa.Array) -> EncodedWords:
        """Return flat token ids and per-text offsets, treating null texts as empty."""
        data, offsets = to_flat_bytes(texts)
        if self._cache:
            ids, offsets = self._cache.encode(data, offsets, _word_boundary_mask(data))
        else:
            ids, offsets = self._encode_each(to_binary_array(data, offsets))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield `doc_id` values, token ids and offsets for each chunk of about 1 MB of `text`."""
        for batch in batches:
            release_freed_memory()
            for chunk in iter_text_slices(batch["text"], _CHUNK_BYTES):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        """Encode words, concatenating those the tokenizer will re-split to reduce call overhead."""
        data, offsets = to_flat_bytes(words)
        split_mask = ~np.append(_word_boundary_mask(data), False)[offsets]
        split_mask[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[split_mask]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> EncodedWords:
        strings, id_arrays = texts.cast(pa.string()), []
        for chunk in iter_text_slices(texts, _CALL_BYTES):
            batch = strings[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays += [
                np.array(encoding.ids, self._id_type) for encoding in encodings
            ]
        return np.concatenate(
            [np.zeros(0, self._id_type), *id_arrays]
        ), lengths_to_offsets(list(map(len, id_arrays)))


def create_document_encoder(
    spark: SparkSession, path: str, end_id: int
) -> WorkerSingleton:
    """Create a per-worker encoder. The driver reads the file, so executors don't need a copy."""
    return WorkerSingleton(
        spark, DocumentEncoder, Path(path).read_text(encoding="utf-8"), end_id
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where no token crosses a `_word_boundary_mask` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"[0-~/]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a token. Text is left unsplit elsewhere.

    Boundaries are spaces and line feeds after a visible character, and punctuation from `!` to `.`
    after a letter. Beyond ASCII, only two-byte characters from U+00C0 upward are considered.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    after_visible = _between(prev_byte, 0x21, 0x7E) | _between(lead_byte, 0xC3, 0xDF)
    after_letter = _between(prev_byte | 0x20, ord("a"), ord("z"))
    # Include the letters U+00E0 to U+00F6.
    after_letter |= (lead_byte == 0xC3) & _between(prev_byte, 0xA0, 0xB6)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[2:] = after_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary[2:] |= after_letter & _between(byte, ord("!"), ord("."))
    return is_boundary


def _between(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)
