"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwright.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Flat token ids and the start offset of each text's ids.
EncodedWords = tuple[np.ndarray, np.ndarray]

SLOTS = 2**19
# Slot capacity: key size in bytes (the word plus its length) and maximum number of token ids.
_KEY_BYTES, _MOST_IDS = 24, 14


class WordCache:
    """Fixed-size, direct-mapped cache. Each word hashes to one slot and evicts any entry in it."""

    def __init__(
        self, encode_words: Callable[[pa.Array], EncodedWords], id_type: np.dtype
    ):
        self._encode_words = encode_words
        self._keys = np.zeros((SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((SLOTS, _MOST_IDS), id_type)
        self._counts = np.zeros(SLOTS, np.uint8)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, boundary_mask: np.ndarray
    ) -> EncodedWords:
        """Encode the texts in `data`, splitting words at `boundary_mask` and at each text start."""
        is_word_start = np.append(boundary_mask, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded, entry_indices = self._look_up(words.dictionary)
        ids, id_offsets = to_flat_bytes(encoded.take(entry_indices.take(words.indices)))
        text_offsets = (
            id_offsets[np.searchsorted(word_offsets, offsets)] // self._ids.itemsize
        )
        return ids.view(self._ids.dtype), text_offsets

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids of distinct words as a binary array, and each word's index in it."""
        keys, key_fits = _build_cache_keys(words)
        slots = (
            splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] ^ splitmix64(keys[:, 2])))
            % SLOTS
        ).view(np.int64)
        is_hit = key_fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_counts = self._counts[slots[hits]]
        hit_ids = self._ids.ravel()[concat_ranges(slots[hits] * _MOST_IDS, hit_counts)]
        miss_ids, miss_offsets = self._encode_words(words.take(misses))
        miss_counts = np.diff(miss_offsets)

        to_cache = np.flatnonzero(key_fits[misses] & (miss_counts <= _MOST_IDS))
        target_slots, first_indices = np.unique(
            slots[misses[to_cache]], return_index=True
        )
        to_cache = to_cache[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[to_cache]],
            miss_counts[to_cache],
        )
        self._ids[target_slots] = _sliding_windows(miss_ids, _MOST_IDS)[
            miss_offsets[to_cache]
        ]

        entry_indices = np.empty(len(words), np.int32)
        entry_indices[np.concatenate([hits, misses])] = np.arange(len(words))
        offsets = lengths_to_offsets(np.concatenate([hit_counts, miss_counts]))
        return to_binary_array(np.concatenate([hit_ids, miss_ids]), offsets), pa.array(
            entry_indices
        )


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key (zero-padded bytes, then length) and a mask of the words that fit."""
    data, offsets = to_flat_bytes(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = _sliding_windows(data, _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)
