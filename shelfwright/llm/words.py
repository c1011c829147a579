"""Compute 64-bit hashes of the words and word shingles in texts.

Words are split on ASCII whitespace, and only A-Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfwright.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Bytes of text that a task splits into words at a time.
CHUNK_BYTES = 2**20

# Flat values and the start offset of each text's values.
RaggedArray = tuple[np.ndarray, np.ndarray]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every word, and the start offset of each text's words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    indices = np.asarray(encoded.indices)
    lengths = np.asarray(pc.binary_length(encoded.dictionary)).take(indices)
    non_empty = np.flatnonzero(lengths > 0)
    return (
        hashes.take(indices[non_empty]),
        lengths[non_empty],
        np.searchsorted(non_empty, token_lists.offsets),
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order.

    A text with at least one word but fewer than `size` produces a single shingle.
    """
    word_counts = np.diff(offsets)
    # Zero-pad each text so that its shingles don't extend into the next one.
    starts = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(size):
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - size + 1, 1))
    return distinct_per_row(
        splitmix64(hashes[concat_ranges(starts[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    values = values.copy()
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    distinct_indices = np.flatnonzero(is_run_start[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def extract_shingles(text: bytes, size: int) -> set[bytes]:
    """Return the unhashed shingles, for exact comparison."""
    words = text.lower().split()
    size = min(size, len(words))
    return set(map(b" ".join, zip(*(words[shift:] for shift in range(size)))))
