"""Document-level text statistics used for quality scoring. None requires a word list."""

import string

import numpy as np
import pyarrow as pa

from shelfwright.llm.arrays import to_flat_bytes, iter_text_slices
from shelfwright.llm.memory import release_freed_memory
from shelfwright.llm.words import (
    CHUNK_BYTES,
    distinct_per_row,
    hash_shingles,
    hash_words,
)

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": "".join(
        sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))
    ).encode(),
    "line_feeds": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD, _LONG_WORD = 3, 20

# Feature order: three log-scaled values, then byte fractions, then word fractions.
STATISTICS = (
    "log_bytes",
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "immediate_repeats",
    "distinct_words",
    "distinct_trigrams",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with all zeros for null or empty texts."""
    chunk_stats = [
        _compute_batch_statistics(texts[chunk])
        for chunk in iter_text_slices(texts, CHUNK_BYTES)
    ]
    release_freed_memory()
    return np.concatenate([np.zeros((0, len(STATISTICS))), *chunk_stats])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, byte_offsets = to_flat_bytes(texts)
    word_hashes, word_lengths, word_offsets = hash_words(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(word_offsets)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[word_offsets])

    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    byte_counts = [
        histograms[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    ]
    is_repeat = np.zeros(len(word_hashes) + 1, bool)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[word_offsets] = False
    word_counts = [
        sum_per_text(word_lengths <= _SHORT_WORD),
        sum_per_text(word_lengths >= _LONG_WORD),
        sum_per_text(is_repeat[:-1]),
        np.diff(distinct_per_row(word_hashes, word_offsets)[1]),
    ]
    return np.column_stack(
        [
            *np.log1p(
                [n_bytes, n_words, sum_per_text(word_lengths) / np.maximum(n_words, 1)]
            ),
            *(byte_counts / np.maximum(n_bytes, 1)),
            *(word_counts / np.maximum(n_words, 1)),
            np.diff(hash_shingles(word_hashes, word_offsets, 3)[1])
            / np.maximum(n_words - 2, 1),
        ]
    )
