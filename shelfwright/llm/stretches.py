"""Compact representation of text windows for shuffling to the tasks that sort them.

Each window is keyed by the minimum hash of its fixed-length substrings. The substring with that
hash is its anchor (a minimizer; Roberts et al., 2004). Identical windows have the same key, so they
can be routed to the same task. Adjacent windows usually share a key too, so they are shuffled as
a single run of text rather than individually.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from shelfwright.llm.arrays import (
    splitmix64,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
)
from shelfwright.llm.radix import DIGIT_BYTES, to_radix_digits, find_first_prefix_match

# `variant` distinguishes texts that share an id. `anchor` is an offset into the first window.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("anchor", "<i2"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
FULL_WINDOW_ANCHOR = -1
MAX_WINDOW_BYTES = 2**15 - 1

# Anchors are computed in blocks that fit the CPU cache, with positions packed into the low bits.
_BLOCK_SIZE = 2**15
_POSITION_BITS = 16
# Sorting needs about 100 bytes per window, so keys are sorted in batches of about this many windows.
WINDOW_BATCH_SIZE = 2**17


def anchor_length(window: int) -> int:
    """Return an anchor length that keeps most anchors rare but lets many windows share one."""
    return min(20, math.ceil(0.4 * window))


def max_windows_per_run(window: int) -> int:
    """Return the maximum run length: the number of windows containing one anchor occurrence."""
    return window - anchor_length(window) + 1


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows, each stored as a location and a zero-padded row of bytes."""

    window: int
    places: np.ndarray
    text: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, doc_ids, variants, window: int
    ) -> Self:
        """Extract all windows that lie within a single text. Offsets may point outside `data`."""
        start, stop, anchor = _find_key_runs(data, offsets, window)
        text_idx = np.searchsorted(offsets, start, "right") - 1
        window_counts = np.minimum(stop, offsets[text_idx + 1] - window + 1) - start
        valid_idx = np.flatnonzero(window_counts > 0)
        start = start[valid_idx]
        text_idx = text_idx[valid_idx]
        locations = np.empty(len(valid_idx), LOCATION_DTYPE)
        locations["doc_id"], locations["variant"] = (
            doc_ids[text_idx],
            variants[text_idx],
        )
        locations["start"], locations["windows"] = (
            start - offsets[text_idx],
            window_counts[valid_idx],
        )
        locations["anchor"] = anchor[valid_idx] - start
        return cls._read(window, locations, data, start)

    @classmethod
    def _read(
        cls, window: int, locations: np.ndarray, data: np.ndarray, starts: np.ndarray
    ) -> Self:
        mask = _non_padding_mask(window, locations)
        padded = np.concatenate([data, np.zeros(mask.shape[1], np.uint8)])
        text = sliding_window_view(padded, mask.shape[1])[starts]
        text *= mask
        return cls(window, locations, text)

    def __len__(self) -> int:
        return len(self.places)

    def __add__(self, other: Self) -> Self:
        locations = np.concatenate([self.places, other.places])
        return type(self)(
            self.window, locations, np.concatenate([self.text, other.text])
        )

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(
            self.window, self.places.take(rows), self.text.take(rows, axis=0)
        )

    @cached_property
    def keys(self) -> np.ndarray:
        digits = to_radix_digits(self.text)
        starts = np.arange(len(self)) * self.text.shape[1] + np.maximum(
            self.places["anchor"], 0
        )
        keys = _hash_substrings(
            lambda offset: digits[starts + offset], anchor_length(self.window)
        )
        full_rows = np.flatnonzero(self.places["anchor"] == FULL_WINDOW_ANCHOR)
        keys[full_rows] = _hash_substrings(
            lambda offset: digits[starts[full_rows] + offset], self.window
        )
        return splitmix64(keys >> _POSITION_BITS)

    def present(self) -> np.ndarray:
        """Return a (run, window index) mask that is true where the run contains that window."""
        window_idx = np.arange(max_windows_per_run(self.window), dtype=np.int16)
        return window_idx < self.places["windows"][:, None]

    def repeated(self) -> np.ndarray:
        """Like `present`, but mark windows that also occur in these runs with a smaller `doc_id`."""
        rows, key_ids = self._contested()
        repeated = np.zeros((len(self), max_windows_per_run(self.window)), bool)
        n_batches = math.ceil(self.places["windows"][rows].sum() / WINDOW_BATCH_SIZE)
        batch_ids = key_ids % max(n_batches, 1)
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            repeated[rows[in_batch]] = self._repeated_among(
                rows[in_batch], key_ids[in_batch]
            )
        return repeated

    def _repeated_among(self, rows: np.ndarray, key_ids: np.ndarray) -> np.ndarray:
        """Compute the `repeated` mask for `rows`, which must include every run of their keys."""
        candidates = self.take(rows)
        doc_ids = candidates.places["doc_id"]
        width = self.text.shape[1]
        digits = to_radix_digits(candidates.text)
        present = candidates.present()
        # Deduplicate identical runs first, so a passage with many copies is sorted only once.
        indices = np.arange(len(rows))
        group_keys = (key_ids << 16) | candidates.places["windows"]
        canonical = find_first_prefix_match(digits, indices * width, group_keys, width)
        run_idx, shift = np.nonzero(present & (canonical == indices)[:, None])
        first = find_first_prefix_match(
            digits, run_idx * width + shift, key_ids[run_idx], self.window
        )
        repeated = np.zeros_like(present)
        repeated[run_idx, shift] = doc_ids[run_idx[first]] < doc_ids[run_idx]
        return np.where(
            (doc_ids[canonical] < doc_ids)[:, None], present, repeated[canonical]
        )

    def _contested(self) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and key ids of runs whose key spans documents, ordered by `doc_id`."""
        order = np.argsort(self.keys)
        is_key_start = run_start_mask(self.keys[order])
        key_ids = np.cumsum(is_key_start)
        doc_ids = self.places["doc_id"][order]
        is_shared = np.zeros(len(self) + 1, bool)
        is_shared[key_ids[run_start_mask(doc_ids) & ~is_key_start]] = True
        selected = np.flatnonzero(is_shared[key_ids])
        selected = selected[np.argsort(doc_ids[selected])]
        return order[selected], key_ids[selected]

    def spans(self, mask: np.ndarray) -> np.ndarray:
        """Return the byte ranges covered by consecutive windows selected in `mask`."""
        rows = np.flatnonzero(mask.any(axis=1))
        run_idx, edges = np.nonzero(np.diff(mask[rows], prepend=False, append=False))
        locations = self.places.take(rows[run_idx[::2]])
        spans = np.empty(len(locations), SPAN_DTYPE)
        spans["doc_id"], spans["variant"] = locations["doc_id"], locations["variant"]
        spans["start"] = locations["start"] + edges[::2]
        spans["end"] = locations["start"] + edges[1::2] + self.window - 1
        return spans

    def singles(self, mask: np.ndarray) -> Self:
        """Return each selected window as its own run, keyed by a hash of the full window."""
        run_idx, shift = np.nonzero(mask)
        locations = self.places.take(run_idx)
        locations["start"] += shift
        locations["windows"], locations["anchor"] = 1, FULL_WINDOW_ANCHOR
        starts = run_idx * self.text.shape[1] + shift
        return self._read(self.window, locations, self.text.ravel(), starts)

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress the locations (as byte planes, with delta-encoded ids) and the text."""
        locations = self.places.copy()
        locations["doc_id"][1:] = np.diff(locations["doc_id"])
        planes = (
            locations.view(np.uint8)
            .reshape(len(self), LOCATION_DTYPE.itemsize)
            .T.tobytes()
        )
        text = self.text[_non_padding_mask(self.window, locations)].tobytes()
        return compressor.compress(planes), compressor.compress(text)

    @classmethod
    def unpack(cls, packed: list[tuple[bytes, bytes]], window: int) -> Self:
        """Deserialise and concatenate one or more outputs of `pack`."""
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for planes, _ in packed:
            planes = np.frombuffer(decompress(planes), np.uint8).reshape(
                LOCATION_DTYPE.itemsize, -1
            )
            parts.append(planes.T.copy().ravel().view(LOCATION_DTYPE))
            parts[-1]["doc_id"] = np.cumsum(parts[-1]["doc_id"])
        text = np.zeros(
            (sum(map(len, parts)), window + max_windows_per_run(window) - 1), np.uint8
        )
        offset = 0
        for locations, (_, content) in zip(parts, packed):
            rows = text[offset : offset + len(locations)]
            offset = offset + len(locations)
            rows[_non_padding_mask(window, locations)] = np.frombuffer(
                decompress(content), np.uint8
            )
        return cls(window, np.concatenate(parts), text)


def _non_padding_mask(window: int, locations: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bytes in each row."""
    return (
        np.arange(1 - window, max_windows_per_run(window), dtype=np.int16)
        < locations["windows"][:, None]
    )


def _hash_substrings(digits_at, length: int) -> np.ndarray:
    """Hash substrings of `length` bytes; `digits_at(offset)` returns one radix digit for each."""
    hashes = 0x2545F4914F6CDD1D
    for offset in range(0, length, DIGIT_BYTES):
        digit = digits_at(offset) >> 8 * max(0, offset + DIGIT_BYTES - length)
        hashes = (hashes ^ hashes >> 29 ^ digit) * 0x9E3779B97F4A7C15
    return hashes


def _find_key_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return three rows holding each run's start window, exclusive end and anchor position."""
    anchor_len = anchor_length(window)
    max_windows = max_windows_per_run(window)
    runs = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _BLOCK_SIZE):
        digits = to_radix_digits(data[base : base + _BLOCK_SIZE + window - 1]).astype(
            np.uint64
        )
        count = len(digits) - anchor_len + 1
        hashes = _hash_substrings(
            lambda offset: digits[offset : offset + count], anchor_len
        )
        hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            count, dtype=np.uint64
        )
        hashes = _sliding_minimum(hashes, max_windows)
        is_start = run_start_mask(hashes >> _POSITION_BITS)
        is_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(hashes)]))] - base
        ] = True
        starts = np.flatnonzero(is_start)
        # Split long runs: in periodic text, a key can span more windows than fit in a row.
        n_rows = -(-np.diff(starts, append=len(hashes)) // max_windows)
        starts = starts[lengths_to_row_indices(n_rows)] + max_windows * concat_ranges(
            np.zeros_like(n_rows), n_rows
        )
        anchors = (hashes[starts] & (2**_POSITION_BITS - 1)).astype(np.int64)
        runs.append(
            base + np.stack([starts, np.append(starts[1:], len(hashes)), anchors])
        )
    return np.concatenate(runs, axis=1)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
