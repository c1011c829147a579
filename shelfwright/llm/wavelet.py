"""Wavelet matrix (Claude and Navarro, 2012) for storing a shard's token ids.

Bit plane k holds bit k of every id, most significant first. Between planes the ids are stably
partitioned by that bit, so rank maps a position to the next level and select maps it back.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Store one cumulative popcount per 512-bit block.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_PARTITION_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids stored as bit planes with a rank index.

    `planes` has shape (levels, blocks, words). For each level, `ranks` holds the number of set bits
    before each block, followed by the total.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        num_levels = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros(
            (num_levels, _num_blocks(len(ids)) * _BLOCK_BITS // 8), np.uint8
        )
        ids = ids.astype(np.min_scalar_type(2**num_levels - 1))
        for shift, plane in zip(reversed(range(num_levels)), planes):
            bits = (ids & 2**shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            ids = np.concatenate(
                [ids[chunk].take(indices) for chunk, indices in _partition_by_bit(bits)]
            )
        planes = planes.view("<u8").reshape(num_levels, -1, _WORDS_PER_BLOCK)
        ranks = np.pad(
            np.bitwise_count(planes).sum(axis=2).cumsum(axis=1), ((0, 0), (1, 0))
        )
        return cls(len(ids), planes, ranks.astype("<u4"))

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> Self:
        num_blocks = _num_blocks(length)
        return cls(
            length,
            np.frombuffer(planes, "<u8").reshape(-1, num_blocks, _WORDS_PER_BLOCK),
            np.frombuffer(ranks, "<u4").reshape(-1, num_blocks + 1),
        )

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each partition, starting from the last plane."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            plane = self.planes[level].view(np.uint8)
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            partitioned, ids = ids, np.empty_like(ids)
            partitioned[self._zeros(level) :] |= 2**shift
            for chunk, indices in _partition_by_bit(bits):
                ids[chunk][indices], partitioned = (
                    partitioned[: len(indices)],
                    partitioned[len(indices) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (plane.view(np.uint8).ravel()[positions // 8] >> (positions % 8)) & 1
            ids = 2 * ids + bits
            positions = self._down(level, positions, bits)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        start, stop = self._bottom_range(ids)
        return stop - start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        (start,), (stop,) = self._bottom_range(np.array([token_id]))
        positions = np.arange(start, stop)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = (token_id >> shift) & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _bottom_range(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the contiguous range that each id occupies after the last partition."""
        num_levels = len(self.planes)
        start = np.zeros(len(ids), np.int64)
        stop = np.where(ids >> num_levels, 0, self.length)
        for level, shift in enumerate(reversed(range(num_levels))):
            bits = (ids >> shift) & 1
            start = self._down(level, start, bits)
            stop = self._down(level, stop, bits)
        return start, stop

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _down(self, level: int, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        bits_to_drop = 64 - (
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK)
        ).clip(0, 64)
        prefix_bits = self.planes[level, block] << bits_to_drop.astype(np.uint64)
        return self.ranks[level, block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self.ranks[level].astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.planes[level, block] if bit else ~self.planes[level, block]
        ranks = ranks - block_ranks[block]
        popcounts = np.bitwise_count(words)
        skip_mask = popcounts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
        ranks -= (popcounts * skip_mask).sum(axis=1, dtype=np.int64)
        word_index = skip_mask.sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        positions = block * _BLOCK_BITS + 64 * word_index
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & (2**half_width - 1))
            in_upper_half = lower_count <= ranks
            word = np.where(in_upper_half, word >> half_width, word)
            ranks = ranks - in_upper_half * lower_count
            positions = positions + in_upper_half * half_width
        return positions


def _partition_by_bit(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield CPU-cache-sized slices and the indices within them, first of zeros and then of ones."""
    for mask in (~bits, bits):
        for start in range(0, len(bits), _PARTITION_CHUNK_SIZE):
            chunk = slice(start, start + _PARTITION_CHUNK_SIZE)
            yield chunk, mask[chunk].nonzero()[0]


def _num_blocks(length: int) -> int:
    return length // _BLOCK_BITS + 1
