"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored as a compact float.

The top bits of a hash select its bucket. Each bucket has a 16-bit register that encodes its minimum
hash as the position of the leading one bit and the bits after it. An empty bucket's register is 0.
"""

import numpy as np

from shelfwright.llm.arrays import splitmix64, lengths_to_row_indices, run_start_mask

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 2**BUCKET_BITS

# Probability that a pair exactly at the threshold shares no band; it drops sharply above it.
MAX_FALSE_NEGATIVE_RATE = 1e-4
# Pairs estimated up to this many standard errors below the threshold are still verified.
_MARGIN = 5
_FRACTION_BITS = 53


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashes. Each set must be sorted ascending."""
    row_indices = lengths_to_row_indices(np.diff(offsets))
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int16)
    min_indices = np.flatnonzero(run_start_mask(row_indices, buckets))
    fraction = (hashes[min_indices] << BUCKET_BITS) >> (64 - _FRACTION_BITS)
    significand, exponent = np.frexp((fraction | 1).astype(float))
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = np.zeros((len(offsets) - 1, BUCKETS), "<u2")
    leading_one = _FRACTION_BITS + 1 - exponent
    registers[row_indices[min_indices], buckets[min_indices]] = (
        leading_one << MANTISSA_BITS
    ) | mantissa
    return registers


def rows_per_band(threshold: float) -> int:
    """Return the largest band size (fewest false positives) within `MAX_FALSE_NEGATIVE_RATE`."""
    band_sizes = range(1, BUCKETS // 8 + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - threshold**n) ** (BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing every band's registers with the band index."""
    n_bands = BUCKETS // band_size
    values = _densify_registers(registers)[:, : n_bands * band_size].reshape(
        len(registers), band_size, n_bands
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) << 32
    for row in range(band_size):
        keys = splitmix64(keys ^ values[:, row])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and non-empty bucket count."""
    n_occupied = np.maximum(np.count_nonzero(left | right, axis=1), 1)
    n_matching = np.count_nonzero((left == right) & (left != 0), axis=1)
    collision_rate = expected_collisions(left_sizes, right_sizes) / n_occupied
    return (n_matching / n_occupied - collision_rate) / (1 - collision_rate), n_occupied


def is_candidate_pair(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose sketches and set sizes warrant exact verification."""
    estimate, n_occupied = estimate_jaccard(left, right, left_sizes, right_sizes)
    # Allow one extra bucket of error, since errors for small sets are far from normally distributed.
    tolerance = (
        _MARGIN * np.sqrt(threshold * (1 - threshold) / n_occupied) + 1 / n_occupied
    )
    sizes_compatible = np.minimum(left_sizes, right_sizes) + 1 > threshold * np.maximum(
        left_sizes, right_sizes
    )
    return sizes_compatible & (estimate + tolerance >= threshold)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponential, with rate set size / `BUCKETS`. Two minima
    collide if they fall in the same mantissa interval, whose width halves with each leading zero.
    """
    left_rate = left_sizes[:, None] / BUCKETS
    right_rate = right_sizes[:, None] / BUCKETS
    edges = 0.5 ** np.arange(33)
    overlap = (
        left_rate
        * right_rate
        / np.maximum(left_rate + right_rate, 1e-9)
        * np.diff(np.exp(-(left_rate + right_rate) * edges))
    )
    return BUCKETS * overlap @ (edges[1:] / 2**MANTISSA_BITS)


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Each bucket probes the others in its own fixed random order (Shrivastava, 2017), so short texts
    match in a bucket as often as long ones, without spurious matches on empty buckets.
    """
    probe_ids = np.arange(BUCKETS**2, dtype=np.uint64)
    probes = np.argsort(splitmix64(probe_ids + 1).reshape(BUCKETS, BUCKETS), axis=0)
    tags = np.arange(BUCKETS, dtype=np.uint32) << 16
    tagged = np.where(registers, registers | tags, 0).ravel()
    densified = tagged.copy()
    empty_indices = np.flatnonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe in probes:
        buckets = empty_indices & (BUCKETS - 1)
        densified[empty_indices] = probed_values = tagged[
            empty_indices - buckets + probe[buckets]
        ]
        empty_indices = empty_indices.compress(probed_values == 0)
    return densified.reshape(registers.shape)
