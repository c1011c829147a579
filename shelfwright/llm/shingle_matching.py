"""Executor-side near-duplicate detection: sketch texts, filter candidate pairs and verify them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfwright.llm.arrays import (
    binary_to_matrix,
    iter_groups,
    to_flat_bytes,
    lists_to_matrix,
    matrix_to_binary,
    matrix_to_lists,
    concat_ranges,
    run_start_mask,
    slices,
    align_batches_to_groups,
)
from shelfwright.llm.hyperminhash import (
    compute_band_keys,
    is_candidate_pair,
    compute_registers,
    rows_per_band,
)
from shelfwright.llm.memory import release_freed_memory
from shelfwright.llm.words import (
    CHUNK_BYTES,
    hash_shingles,
    extract_shingles,
    hash_words,
)

SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: binary, registers: binary, bands: array<long>>"
)
# A tile compares a slice of an LSH bucket's unmatched rows (probes) with a slice of all its members.
TILE_KEYS = ("bucket", "probe_slice", "member_slice")

_PAIR_BATCH_SIZE = 2**14
_SKETCHING_BYTES_PER_TEXT = 512


@dataclass(frozen=True)
class ShingleMatcher:
    """Matches texts whose `shingle_size`-word shingle sets have Jaccard similarity >= `threshold`."""

    shingle_size: int
    threshold: Fraction

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct per text. `digest` is a 128-bit hash of its shingle set."""
        estimated_bytes = np.diff(to_flat_bytes(texts)[1]) + _SKETCHING_BYTES_PER_TEXT
        sketches = [
            self._sketch(texts[part]) for part in slices(estimated_bytes, CHUNK_BYTES)
        ]
        release_freed_memory()
        return pa.concat_arrays(sketches)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        word_hashes, _, offsets = hash_words(texts)
        shingle_hashes, offsets = hash_shingles(word_hashes, offsets, self.shingle_size)
        registers = compute_registers(shingle_hashes, offsets)
        fields = {
            "n_shingles": np.diff(offsets),
            "digest": list(
                map(xxh3_128_digest, np.split(shingle_hashes, offsets[1:-1]))
            ),
            "registers": matrix_to_binary(registers),
            "bands": matrix_to_lists(
                compute_band_keys(registers, rows_per_band(float(self.threshold)))
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def link_pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs (`one`, `other`) and yield the component ids of those that match."""
        for batch in filter(len, batches):
            sides = [
                pa.RecordBatch.from_struct_array(batch[side])
                for side in ("one", "other")
            ]
            is_match = is_candidate_pair(
                float(self.threshold),
                *(binary_to_matrix(side["registers"], "<u2") for side in sides),
                *(np.asarray(side["n_shingles"]) for side in sides),
            )
            for row_index in np.flatnonzero(is_match):
                left, right = (self._shingles(side, row_index) for side in sides)
                is_match[row_index] = self._similar(
                    len(left & right), len(left) + len(right)
                )
            components = [side["component"] for side in sides]
            yield pa.record_batch(components, ["one", "other"]).filter(is_match)

    def screen_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Filter each tile to rows in a candidate pair; only their texts are needed to verify."""
        for tiles in align_batches_to_groups(batches, *TILE_KEYS):
            is_candidate = np.zeros(len(tiles), bool)
            for probes, members in self._likely_pairs(tiles):
                is_candidate[probes] = is_candidate[members] = True
            yield tiles.drop_columns(["n_shingles", "registers", "bands"]).filter(
                is_candidate
            )

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest over the matching components in each tile."""
        edges = [
            edge
            for tile in iter_groups(batches, *TILE_KEYS)
            for edge in self._forest(tile)
        ]
        left, right = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        yield pa.record_batch({"one": left, "other": right})

    def _forest(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        bitsets = _to_bitsets(
            self._shingles(tile, row_index) for row_index in range(len(tile))
        )
        sizes, components = (
            list(map(int.bit_count, bitsets)),
            tile["component"].to_pylist(),
        )
        for probes, members in self._likely_pairs(tile):
            for probe, member in zip(probes.tolist(), members.tolist()):
                left, right = components[probe], components[member]
                if left != right and self._similar(
                    (bitsets[probe] & bitsets[member]).bit_count(),
                    sizes[probe] + sizes[member],
                ):
                    components = [
                        right if component == left else component
                        for component in components
                    ]
                    yield left, right

    def _likely_pairs(self, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield (probe, member) row indices of cross-component pairs with high estimated similarity.

        A pair can share several buckets, so it is emitted only for the first to avoid duplicates.
        """
        components = np.asarray(tiles["component"])
        buckets = np.asarray(tiles["bucket"])
        sizes = np.asarray(tiles["n_shingles"])
        bands = lists_to_matrix(tiles["bands"])
        registers = binary_to_matrix(tiles["registers"], "<u2")
        for pairs in _iter_tile_pairs(tiles):
            left, right = pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            first_shared_band = bands[
                left, (bands[left] == bands[right]).argmax(axis=1)
            ]
            pairs = pairs[:, first_shared_band == buckets[left]]
            yield pairs[
                :,
                is_candidate_pair(
                    float(self.threshold), *registers[pairs], *sizes[pairs]
                ),
            ]

    def _shingles(self, batch: pa.RecordBatch, row_index: int) -> set[bytes]:
        return extract_shingles(
            batch["text"][row_index].as_buffer().to_pybytes(), self.shingle_size
        )

    def _similar(self, intersection_size: int, total_size: int) -> bool:
        union_size = total_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
            > 0
        )


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each tile's (probe, member) index pairs in batches. Members must precede probes."""
    is_tile_start = run_start_mask(*(np.asarray(tiles[key]) for key in TILE_KEYS))
    tile_ids = np.cumsum(is_tile_start) - 1
    is_probe = np.asarray(tiles["is_probe"])
    probes = np.flatnonzero(is_probe)
    tile_starts = np.flatnonzero(is_tile_start)[tile_ids[probes]]
    member_counts = np.bincount(tile_ids[~is_probe], minlength=tile_ids[-1] + 1)[
        tile_ids[probes]
    ]
    for part in slices(member_counts, _PAIR_BATCH_SIZE):
        yield np.stack(
            [
                np.repeat(probes[part], member_counts[part]),
                concat_ranges(tile_starts[part], member_counts[part]),
            ]
        )


def _to_bitsets(shingle_sets: Iterable[set[bytes]]) -> list[int]:
    """Encode sets as integer bitsets, with one bit per distinct shingle, for fast intersection."""
    bit_indices: dict[bytes, int] = {}
    bitsets = []
    for shingles in shingle_sets:
        bits = np.zeros(len(bit_indices) + len(shingles), bool)
        bits[
            [bit_indices.setdefault(shingle, len(bit_indices)) for shingle in shingles]
        ] = True
        bitsets.append(int.from_bytes(np.packbits(bits, bitorder="little"), "little"))
    return bitsets
