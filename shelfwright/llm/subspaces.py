"""Executor-side steps of the subspace join: assign vectors to grid cells and range-join each cell.

Unit vectors with cosine similarity t have squared distance 2 - 2t. This is a sum over coordinate
blocks, so at least one block contributes no more than its proportional share. A random rotation
balances the blocks. Rotated coordinates are quantised to integers, with the distance budget widened
to compensate, so all tasks compute identical block distances and agree on which task owns a pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from shelfwright.llm.arrays import (
    binary_to_matrix,
    iter_groups,
    lists_to_matrix,
    matrix_to_binary,
    concat_ranges,
    lengths_to_row_indices,
)
from shelfwright.llm.components import union_roots
from shelfwright.llm.vectors import l2_norms, random_rotation

# A tile joins a slice of a cell's probes with a slice of its home vectors (those inside the cell).
CELL_KEYS = ("space", "block", "cell")
TILE_KEYS = (*CELL_KEYS, "probe_slice", "home_slice")

_QUANTISATION_SCALE = 2**14
_ASSIGNMENT_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 64
_VALUE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class SubspaceJoin:
    """Finds pairs with cosine similarity >= `threshold`, in blocks of about `block_size` axes."""

    threshold: float
    block_size: int
    seed: int

    def blocks(self, dimensions: int) -> list[tuple[slice, float]]:
        """Return each block's coordinate slice and squared-distance budget."""
        total_budget = 2 - 2 * self.threshold
        block_axes = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / self.block_size)
        )
        radius = _QUANTISATION_SCALE * math.sqrt(total_budget / dimensions) + 1.01
        return [
            (slice(axes[0], axes[-1] + 1), len(axes) * radius**2) for axes in block_axes
        ]

    def rotate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a `rotated` column with each row's normalised, rotated and quantised vector."""
        get_rotation = cache(lambda dimensions: random_rotation(dimensions, self.seed))
        for batch in batches:
            dimensions = np.asarray(batch["dimensions"])
            for size in np.unique(dimensions):
                rows = batch.filter(dimensions == size)
                vectors = _vectors(rows)
                rotated = vectors / l2_norms(vectors)[:, None] @ get_rotation(size)
                quantised = np.rint(_QUANTISATION_SCALE * rotated).astype("<i2")
                yield rows.append_column("rotated", matrix_to_binary(quantised))

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block, assign each row to its home cell and every higher-numbered cell in range."""
        for batch in batches:
            grids = np.column_stack([batch["dimensions"], batch["depth"]])
            for dimensions, depth in np.unique(grids, axis=0).tolist():
                group = batch.filter((grids == (dimensions, depth)).all(axis=1))
                for start in range(0, len(group), _ASSIGNMENT_BATCH_SIZE):
                    yield from self._place(
                        group.slice(start, _ASSIGNMENT_BATCH_SIZE), dimensions, depth
                    )

    def _place(
        self, rows: pa.RecordBatch, dimensions: int, depth: int
    ) -> Iterator[pa.RecordBatch]:
        points = binary_to_matrix(rows["rotated"], "<i2").astype(float)
        for block, (axes, budget) in enumerate(self.blocks(dimensions)):
            row_idx, cell, home_cell = _find_candidate_cells(
                points[:, axes], budget, depth, dimensions
            )
            selected = np.flatnonzero(cell >= home_cell)
            for chunk in np.array_split(
                selected, 1 + len(selected) * dimensions // _VALUE_BATCH_SIZE
            ):
                assigned = rows.take(row_idx[chunk])
                assigned = assigned.append_column(
                    "block", pa.array(np.full(len(chunk), block))
                )
                assigned = assigned.append_column("cell", pa.array(cell[chunk]))
                yield assigned.append_column(
                    "at_home", pa.array(cell[chunk] == home_cell[chunk])
                )

    def join_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the link count and tile-local component root of each matched row in each tile."""
        for tile in iter_groups(batches, *TILE_KEYS):
            copies = np.asarray(tile["copies"])
            nodes = np.asarray(tile["node"])
            links = np.zeros(len(tile), np.int64)
            roots = np.arange(len(tile))
            for left, right in self._similar_pairs(tile):
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                union_roots(roots, left, right)
            result = tile.select(["node", "variant"]).append_column(
                "links", pa.array(links)
            )
            yield result.append_column("root", pa.array(nodes[roots])).filter(links > 0)

    def _similar_pairs(self, tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield candidate pairs whose original vectors meet the cosine similarity threshold."""
        vectors = _vectors(tile)
        norms = l2_norms(vectors)
        batch_size = max(1, _VALUE_BATCH_SIZE // vectors.shape[1])
        for candidates in self._candidates(tile):
            for start in range(0, candidates.shape[1], batch_size):
                left, right = pairs = candidates[:, start : start + batch_size]
                dot_products = (vectors[left] * vectors[right]).sum(axis=1)
                yield pairs[
                    :, dot_products / (norms[left] * norms[right]) >= self.threshold
                ]

    def _candidates(self, tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield row pairs that are within budget in this block but not in any earlier block."""
        points = binary_to_matrix(tile["rotated"], "<i2").astype(float)
        *earlier_blocks, (axes, budget) = self.blocks(points.shape[1])[
            : tile["block"][0].as_py() + 1
        ]
        is_probe = np.asarray(tile["is_probe"])
        in_home_cell = np.asarray(tile["at_home"])
        # Home vectors produce mirrored pairs and self-pairs, so rank the rows to filter those out.
        row_keys = np.column_stack([tile["node"], tile["variant"]])
        ranks = np.unique(row_keys, axis=0, return_inverse=True)[1]
        for pairs in _range_join(points[:, axes], is_probe, budget):
            pairs = pairs[
                :, ~in_home_cell[pairs[0]] | (ranks[pairs[0]] < ranks[pairs[1]])
            ]
            for earlier_axes, earlier_budget in earlier_blocks:
                deltas = points[pairs[0], earlier_axes] - points[pairs[1], earlier_axes]
                pairs = pairs[:, np.einsum("ij,ij->i", deltas, deltas) > earlier_budget]
            yield pairs


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as doubles, scaled by a power of two so squaring cannot overflow."""
    vectors = lists_to_matrix(rows["embedding"]).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidate_cells(
    points: np.ndarray, budget: float, depth: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row index, candidate cell within `budget`, and home cell.

    The grid has up to 2 ** `depth` cells, with boundaries at quantiles of a rotated coordinate.
    """
    row_idx = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    cell = np.zeros_like(row_idx)
    home_cell = np.zeros_like(row_idx)
    quantile = NormalDist(0, _QUANTISATION_SCALE / math.sqrt(dimensions)).inv_cdf
    for axis, values in enumerate(points.T[:depth]):
        n_bins = 2 ** min(7, len(range(axis, depth, points.shape[1])))
        splits = np.array([round(quantile(i / n_bins)) + 0.5 for i in range(1, n_bins)])
        home_cell = home_cell * n_bins + np.searchsorted(splits, values)
        radius = np.sqrt(np.maximum(budget - sq_dist, 0))
        first_bin = np.searchsorted(splits, values[row_idx] - radius)
        count = np.searchsorted(splits, values[row_idx] + radius) - first_bin + 1
        bin_idx = concat_ranges(first_bin, count)
        parent = lengths_to_row_indices(count)
        row_idx = row_idx[parent]
        bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
        gap = values[row_idx] - values[row_idx].clip(
            bin_edges[bin_idx], bin_edges[bin_idx + 1]
        )
        cell = cell[parent] * n_bins + bin_idx
        sq_dist = sq_dist[parent] + gap**2
    return row_idx, cell, home_cell[row_idx]


def _range_join(
    points: np.ndarray, is_probe: np.ndarray, budget: float
) -> Iterator[np.ndarray]:
    """Yield (probe, non-probe) row pairs within `budget` by sweeping along the last axis."""
    sweep_coords = points[:, -1]
    sq_norms = (points * points).sum(axis=1)
    order = np.argsort(sweep_coords)
    probes = order[is_probe[order]]
    targets = order[~is_probe[order]]
    target_points = points[targets]
    radius = math.sqrt(budget) + 1
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
        bounds = (
            sweep_coords[probe_batch[0]] - radius,
            sweep_coords[probe_batch[-1]] + radius,
        )
        target_slice = slice(*np.searchsorted(target_points[:, -1], bounds))
        distances = -2 * points[probe_batch] @ target_points[target_slice].T
        distances += sq_norms[targets[target_slice]]
        in_range = distances <= (math.floor(budget) - sq_norms[probe_batch])[:, None]
        probe_idx, target_idx = np.divmod(
            np.flatnonzero(in_range), max(1, in_range.shape[1])
        )
        yield np.stack([probe_batch[probe_idx], targets[target_slice][target_idx]])
