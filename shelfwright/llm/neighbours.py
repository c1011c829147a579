"""Approximate nearest neighbour search with one-bit quantisation (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalised and randomly rotated. Its code is the resulting sign bits plus
two scalars: its norm and its alignment with the signs. These give an estimate of its inner product
with a query, with a known error bound, and exact distances are computed only for vectors that could
be among the nearest within that bound. Query blocks are paired with index blocks, so neither side
is broadcast or has to fit in a single task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from shelfwright.llm.arrays import (
    binary_to_matrix,
    iter_groups,
    lists_to_matrix,
    matrix_to_binary,
)
from shelfwright.llm.frames import (
    explode_slices,
    repartition_and_sort,
    extend_schema,
    get_shuffle_partitions,
    hash_to_slice,
)
from shelfwright.llm.vectors import l2_norms, random_rotation, filter_valid_vectors
from shelfwright.runtime.scratch import checkpoint_to_parquet

# Approximate minimum and maximum total number of vector components in an index or query block.
BLOCK_VALUES = 2**19, 2**22
# Error bound in standard deviations; one estimate in 740 is too low by more than this.
CONFIDENCE_MULTIPLIER = 3.0

_TILE_KEYS = ("dimensions", "query_block", "index_block")
_TILES_PER_PARTITION = 4
_ESTIMATE_BATCH_SIZE = 2**19
# Rows with fewer dimensions still use about as much memory as a row of this width.
_MIN_WIDTH = 16
_CENTERS_SCHEMA = (
    "dimensions int, size long, center array<double>, seed long, first_draw double"
)


@dataclass(frozen=True)
class OneBitIndex:
    """RaBitQ index. `codes` has one row per vector; `centers` and `sizes` are keyed by dimension."""

    codes: DataFrame
    centers: dict[int, np.ndarray]
    sizes: dict[int, int]
    seed: int

    @classmethod
    def build(cls, embeddings: DataFrame, seed: int = 0) -> Self:
        """Build an index from the `vec_id` and `embedding` columns; other columns are ignored.

        A row is skipped if its id is null, or its vector is null, all zeros or has a null or
        non-finite component. Duplicate rows are all indexed and can each appear in results.
        """
        vectors = filter_valid_vectors(embeddings)
        components = vectors.select("dimensions", posexplode("embedding"))
        means = (
            components.groupBy("dimensions", "pos")
            .agg(avg("col"), F.count("*"))
            .collect()
        )
        sizes = {dimensions: count for dimensions, _, _, count in means}
        centers = {dimensions: np.zeros(dimensions) for dimensions in sizes}
        for dimensions, position, mean, _ in means:
            centers[dimensions][position] = mean

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_transform = _make_transform_lookup(centers, seed)
            for batch in batches:
                dimensions = np.asarray(batch["dimensions"])
                for dim in np.unique(dimensions):
                    yield _append_codes(
                        batch.filter(dimensions == dim), get_transform(dim)
                    )

        schema = extend_schema(vectors, "bits binary, length double, alignment double")
        return cls(
            checkpoint_to_parquet(vectors.mapInArrow(encode, schema)),
            centers,
            sizes,
            seed,
        )

    def save(self, path: str) -> None:
        """Save to a directory that must not already contain an index. `centers` is written last."""
        self.codes.write.parquet(f"{path}/codes")
        centers = [
            (
                dimensions,
                self.sizes[dimensions],
                center.tolist(),
                self.seed,
                _rng_fingerprint(self.seed),
            )
            for dimensions, center in self.centers.items()
        ]
        self.codes.sparkSession.createDataFrame(centers, _CENTERS_SCHEMA).write.parquet(
            f"{path}/centers"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved index. Rotations are regenerated from its seed, so RNG output must match."""
        rows = spark.read.schema(_CENTERS_SCHEMA).parquet(f"{path}/centers").collect()
        if any(row.first_draw != _rng_fingerprint(row.seed) for row in rows):
            raise ValueError(
                f"{path} was built with other random numbers; build it again"
            )
        return cls(
            spark.read.parquet(f"{path}/codes"),
            {row.dimensions: np.array(row.center) for row in rows},
            {row.dimensions: row.size for row in rows},
            rows[0].seed if rows else 0,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_self: bool = True,
        confidence: float = CONFIDENCE_MULTIPLIER,
        block_values: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact Euclidean distance in double precision, with ties broken by smallest
        id. Queries follow the same schema and validation rules as in `build`; for duplicate ids,
        the smallest vector is used. Only vectors of the query's dimension are candidates, and
        `exclude_self` excludes those with its id. By default, blocks are sized by `block_size`.
        """
        centers, seed = self.centers, self.seed
        queries = filter_valid_vectors(queries).groupBy("vec_id")
        queries = filter_valid_vectors(
            queries.agg(F.min("embedding").alias("embedding"))
        )
        queries = checkpoint_to_parquet(
            queries.filter(col("dimensions").isin(list(self.sizes)))
        )
        n_queries = queries.count()
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        block_values = block_values or block_size(self.sizes, n_queries, n_partitions)

        def count_blocks(n_rows: Column) -> Column:
            width = greatest("dimensions", lit(_MIN_WIDTH))
            return ceil(n_rows.cast("double") * width / block_values)

        def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_transform = _make_transform_lookup(centers, seed)
            for tile in iter_groups(batches, *_TILE_KEYS):
                query_batch = tile.filter(tile["bits"].is_null())
                index_batch = tile.drop_null()
                if len(query_batch) and len(index_batch):
                    block = _IndexBlock(
                        index_batch,
                        get_transform(tile["dimensions"][0].as_py()),
                        confidence,
                    )
                    yield from block.nearest(query_batch, k, exclude_self)

        size_exprs = [
            when(col("dimensions") == dim, n_rows) for dim, n_rows in self.sizes.items()
        ]
        n_query_blocks = count_blocks(lit(n_queries))
        n_index_blocks = count_blocks(coalesce(*size_exprs, lit(0)))
        # The row index within a file distinguishes duplicate rows and is stable across reads.
        row_key = struct("vec_id", "_metadata.row_index")
        index_df = self.codes.withColumn(
            "index_block", hash_to_slice(row_key, n_index_blocks)
        )
        index_df = index_df.filter(n_query_blocks > 0).withColumn(
            "query_block", explode_slices(n_query_blocks)
        )
        query_df = queries.withColumn(
            "query_block", hash_to_slice("vec_id", n_query_blocks)
        )
        query_df = query_df.withColumn("index_block", explode_slices(n_index_blocks))
        tiles = repartition_and_sort(
            index_df.unionByName(query_df, allowMissingColumns=True), _TILE_KEYS
        )
        candidates = tiles.mapInArrow(
            search_tiles, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(col("rank") <= k)


def block_size(sizes: dict[int, int], n_queries: int, n_partitions: int) -> int:
    """Return the largest block size, in vector components, that gives each partition a few tiles.

    Each side is replicated once per block of the other, so larger blocks reduce shuffle volume.
    """
    n_value_pairs = sum(
        n_rows * n_queries * dimensions**2 for dimensions, n_rows in sizes.items()
    )
    min_values, max_values = BLOCK_VALUES
    return min(
        max(
            math.isqrt(n_value_pairs // (_TILES_PER_PARTITION * n_partitions)),
            min_values,
        ),
        max_values,
    )


def _rng_fingerprint(seed: int) -> float:
    return float(np.random.default_rng(seed).standard_normal())


@dataclass(frozen=True)
class _VectorTransform:
    """The centroid and rotation matrix for vectors of a given dimension."""

    center: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centred, rotated unit vectors (zero at the centroid) and centroid distances."""
        centred = vectors - self.center
        norms = l2_norms(centred)
        return centred / np.where(norms > 0, norms, 1)[:, None] @ self.rotation, norms


def _make_transform_lookup(
    centers: dict[int, np.ndarray], seed: int
) -> Callable[[int], _VectorTransform]:
    return cache(
        lambda dimensions: _VectorTransform(
            centers[dimensions], random_rotation(dimensions, seed)
        )
    )


def _append_codes(batch: pa.RecordBatch, transform: _VectorTransform) -> pa.RecordBatch:
    directions, norms = transform.directions(lists_to_matrix(batch["embedding"]))
    alignment = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
    batch = batch.append_column(
        "bits", matrix_to_binary(np.packbits(directions > 0, axis=1))
    )
    batch = batch.append_column("length", pa.array(norms))
    return batch.append_column(
        "alignment", pa.array(np.where(alignment > 0, alignment, 1))
    )


class _IndexBlock:
    """An index block decoded in memory for searching."""

    def __init__(
        self, batch: pa.RecordBatch, transform: _VectorTransform, confidence: float
    ):
        self._frame = transform
        self._ids = np.asarray(batch["vec_id"])
        self._lengths = np.asarray(batch["length"])
        self._vectors = lists_to_matrix(batch["embedding"])
        dimensions = self._vectors.shape[1]
        alignment = np.asarray(batch["alignment"])
        bits = np.unpackbits(
            binary_to_matrix(batch["bits"], np.uint8), axis=1, count=dimensions
        )
        self._codes = (2.0 * bits - 1) / (np.sqrt(dimensions) * alignment[:, None])
        variance = np.maximum(alignment**-2 - 1, 0) / max(dimensions - 1, 1)
        self._errors = confidence * np.sqrt(variance)

    def nearest(
        self, query_batch: pa.RecordBatch, k: int, exclude_self: bool
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _ESTIMATE_BATCH_SIZE // len(self._ids))
        for start in range(0, len(query_batch), chunk_size):
            query_ids = np.asarray(query_batch["vec_id"][start : start + chunk_size])
            queries = lists_to_matrix(
                query_batch["embedding"][start : start + chunk_size]
            ).astype(float)
            candidate_mask = (query_ids[:, None] != self._ids) | (not exclude_self)
            rerank_args = zip(
                queries,
                self._lower_bounds(queries),
                map(np.flatnonzero, candidate_mask),
            )
            indices, scores = zip(*(self._rerank(*args, k) for args in rerank_args))
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, list(map(len, indices))),
                    "vec_id": self._ids[np.concatenate(indices)],
                    "score": np.concatenate(scores),
                }
            )

    def _lower_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Estimate a lower bound on each query-to-vector distance using only the codes."""
        directions, norms = self._frame.directions(queries)
        max_cosines = directions @ self._codes.T + self._errors
        # Scale down slightly so that floating-point rounding can't prune a tie.
        squared_norms = (norms[:, None] ** 2 + self._lengths**2) * (1 - 1e-12)
        return np.sqrt(
            np.maximum(
                squared_norms - 2 * np.outer(norms, self._lengths) * max_cosines, 0
            )
        )

    def _rerank(
        self, query: np.ndarray, bounds: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` by exact distance, pruning rows that can't beat a shortlist's k-th."""
        if len(indices) > 4 * k:
            shortlist = indices[np.argpartition(bounds[indices], 4 * k)[: 4 * k]]
            kth_distance = np.sort(l2_norms(self._vectors[shortlist] - query))[k - 1]
            bounds[shortlist] = 0
            indices = indices[bounds[indices] <= kth_distance]
        distances = l2_norms(self._vectors[indices] - query)
        top_k = np.lexsort((self._ids[indices], distances))[:k]
        return indices[top_k], distances[top_k]
