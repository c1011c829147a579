"""On-disk store for a tokenised corpus that can be read, sampled and searched in place.

`shards` contains one compressed Parquet file per shard of whole documents, holding the bit planes
and rank counts of its wavelet matrix plus the document ids and lengths. `manifest` is written last
and records each shard's offset in the global token stream. Both are written through Spark, so any
file system it supports will work.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    xxhash64,
)

from shelfwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slices,
)
from shelfwright.llm.frames import select_id_and_text, lean_writes
from shelfwright.llm.tokens import create_document_encoder
from shelfwright.llm.wavelet import WaveletMatrix
from shelfwright.operators.joins import broadcast_if_small

SHARD_TOKENS = 2**22

# Document ids, their concatenated token ids, and the offsets of the document boundaries.
_DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]
_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " planes binary, ranks binary"
)
_SHARD_WRITE_OPTIONS = {"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
# Shard ids hold the writer's partition id in the high bits, so they increase with `doc_id`.
_TASK_SHIFT = 32
# Positions are joined to shards by token-stream page; a page holds 2 ** _PAGE_SHIFT tokens.
_PAGE_SHIFT = 18


@dataclass(frozen=True)
class TokenStore:
    """Token store in the directory `path`. Positions are token offsets from the corpus start."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenise and store each `text`, followed by `end_id`, in ascending `doc_id` order.

        Every row is stored: null ids sort first, ties are broken by a hash of the text, and null
        text is stored as just `end_id`. Other columns are ignored. A document longer than
        `shard_tokens` gets its own shard. The directory must not already contain a store.
        """
        encoder = create_document_encoder(self.spark, tokenizer_path, end_id)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << _TASK_SHIFT
            shards = _group_into_shards(
                encoder.get().encode_batches(batches), shard_tokens
            )
            return starmap(_build_shard_row, enumerate(shards, first_shard_id))

        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            select_id_and_text(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        writer = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **_SHARD_WRITE_OPTIONS
        )
        with lean_writes(self.spark):
            writer.parquet(f"{self.path}/shards", compression="zstd")
        _compute_shard_offsets(self._shards()).write.parquet(f"{self.path}/manifest")
        return self

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, matrix in _deserialise_shards(batches):
                offsets = lengths_to_offsets(shard["doc_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(matrix.all_ids().astype("<u4"), offsets),
                    }
                )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._located_shards().mapInArrow(decode_documents, schema)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count `occurrences` per `token_id` using only rank queries; an empty store gives no rows."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, matrix in _deserialise_shards(batches):
                yield pa.record_batch(
                    {"token_id": unique_ids, "count": matrix.count(unique_ids)}
                )

        shard_counts = self._shards().mapInArrow(
            count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, matrix in _deserialise_shards(batches):
                positions = matrix.occurrences(token_id)
                starts = lengths_to_offsets(shard["doc_tokens"])
                doc_idx = np.searchsorted(starts, positions, "right") - 1
                yield pa.record_batch(
                    {
                        "position": shard["first_token"] + positions,
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(doc_idx),
                        "offset": positions - starts[doc_idx],
                    }
                )

        return self._located_shards().mapInArrow(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct `position`, skipping null or out-of-range ones."""

        def look_up_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, matrix in _deserialise_shards(batches):
                requested_positions = np.array(shard["asked"], np.int64)
                token_ids = matrix.access(requested_positions - shard["first_token"])
                yield pa.record_batch(
                    {"position": requested_positions, "token_id": token_ids}
                )

        first = col("first_token")
        last = col("first_token") + col("n_tokens") - 1
        pages = sequence(shiftright(first, _PAGE_SHIFT), shiftright(last, _PAGE_SHIFT))
        positions_by_shard = (
            positions.select(
                "position", shiftright("position", _PAGE_SHIFT).alias("page")
            )
            .distinct()
            .join(self._manifest().withColumn("page", explode(pages)), "page")
            .filter(col("position").between(first, last))
            .groupBy("shard", "first_token")
            .agg(collect_list("position").alias("asked"))
        )
        shards = self._shards().join(positions_by_shard, "shard")
        return shards.mapInArrow(look_up_tokens, "position long, token_id long")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _manifest(self) -> DataFrame:
        reader = self.spark.read.schema("shard long, first_token long, n_tokens long")
        return reader.parquet(f"{self.path}/manifest")

    def _located_shards(self) -> DataFrame:
        offsets = self._manifest().drop("n_tokens")
        return self._shards().join(
            broadcast_if_small(offsets, offsets.count()), "shard"
        )


def _group_into_shards(
    batches: Iterable[_DocumentBatch], max_tokens: int
) -> Iterator[list[_DocumentBatch]]:
    """Group consecutive documents into shards of up to `max_tokens`, across batch boundaries."""
    buffer, n_tokens = [], 0
    for doc_ids, token_ids, offsets in batches:
        for part in slices(np.diff(offsets), max_tokens // 8):
            bounds = offsets[part.start : part.stop + 1]
            part_tokens = token_ids[bounds[0] : bounds[-1]]
            if buffer and n_tokens + len(part_tokens) > max_tokens:
                yield buffer
                buffer, n_tokens = [], 0
            buffer.append((doc_ids[part], part_tokens, bounds))
            n_tokens += len(part_tokens)
    if buffer:
        yield buffer


def _build_shard_row(number: int, parts: list[_DocumentBatch]) -> pa.RecordBatch:
    doc_ids, token_ids, offsets = zip(*parts)
    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    lengths = np.concatenate(list(map(np.diff, offsets)))
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "shard": [number],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), list_offsets),
            "doc_tokens": to_list_array(lengths, list_offsets),
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )


def _deserialise_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            matrix = WaveletMatrix.from_bytes(
                shard["n_tokens"], shard["planes"], shard["ranks"]
            )
            yield shard, matrix


def _compute_shard_offsets(shards: DataFrame) -> DataFrame:
    """Compute each shard's starting token offset with a two-level prefix sum.

    Only one row per writer task passes through the unpartitioned window.
    """
    sizes = shards.select(
        "shard", "n_tokens", shiftright("shard", _TASK_SHIFT).alias("task")
    )
    task_totals = sizes.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("shard"))
    first_token = col("before_task") + running_total - col("n_tokens")
    joined = sizes.join(task_totals.withColumn("before_task", task_offset), "task")
    return joined.select("shard", first_token.alias("first_token"), "n_tokens")
