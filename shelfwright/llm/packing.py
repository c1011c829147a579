"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Packing is global rather than per partition: the
plan is computed from the histogram of piece lengths, and each piece is assigned a slot in the plan
by its rank among pieces of the same length.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    repeat,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfwright.llm.arrays import (
    to_binary_array,
    concat_ranges,
    lengths_to_row_indices,
)
from shelfwright.llm.best_fit import Placement, best_fit_decreasing
from shelfwright.llm.frames import select_id_and_text, lean_writes, hash_to_slice
from shelfwright.llm.tokens import create_document_encoder
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.runtime.scratch import checkpoint_to_parquet

# Approximate maximum size of the salt buckets used to rank pieces of the same length.
PIECES_PER_SALT_BUCKET = 100_000
_MIN_SALT_BUCKETS = 4096


def pack_documents(
    documents_df: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign each piece a `sequence_id` and `offset`."""
    return pack_pieces(
        split_into_pieces(documents_df, tokenizer_path, capacity, eos_id), capacity
    )


def split_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into full pieces plus any remainder.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `ids`
    (little-endian 32-bit integers). Other input columns are ignored. Every row is treated as a
    document, even if its id is null or duplicated. A null text is encoded as just `eos_id`.
    """
    encoder = create_document_encoder(documents_df.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encoder.get().encode_batches(batches):
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = lengths_to_row_indices(piece_counts)
            starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(ids.astype("<u4"), piece_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(documents_df).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`. Its `length` must be from 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The result doesn't depend
    on how the input is partitioned: pieces of equal length are ordered by a hash of their row.
    """
    keyed_df = pieces_df.select(
        "length", xxhash64("*").alias("tie_break"), struct("*").alias("piece")
    )
    with lean_writes(pieces_df.sparkSession):
        keyed_df = checkpoint_to_parquet(keyed_df)
    length_counts = dict(
        keyed_df.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = list(best_fit_decreasing(length_counts, capacity))
    plan_df = broadcast_if_small(
        _table(keyed_df, placements, Placement._fields), len(placements)
    )
    slot = col("rank") - col("first_rank")
    assigned_df = (
        _rank_within_length(keyed_df, length_counts)
        .join(plan_df, "length")
        .filter((slot >= 0) & (slot < plan_df.pieces))
    )
    sequence_id = col("first_window") + floor(slot / col("per_window"))
    offset = col("first_offset") + slot % col("per_window") * col("length")
    piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def build_training_sequences(
    packed_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, in which case they
    can be batched as is with sequences of the same length.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), parts.alias("parts")
    )
    n_tokens = col("n")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        concat(concatenated_ids, padding).alias("ids"),
    )


def _rank_within_length(df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, salting frequent lengths to avoid skew."""
    bucket_size = min(
        PIECES_PER_SALT_BUCKET, 1 + sum(length_counts.values()) // _MIN_SALT_BUCKETS
    )
    buckets_per_length = [
        (length, math.ceil(count / bucket_size))
        for length, count in length_counts.items()
    ]
    df = df.join(
        broadcast(_table(df, buckets_per_length, ("length", "lanes"))), "length"
    )
    df = df.withColumn("lane", hash_to_slice("tie_break", col("lanes")))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets_df = df.groupBy("length", "lane").count()
    offsets_df = offsets_df.select(
        "length", "lane", (running_count - col("count")).alias("before")
    )
    offsets_df = broadcast_if_small(
        offsets_df, sum(count for _, count in buckets_per_length)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("tie_break")
    )
    return df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )


def _table(
    df: DataFrame, rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T.copy()
    return df.sparkSession.createDataFrame(pa.table(dict(zip(column_names, columns))))
