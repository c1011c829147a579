"""SentencePiece encoding and decoding that distributes very large documents across the cluster.

A text that fits in one chunk is encoded in the task that reads it. Longer texts use a max-plus
scan: the chunks are distributed and each yields a transfer matrix (see `piece_model`), only these
small matrices are combined to resolve the state at every boundary, and each chunk is then traced
back independently.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_list,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwright.llm.arrays import (
    iter_groups,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from shelfwright.llm.frames import WorkerSingleton, repartition_and_sort, lean_writes
from shelfwright.llm.max_plus import find_best_path
from shelfwright.llm.piece_model import PieceModel
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.runtime.scratch import checkpoint_to_parquet

CHUNK_CHARACTERS = 2**14
BOUNDARY_SLACK = 24

# Amount of text a task encodes at a time, and per checkpoint file when chunking large documents.
_BATCH_BYTES = 2**22
_CHUNKS_SCHEMA = "array<struct<chunk: string, entries: array<array<long>>, exits: array<array<long>>>>"


class SentencePieceTokenizer:
    """BPE or unigram tokenizer. The model file is read by the submitting process, not executors."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = WorkerSingleton(spark, PieceModel, Path(model_path).read_bytes())

    def encode(
        self,
        documents_df: DataFrame,
        verify: bool = False,
        chunk_characters: int = CHUNK_CHARACTERS,
        slack: int = BOUNDARY_SLACK,
    ) -> DataFrame:
        """Replace each document's full `text` with its token `ids`, without BOS or EOS tokens.

        The ids match the `sentencepiece` library regardless of chunking, except that a unigram
        model may break ties between equal-scoring segmentations differently. With `verify`, the ids
        are decoded again and `round_trip` indicates whether the result equals the original text.

        A null text yields null ids and an empty text an empty list. Rows are encoded independently,
        including duplicates. Other columns are preserved, unless a result column has the same name.
        """
        model = self._model
        if chunk_characters < (min_chunk_size := model.get().least_chunk(slack)):
            raise ValueError(
                f"chunk_characters must be at least {min_chunk_size} for this model"
            )

        @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
        def encode_short_texts(texts: pa.Array) -> pa.Array:
            parts = iter_text_slices(texts, _BATCH_BYTES)
            return pa.concat_arrays(
                [_encode_texts(model.get(), texts[part], verify) for part in parts]
            )

        result_cols = ["ids", "round_trip"] if verify else ["ids"]
        documents_df = documents_df.drop(*result_cols)
        # The placeholder keeps the struct from being empty, which Parquet can't store.
        passthrough_cols = [
            documents_df[i]
            for i, name in enumerate(documents_df.columns)
            if name != "text"
        ]
        passthrough = struct(*passthrough_cols, lit(True).alias("text")).alias("others")
        texts_df = documents_df.select(
            col("text").cast("string").alias("text"), passthrough
        )
        text = col("text")
        # Check the byte length first: it is O(1) and skips the character count for most texts.
        is_long = (octet_length(text) > chunk_characters) & (
            length(text) > chunk_characters
        )
        short_df = texts_df.filter(text.isNull() | ~is_long).withColumn(
            "result", encode_short_texts(text)
        )
        long_df = self._scan(texts_df.filter(is_long), chunk_characters, slack)
        round_trip = xxhash64(self.decode(col("ids"))) == col("text_hash")
        encoded_df = short_df.select("others", "result.*").union(
            long_df.select("others", "ids", round_trip)
        )
        return encoded_df.select("others.*", *result_cols).drop("text")

    def decode(self, ids: Column) -> Column:
        """Decode ids to text. Return null for a null list, a null id or an out-of-vocabulary id."""
        model = self._model

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            def decode_row(row: pa.ListScalar) -> str | None:
                has_no_nulls = row.is_valid and not row.values.null_count
                return (
                    model.get().decode(np.asarray(row.values)) if has_no_nulls else None
                )

            return pa.array(map(decode_row, id_lists), pa.string())

        return decode_batch(ids.cast("array<int>"))

    def _scan(self, texts_df: DataFrame, chunk_size: int, slack: int) -> DataFrame:
        """Encode `text` with a max-plus scan. Return the input's `others`, `text_hash` and `ids`."""
        model = self._model

        @arrow_udf(_CHUNKS_SCHEMA)
        def split_into_chunks(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    list(model.get().chunks(text.as_py(), chunk_size, slack))
                    for text in texts
                ]
            )

        @arrow_udf("array<array<double>>")
        def compute_transfer_matrices(
            chunks: pa.Array, entries: pa.Array, exits: pa.Array
        ) -> pa.Array:
            rows = _iter_python_rows(chunks, entries, exits)
            return pa.array(
                [model.get().transfer_matrix(*row).tolist() for row in rows]
            )

        @arrow_udf("array<int>")
        def trace_back(
            chunks: pa.Array, entries: pa.Array, exits: pa.Array
        ) -> pa.Array:
            paths = [
                model.get().path(*row)
                for row in _iter_python_rows(chunks, entries, exits)
            ]
            ids = np.concatenate(paths).astype(np.int32)
            return to_list_array(ids, lengths_to_offsets(list(map(len, paths))))

        metadata = struct(xxhash64("text").alias("text_hash"), "others").alias("head")
        chunks_df = texts_df.select(metadata, split_into_chunks("text").alias("chunks"))
        chunks_df = chunks_df.withColumn("document", monotonically_increasing_id())
        chunks_df = chunks_df.select(
            "*", posexplode_outer("chunks").alias("number", "of")
        )
        first_chunk_metadata = when(col("number") == 0, col("head")).alias("head")
        # Small files distribute the chunks of a large document across many tasks without a shuffle.
        with lean_writes(
            texts_df.sparkSession, rows_per_file=max(1, _BATCH_BYTES // chunk_size)
        ):
            chunks_df = checkpoint_to_parquet(
                chunks_df.select("document", "number", first_chunk_metadata, "of.*")
            )

        matrix = compute_transfer_matrices("chunk", "entries", "exits").alias("matrix")
        matrices_df = repartition_and_sort(
            chunks_df.select("document", "number", matrix), ("document",), "number"
        )
        schema = "document long, number int, entry long, exit long"
        states_df = checkpoint_to_parquet(matrices_df.mapInArrow(_states, schema))
        endpoints = col("entries")[col("entry")], col("exits")[col("exit")]
        traced_df = chunks_df.join(
            broadcast_if_small(states_df, states_df.count()), ["document", "number"]
        )
        traced_df = traced_df.withColumn("ids", trace_back("chunk", *endpoints))
        ids = flatten(sort_array(collect_list(struct("number", "ids")))["ids"]).alias(
            "ids"
        )
        encoded_df = traced_df.groupBy("document").agg(
            any_value("head", True).alias("head"), ids
        )
        return encoded_df.select("head.*", "ids")


def _encode_texts(model: PieceModel, texts: pa.Array, verify: bool) -> pa.Array:
    strings = texts.fill_null("").to_pylist()
    ids, offsets = model.encode(list(map(model.normalised, strings)))
    texts_with_ids = zip(strings, np.split(ids, offsets[1:-1]))
    round_trip = pa.array(
        [
            verify and model.decode(token_ids) == text
            for text, token_ids in texts_with_ids
        ]
    )
    list_offsets = pa.array(offsets, pa.int32())
    id_lists = pa.ListArray.from_arrays(
        list_offsets, ids.astype(np.int32), mask=texts.is_null()
    )
    return pa.StructArray.from_arrays([id_lists, round_trip], ["ids", "round_trip"])


def _states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in iter_groups(batches, "document"):
        states = find_best_path(
            [np.array(matrix.as_py()) for matrix in chunks["matrix"]]
        )
        chunks = chunks.drop_columns("matrix").append_column(
            "entry", pa.array(states[:-1])
        )
        yield chunks.append_column("exit", pa.array(states[1:]))


def _iter_python_rows(*columns: pa.Array) -> Iterator[list]:
    return ([value.as_py() for value in row] for row in zip(*columns))
