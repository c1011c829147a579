"""Deduplicate passages that occur in an earlier document, using a depth-limited suffix sort.

Finding all repeated windows of a given length does not require a full suffix array: sorting the
suffixes by that many leading bytes is enough. This uses a most-significant-digit radix sort. The
leading digit is a key shared by identical windows (see `stretches`), used to shuffle them into
fixed-size buckets. Each task then sorts its bucket by the window bytes (see `radix`).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from shelfwright.llm.arrays import (
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    slices,
)
from shelfwright.llm.frames import (
    select_id_and_text,
    lean_writes,
    get_shuffle_partitions,
    unique_column_name,
)
from shelfwright.llm.memory import release_freed_memory
from shelfwright.llm.stretches import (
    MAX_WINDOW_BYTES,
    SPAN_DTYPE,
    WindowRuns,
    max_windows_per_run,
)
from shelfwright.runtime.scratch import checkpoint_to_parquet

BUCKET_BYTES = 4 * 2**20
FAN_OUT = 512
MAX_TASKS = 100_000

# Hot keys only reroute windows to other buckets; which ones are detected never affects the result.
MAX_HOT_KEYS = 1_000_000
_MIN_HOT_KEY_DOCUMENTS = 4096
_HOT_KEY_SAMPLE_COUNT = 64

# Memory per window when stored in a run, including some headroom.
_BYTES_PER_WINDOW = 7

# Window runs still to be sorted, and spans already identified as duplicates.
_DecodedPayload = tuple[WindowRuns, np.ndarray]
_PAYLOAD_SCHEMA = "target int, size long, places binary, text binary, spans binary"
_SPANS_SCHEMA = "doc_id long, variant long, start int, end int"
_REMOVAL_SCHEMA_TEMPLATE = (
    "struct<removed_spans: array<struct<start: int, end: int>>, kept: {}>"
)


def remove_repeated_bytes(
    documents: DataFrame, window: int = 50, **tuning
) -> DataFrame:
    """Add `removed_spans` (maximal repeated byte ranges) and `kept_bytes` (the remaining bytes).

    A byte of the UTF-8 `text` is removed if it is part of a `window`-byte substring that also
    occurs in a document with a smaller `doc_id`. Substrings are matched against the original input
    and never cross document boundaries.

    All rows and other columns are preserved; columns named like an output column are overwritten.
    Null text is treated as empty. Rows with the same id don't affect each other, and rows with a
    null id are excluded from matching. See `find_repeated_spans` for the `tuning` options.
    """
    df, result_col = _with_removal_result(documents, window, tuning, as_text=False)
    results = {
        "removed_spans": df[result_col]["removed_spans"],
        "kept_bytes": df[result_col]["kept"],
    }
    return df.withColumns(results).drop(result_col)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, **tuning
) -> DataFrame:
    """Like `remove_repeated_bytes`, but overwrite `text` with the remainder; nulls stay null.

    Partially removed characters are dropped entirely, so the text remains valid UTF-8.
    """
    df, result_col = _with_removal_result(documents, window, tuning, as_text=True)
    text = when(col("text").isNotNull(), df[result_col]["kept"])
    return df.withColumns(
        {"text": text, "removed_spans": df[result_col]["removed_spans"]}
    ).drop(result_col)


def find_repeated_spans(
    texts: DataFrame,
    total_bytes: int,
    window: int,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
    max_tasks: int = MAX_TASKS,
    hot_documents: int | None = None,
) -> DataFrame:
    """Return possibly overlapping spans of repeated text in (`doc_id`, `variant`, `text`) rows.

    Each bucket holds the windows of about `bucket_bytes` of text, and up to `max_tasks` tasks each
    sort their buckets sequentially. A shuffle splits data at most `fan_out` ways to keep payloads
    large enough to compress, so a larger corpus needs more shuffles. Keys that occur in more than
    `hot_documents` documents (by default, enough to fill a quarter of a bucket) are spread across
    all buckets. None of these four options affects the result.
    """
    if not (1 <= window <= MAX_WINDOW_BYTES and 2 <= fan_out <= 2**16):
        raise ValueError(
            f"window must be from 1 to {MAX_WINDOW_BYTES}, and fan_out from 2 to 65536"
        )
    spark = texts.sparkSession
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes), get_shuffle_partitions(spark)
    )
    if hot_documents is None:
        runs_per_bucket = 2 * total_bytes // (n_buckets * max_windows_per_run(window))
        hot_documents = max(_MIN_HOT_KEY_DOCUMENTS, runs_per_bucket // 4)
    hot_keys = spark.sparkContext.broadcast(
        _find_hot_keys(texts, window, hot_documents)
    )
    sorter = _DistributedSuffixSort(window, bucket_bytes, n_buckets, hot_keys)
    range_size = 1
    while range_size * fan_out < n_buckets:
        range_size *= fan_out
    # Read rows in a deterministic order so that a retried task emits the same payloads.
    payloads = texts.sortWithinPartitions("doc_id", "variant")
    payloads = payloads.mapInArrow(
        partial(sorter.deal_texts, range_size), _PAYLOAD_SCHEMA
    )
    n_tasks = min(n_buckets, max_tasks)
    while range_size > 1:
        range_size //= fan_out
        payloads = payloads.repartitionById(n_tasks, "target").sortWithinPartitions(
            payloads.columns
        )
        payloads = payloads.mapInArrow(
            partial(sorter.deal_again, range_size), _PAYLOAD_SCHEMA
        )
    payloads = payloads.repartitionById(n_tasks, "target").sortWithinPartitions(
        "target"
    )
    return payloads.mapInArrow(sorter.finish, _SPANS_SCHEMA)


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """Executor-side sort stages. `range_size` is the number of buckets a payload still covers."""

    window: int
    chunk_bytes: int
    buckets: int
    hot_keys: Broadcast

    def deal_texts(
        self, range_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids = count()
        for runs in _iter_window_chunks(batches, self.window, self.chunk_bytes):
            yield from self._combine_and_deal(
                runs, np.zeros(0, SPAN_DTYPE), range_size, next(chunk_ids)
            )
            del runs
            release_freed_memory()

    def deal_again(
        self, range_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(self._portions, _group_by_target(batches)))
        for chunk_id, (runs, spans) in enumerate(chunks):
            yield from self._combine_and_deal(runs, spans, range_size, chunk_id)

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in each bucket.

        A bucket usually fits in one chunk. If duplicates make it larger, only first occurrences
        are retained between chunks.
        """
        for payloads in _group_by_target(batches):
            previous_runs = unresolved = None
            for runs, spans in self._portions(payloads):
                if previous_runs:
                    runs += previous_runs.take(np.flatnonzero(unresolved))
                repeated = runs.repeated()
                previous_runs = runs
                unresolved = (runs.present() & ~repeated).any(axis=1)
                spans = np.concatenate([spans, runs.spans(repeated)])
                yield pa.record_batch(
                    {name: spans[name].copy() for name in SPAN_DTYPE.names}
                )
        release_freed_memory()

    def _combine_and_deal(
        self, runs: WindowRuns, spans: np.ndarray, range_size: int, chunk_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate map-side, then partition, so a common passage is shuffled once per chunk."""
        repeated = runs.repeated()
        unresolved = runs.present() & ~repeated
        hot_rows = np.isin(runs.keys, self.hot_keys.value)
        should_forward = unresolved.any(axis=1) & ~hot_rows
        spans = np.concatenate([spans, runs.spans(repeated & ~should_forward[:, None])])
        yield self._deal(
            runs, np.flatnonzero(should_forward), spans, range_size, chunk_id
        )
        hot_rows = np.flatnonzero(hot_rows)
        for part in slices(
            unresolved[hot_rows].sum(axis=1) * self.window, 2 * self.chunk_bytes
        ):
            hot_windows = runs.take(hot_rows[part]).singles(unresolved[hot_rows[part]])
            yield self._deal(
                hot_windows,
                np.arange(len(hot_windows)),
                spans[:0],
                range_size,
                chunk_id,
            )

    def _deal(
        self,
        runs: WindowRuns,
        rows: np.ndarray,
        spans: np.ndarray,
        range_size: int,
        chunk_id: int,
    ) -> pa.RecordBatch:
        """Build a payload per bucket range, routed to one of its tasks, splitting spans evenly."""
        salt = chunk_id + TaskContext.get().partitionId() * 1_000_003
        range_ids = runs.keys[rows] % self.buckets // range_size
        # A chunk's range ids are few and consecutive, so the low bits are enough to sort on.
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        group_starts = np.flatnonzero(run_start_mask(range_ids[order]))
        groups = np.split(rows[order], group_starts[1:])
        range_starts = (range_size * range_ids[order[group_starts]]).tolist() or [
            salt % self.buckets
        ]
        compressor = zstandard.ZstdCompressor(level=3)
        payloads = []
        for start, group, group_spans in zip(
            range_starts, groups, np.array_split(spans, len(range_starts))
        ):
            target = start + salt % min(range_size, self.buckets - start)
            group_runs = runs.take(group)
            size = (
                group_runs.text.nbytes + group_runs.places.nbytes + group_spans.nbytes
            )
            payloads.append(
                (target, size, *group_runs.pack(compressor), group_spans.tobytes())
            )
        targets, *content = zip(*payloads)
        columns = [pa.array(targets, pa.int32()), *map(pa.array, content)]
        return pa.record_batch(columns, ["target", "size", "places", "text", "spans"])

    def _portions(self, payloads: Iterable[dict]) -> Iterator[_DecodedPayload]:
        """Decode payloads in groups that use about as much memory as a regular chunk's windows."""
        buffer, size = [], 0
        for payload in payloads:
            if size > _BYTES_PER_WINDOW * self.chunk_bytes:
                yield self._open(buffer)
                buffer, size = [], 0
            buffer.append(payload)
            size += payload["size"]
        yield self._open(buffer)

    def _open(self, payloads: list[dict]) -> _DecodedPayload:
        packed = [(payload["places"], payload["text"]) for payload in payloads]
        spans = np.frombuffer(
            b"".join(payload["spans"] for payload in payloads), SPAN_DTYPE
        )
        return WindowRuns.unpack(packed, self.window), spans


def _group_by_target(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    payloads = (payload for batch in batches for payload in batch.to_pylist())
    return (group for _, group in groupby(payloads, itemgetter("target")))


def _iter_window_chunks(
    batches: Iterable[pa.RecordBatch], window: int, chunk_bytes: int
) -> Iterator[WindowRuns]:
    """Yield window runs for about `chunk_bytes` of text at a time; long texts span chunks."""
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        ids = np.asarray(batch["doc_id"]), np.asarray(batch["variant"])
        bounds = np.linspace(
            0, len(data), max(1, round(len(data) / chunk_bytes)) + 1
        ).astype(np.int64)
        for start, end in zip(bounds, bounds[1:]):
            yield WindowRuns.cut(
                data[start : end + window - 1], offsets - start, *ids, window
            )


def _find_hot_keys(texts: DataFrame, window: int, hot_documents: int) -> np.ndarray:
    """Estimate from a sample which keys occur in enough documents to overflow a bucket."""

    def extract_document_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for runs in _iter_window_chunks(batches, window, BUCKET_BYTES):
            order = np.argsort(runs.keys, kind="stable")
            keys = runs.keys[order].view(np.int64)
            is_first_in_doc = run_start_mask(keys, runs.places["doc_id"][order])
            yield pa.record_batch({"key": keys[is_first_in_doc]})

    fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / hot_documents)
    counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_document_keys, "key long")
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") > fraction * hot_documents)
    top_keys = hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    return np.asarray(top_keys.toArrow()["key"], np.int64).view(np.uint64)


def _with_removal_result(
    documents: DataFrame, window: int, tuning: dict, as_text: bool
) -> tuple[DataFrame, str]:
    """Add a struct of removed spans and kept content; return the DataFrame and the column name."""
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    id_stats = texts.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    )
    max_rows_per_id, total_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()
    # A text hash would be an eighth of the shuffle data, so include it only if ids aren't unique.
    variant = lit(0).cast("long") if max_rows_per_id == 1 else xxhash64("text")
    texts = texts.withColumn("variant", variant)
    # Each batch is partitioned as one chunk; smaller ones would give payloads too small to compress.
    with lean_writes(documents.sparkSession, batch_bytes=BUCKET_BYTES):
        spans = checkpoint_to_parquet(
            find_repeated_spans(texts, total_bytes or 0, window, **tuning)
        )

    key_col = unique_column_name(documents, "owner")
    result_col = unique_column_name(documents, "cut")
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_text = spans.groupBy("doc_id", "variant").agg(
        collect_list(packed_span).alias(result_col)
    )
    spans_by_text = spans_by_text.select(
        struct("doc_id", "variant").alias(key_col), result_col
    )
    join_condition = [
        col("doc_id") == col(key_col)["doc_id"],
        variant == col(key_col)["variant"],
    ]

    @arrow_udf(_REMOVAL_SCHEMA_TEMPLATE.format("string" if as_text else "binary"))
    def remove_spans_udf(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, packed_spans, as_text)

    joined = documents.join(spans_by_text, join_condition, "left").drop(key_col)
    return (
        joined.withColumn(
            result_col, remove_spans_udf(col("text").cast("string"), result_col)
        ),
        result_col,
    )


def _remove_spans(texts: pa.Array, packed_spans: pa.Array, as_text: bool) -> pa.Array:
    data, offsets = to_flat_bytes(texts)
    flat_spans = np.asarray(packed_spans.flatten())
    span_offsets = lengths_to_offsets(
        np.asarray(packed_spans.value_lengths().fill_null(0))
    )
    removed, kept = [], []
    for row in range(len(texts)):
        text = data[offsets[row] : offsets[row + 1]].tobytes()
        removed.append(
            _merge_spans(flat_spans[span_offsets[row] : span_offsets[row + 1]])
        )
        edges = [0, *removed[-1].ravel().tolist(), len(text)]
        parts = [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
        if as_text:
            kept.append("".join(part.decode(errors="ignore") for part in parts))
        else:
            kept.append(b"".join(parts))
    spans = pa.StructArray.from_arrays(
        np.concatenate(removed).T.astype(np.int32), ["start", "end"]
    )
    spans = to_list_array(spans, lengths_to_offsets(list(map(len, removed))))
    return pa.StructArray.from_arrays(
        [spans, pa.array(kept)], ["removed_spans", "kept"]
    )


def _merge_spans(packed_spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent integer-packed spans and return them as (start, end) rows."""
    if not len(packed_spans):
        return packed_spans.reshape(0, 2)
    packed_spans = np.sort(packed_spans)
    starts = packed_spans >> 32
    ends = np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.stack([starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]], axis=1)
