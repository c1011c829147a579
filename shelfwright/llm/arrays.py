"""NumPy and Arrow helpers for ragged arrays in a task, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column's value changes."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def slices(sizes, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array backed by the memory of `values`. Offsets are in elements, not bytes."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    return to_flat_bytes(values)[0].view(dtype).reshape(len(values), -1)


def lists_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix, one row per list."""
    return np.asarray(values.flatten()).reshape(len(values), -1)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about `max_bytes`, keeping working memory independent of the batch size."""
    return slices(np.diff(to_flat_bytes(texts)[1]), max_bytes)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that no group spans two of them. Input must be sorted by `keys`."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(*(np.asarray(batch[key]) for key in keys))
        )[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Input must be sorted by `keys`."""
    for batch in align_batches_to_groups(batches, *keys):
        starts = np.flatnonzero(
            run_start_mask(*(np.asarray(batch[key]) for key in keys))
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]
