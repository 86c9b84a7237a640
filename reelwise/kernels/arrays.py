"""Conversions between Arrow columns and numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
ListColumn = pa.Array | pa.ChunkedArray


def to_ragged(list_column: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    lengths = pc.list_value_length(list_column).fill_null(0)
    return pc.list_flatten(list_column).to_numpy(), lengths.to_numpy().astype(np.int64)


def from_ragged(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def binary_to_words(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column as 64-bit words, and the word count of each row."""
    _, offsets_buffer, data_buffer = (
        packed := packed.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], np.uint64),
        np.diff(offsets) // 8,
    )


def words_to_binary(words: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack 64-bit words into a binary column, which Spark transfers much faster than a list column."""
    offsets_buffer = pa.array(
        8 * np.append(0, np.cumsum(lengths)), pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, pa.py_buffer(words)]
    )


def to_matrix(list_column: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return (
        pc.list_flatten(list_column)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_column), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values."""
    return np.cumsum(lengths) - lengths


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + length)."""
    shifts = np.repeat(starts - list_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def lookup_sorted(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `ids` in the non-empty `sorted_ids`; return a match mask and the indices of the matches."""
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    is_match = sorted_ids[indices] == ids
    return is_match, indices[is_match]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Concatenate consecutive batches until each has at least `min_rows` rows; the last may have fewer."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
