"""Executor-side array helpers, mostly conversions between Arrow columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, one row per array. Empty columns require ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel())
    )


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to one binary value, so Spark copies it in bulk instead of element by element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_rows`` back into a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    row_bytes = len(column[0].as_py())
    rows = column.cast(pa.binary(row_bytes))
    data_buffer = rows.buffers()[1].slice(
        rows.offset * row_bytes, len(rows) * row_bytes
    )
    return np.frombuffer(data_buffer, dtype).reshape(len(rows), -1)


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows, compared bytewise, and the inverse indices that map each input row to one of them."""
    if not len(matrix):
        return matrix, np.empty(0, np.int32)
    encoded = pack_rows(matrix).dictionary_encode()
    return unpack(encoded.dictionary, matrix.dtype), encoded.indices.to_numpy()


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (value, indices) pair for each distinct value in an array of small non-negative integers."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be shorter but is never empty."""
    buffered_batches, n_buffered_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_buffered_rows += len(batch)
        while n_buffered_rows >= n_rows:
            table = pa.Table.from_batches(buffered_batches)
            yield table[:n_rows]
            buffered_batches = table[n_rows:].to_batches()
            n_buffered_rows = n_buffered_rows - n_rows
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered_batches)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))
