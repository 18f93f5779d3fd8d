"""Conversions between Arrow columns and NumPy arrays for executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def values(column: ArrowColumn) -> np.ndarray:
    """Convert a scalar column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return values(pc.list_flatten(column))


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return values(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a float64 matrix."""
    return flatten_lists(column).astype(np.float64, copy=False).reshape(len(column), -1)


def to_list_column(elements: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``elements`` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def to_vector_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1``."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())
