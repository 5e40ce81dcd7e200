"""Vectorized conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowLists = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowLists) -> np.ndarray:
    """Concatenate all lists into a flat array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ArrowLists) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.intp)


def to_matrix(lists: ArrowLists, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
