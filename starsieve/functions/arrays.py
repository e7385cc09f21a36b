"""Convert fixed-size rows between Arrow columns and NumPy arrays."""

import math

import numpy as np
import pyarrow as pa


def from_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty binary column to a uint8 matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def to_lists(rows: np.ndarray) -> pa.ListArray:
    """Flatten each entry along the first axis into a list."""
    offsets = np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(offsets, rows.ravel())
