"""Ragged arrays: variable-length lists stored as a flat NumPy array plus the size of each list."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` over all starts and sizes."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices that group the lists into batches of about ``limit`` elements.

    A batch may exceed the limit, but only by less than the size of its last list.
    """
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )
