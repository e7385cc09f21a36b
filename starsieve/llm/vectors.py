"""Helpers for working with vector columns and converting them to NumPy."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    lit,
    struct,
)


def is_finite(vector_col: Column | str) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite elements.

    These three array functions support Spark codegen, whereas a lambda is interpreted per element.
    NaN sorts above all other values, and ``array_contains`` returns null if it finds no match in an
    array that contains a null.
    """
    infinity = lit(math.inf).cast("float")
    is_bounded = (array_min(vector_col) > -infinity) & (
        array_max(vector_col) < infinity
    )
    return (is_bounded & ~array_contains(vector_col, infinity)).eqNullSafe(True)


def most_common_length(df: DataFrame, vector_col: str) -> int:
    """Return the most common vector length (the longest on a tie), or 0 if there are no vectors."""
    length_counts = df.groupBy(array_size(vector_col).alias("length")).count()
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the non-null vectors as rows of a float64 matrix. Each must have length ``dim``."""
    return pc.list_flatten(vectors).to_numpy(False).astype(float).reshape(-1, dim)


def exact_deviation(point_col: Column | str, n: int, totals: Sequence[int]) -> Column:
    """Sum ``(n * x - total) ** 2`` over a point's coordinates, returning null on int64 overflow.

    Every point must have one integer coordinate per element of ``totals``.
    """
    means, remainders = (
        np.array([divmod(total, n) for total in totals], np.int64).reshape(-1, 2).T
    )

    def compute_deviation(points: pa.Array) -> pa.Array:
        rows = pc.list_flatten(points).to_numpy().reshape(-1, len(means))
        wrapped_sums = np.square(n * (rows - means) - remainders).sum(1)
        # int64 wraps on overflow. The sign detects the first wrap; a float estimate detects others.
        diffs = np.where(
            np.abs(rows - means.astype(float)) < 2**62, rows - means, np.inf
        )
        is_overflow = np.square(n * diffs - remainders).sum(1) > 1.5 * 2**63
        return pa.array(wrapped_sums, mask=is_overflow | (wrapped_sums < 0))

    return arrow_udf(compute_deviation, "long")(point_col)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer, rows_needed = [], batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*buffer, batch[:rows_needed]])
            batch = batch[rows_needed:]
            buffer = []
            rows_needed = batch_size
        buffer.append(batch)
        rows_needed -= len(batch)
    if rows_needed < batch_size:
        yield pa.concat_batches(buffer)
