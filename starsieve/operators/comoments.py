"""Pairwise moments for wide tables with missing values, without exploding rows into column pairs.

Each pair uses only the rows where both columns are present, so it has its own means. After
zero-filling missing values and building a validity mask, four matrix products give the sums for all
pairs. Each task merges these matrices within its partition, and Spark aggregates the partial
results by pair. Shuffle size depends on the number of columns and tasks, not on the row count.
A task holds about twenty square matrices, so roughly 2,000 columns fit in 1 GB.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from starsieve.functions.sql import quote

VALUES_PER_CHUNK = 2**20

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


class CoMoments(NamedTuple):
    """Pairwise moments: entry ``[x, y]`` describes column x over rows where y is also present.

    Each mean is stored as ``origin`` plus ``offset`` to preserve precision for values far from
    zero. ``squares`` and ``products`` are the centred sums of squares and cross products. For
    constant values, the origin is that value and the offset and sums are exactly zero, even after
    merging.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "CoMoments":
        """Compute the pairwise moments of a matrix, treating NaN as missing."""
        is_present = ~np.isnan(rows)
        median_idx = np.maximum(is_present.sum(0, keepdims=True) - 1, 0) // 2
        medians = np.nan_to_num(
            np.take_along_axis(np.sort(rows, axis=0), median_idx, 0)
        )
        mask = is_present.astype(float)
        shifted = np.where(is_present, rows - medians, 0)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        offset = sums / np.maximum(n, 1)
        squares = raw_squares - offset * sums
        products = shifted.T @ shifted - offset * sums.T
        moments = cls(n, medians.T.repeat(len(n), axis=1), offset, squares, products)
        is_unstable = squares < CANCELLATION_THRESHOLD * raw_squares
        is_unstable |= is_unstable.T
        for x_idx in np.flatnonzero(is_unstable.any(1)):
            moments._remeasure(
                rows[is_present[:, x_idx]], x_idx, np.flatnonzero(is_unstable[x_idx])
            )
        return moments

    def _remeasure(self, rows: np.ndarray, x_idx: int, y_indices: np.ndarray) -> None:
        """Recompute pairs far from the column median, centring each on its first complete row."""
        y_values = rows[:, y_indices]
        is_complete = ~np.isnan(y_values)
        first_idx = is_complete.argmax(0)
        n = is_complete.sum(0)
        x = np.where(is_complete, rows[:, [x_idx]] - rows[first_idx, x_idx], 0)
        y = np.where(is_complete, y_values - rows[first_idx, y_indices], 0)
        offset = x.sum(0) / n
        self.origin[x_idx, y_indices], self.offset[x_idx, y_indices] = (
            rows[first_idx, x_idx],
            offset,
        )
        self.squares[x_idx, y_indices] = (x * x).sum(0) - offset * x.sum(0)
        self.products[x_idx, y_indices] = (x * y).sum(0) - offset * y.sum(0)

    def merged(self, other: "CoMoments") -> "CoMoments":
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        origin = np.where(self.n > 0, self.origin, other.origin)
        delta = (other.origin - origin) + (other.offset - self.offset)
        other_weight = other.n / np.maximum(n, 1)
        weighted_delta = self.n * other_weight * delta
        squares = self.squares + other.squares + weighted_delta * delta
        products = self.products + other.products + weighted_delta * delta.T
        return CoMoments(
            n, origin, self.offset + other_weight * delta, squares, products
        )

    def to_batch(self) -> pa.RecordBatch:
        """Return a record batch with one row per non-empty pair in the upper triangle."""
        x, y = np.triu(self.n).nonzero()
        columns = {"pair": x * len(self.n) + y, "n": self.n[x, y].astype(np.int64)}
        for name in ("origin", "offset", "squares"):
            matrix = getattr(self, name)
            columns |= {f"{name}_x": matrix[x, y], f"{name}_y": matrix[y, x]}
        return pa.record_batch(columns | {"products": self.products[x, y]})


_PARTIAL_MOMENTS_SCHEMA = (
    "pair long, n long, origin_x double, origin_y double, offset_x double, offset_y double,"
    " squares_x double, squares_y double, products double"
)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer batches into matrices large enough to amortise the cost of a merge."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch["values"].flatten().to_numpy(False).reshape(len(batch), -1))
        if sum(matrix.size for matrix in buffer) >= VALUES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_moments = map(CoMoments.of, _iter_chunks(batches))
    for initial in chunk_moments:
        yield reduce(CoMoments.merged, chunk_moments, initial).to_batch()


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments by pair, taking means relative to the largest partial's origin."""

    def build_delta_exprs(axis: str) -> list[str]:
        origin = (
            f"max(struct(n, origin_{axis} AS origin)) OVER (PARTITION BY pair).origin"
        )
        return [
            f"{origin} AS base_{axis}",
            f"origin_{axis} - {origin} + offset_{axis} gap_{axis}",
        ]

    def build_covariance_sql(within_col: str, x: str, y: str) -> str:
        between_sql = (
            f"sum(n * gap_{x} * gap_{y}) - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n)"
        )
        return f"(sum({within_col}) + ({between_sql})) / sum(n)"

    means = (
        f"min(base_{axis}) + sum(n * gap_{axis}) / sum(n) AS mean_{axis}"
        for axis in "xy"
    )
    variances = (
        f"nullif(greatest({build_covariance_sql(f'squares_{axis}', axis, axis)}, 0), 0) AS variance_{axis}"
        for axis in "xy"
    )
    agg_exprs = [
        "sum(n) AS n",
        *means,
        *variances,
        f"{build_covariance_sql('products', 'x', 'y')} AS covariance",
    ]
    return (
        partials_df.selectExpr("*", *build_delta_exprs("x"), *build_delta_exprs("y"))
        .groupBy("pair")
        .agg(*map(expr, agg_exprs))
    )


def all_pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `correlation.pair_moments` output for all upper-triangle pairs in one scan."""
    n_columns = len(columns)
    column_names = lit(list(columns))
    values_sql = ", ".join(f"double({quote(name)})" for name in columns)
    partials_df = df.selectExpr(f"array({values_sql}) AS values").mapInArrow(
        _compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    pairs_df = (
        df.sparkSession.range(n_columns**2)
        .selectExpr(
            "id AS pair", f"int(id div {n_columns}) AS x", f"int(id % {n_columns}) AS y"
        )
        .where("x <= y")
    )
    return pairs_df.join(_merge_partial_moments(partials_df), "pair", "left").select(
        get(column_names, "x").alias("column_x"),
        get(column_names, "y").alias("column_y"),
        expr("coalesce(n, 0) AS n"),
        *("mean_x", "mean_y", "variance_x", "variance_y", "covariance"),
    )
