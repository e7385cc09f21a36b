"""PCA whitening of embeddings: project onto the principal components and scale to unit variance.

Each partition computes a `Spectrum` of its own vectors, and these are merged by tree reduction. A
second pass computes the covariance within the span of the leading eigenvectors and rotates them to
diagonalize it (Rayleigh-Ritz), which removes the rounding error accumulated by the updates. Vectors
are never shuffled, and only one spectrum is collected to the driver. An update is cubic in the
dimension, so this suits vectors of up to several hundred dimensions.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, arrow_udf, expr, when

from starsieve.llm import ragged
from starsieve.llm.batches import arrow_schema, to_batch
from starsieve.llm.spectra import Spectrum
from starsieve.llm.vectors import (
    most_common_length,
    rebatch_by_rows,
    is_finite,
    to_matrix,
)
from starsieve.session import stage
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

VALUES_PER_BLOCK = 2**21
SPECTRA_PER_MERGE = 8

# Extra components to refine, in case the last requested eigenvalue is nearly equal to the next.
EXTRA_COMPONENTS = 8

# A component below this explained variance ratio is rounding noise and cannot be scaled.
NOISE_VARIANCE_RATIO = 1e-12

_SPECTRUM_SCHEMA = (
    "part long, n long, mean array<double>, values array<double>, vectors array<double>"
)
_MODEL_SCHEMA = (
    "n long, total_variance double, origin array<double>, offset array<double>,"
    " variances array<double>, components array<array<double>>"
)


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The rows of ``components`` are unit eigenvectors of the population covariance (divisor ``n``),
    in descending order of variance. Each component's largest-magnitude entry is positive.

    The mean is ``origin + offset``. The origin is one of the input vectors, and is subtracted first
    to avoid losing precision when the vectors lie far from zero.
    """

    n: int
    total_variance: float
    origin: np.ndarray
    offset: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix, which right-multiplies a centred row vector."""
        return self.components.T / np.sqrt(self.variances)

    def whiten(self, vector_col: Column | str) -> Column:
        """Return the whitened vector; null unless the input is finite and of the fitted length."""
        dim = len(self.origin)
        has_expected_dim = array_size(vector_col) == dim
        if not len(self.variances):
            return when(
                has_expected_dim & is_finite(vector_col), array().cast("array<double>")
            )

        def project(vectors: pa.Array) -> pa.Array:
            rows = to_matrix(vectors, dim)
            is_valid = np.array(vectors.is_valid())
            is_valid[is_valid.copy()] = finite_mask = np.isfinite(rows).all(1)
            whitened = (rows[finite_mask] - self.origin - self.offset) @ self.matrix
            offsets = ragged.offsets(is_valid * len(self.variances))
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )

        input_col = when(
            has_expected_dim, F.slice(vector_col, 1, dim).cast("array<double>")
        )
        return arrow_udf(project, "array<double>")(input_col)

    def identity_error(self, rows: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        if not len(self.variances):
            return 0.0
        vectors = _to_double_vectors(rows, vector_col).where(
            array_size("vector") == len(self.origin)
        )
        _, _, covariance = _compute_moments(
            vectors, self.origin, self.offset, self.matrix
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    def save(self, release: Release) -> None:
        """Write the model to the single-row ``whitening`` table."""
        row = [np.asarray(value).tolist() for value in astuple(self)]
        release.write(
            "whitening", create_small_table(release.spark, [row], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, release: Release) -> "Whitening":
        """Load a model written by `save`."""
        n, total_variance, *arrays = release.read("whitening").first()
        return cls(n, total_variance, *map(np.array, arrays))


def _to_double_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    vectors = rows.select(F.col(vector_col).cast("array<double>").alias("vector"))
    return vectors.where("array_size(vector) > 0")


def _iter_centred_blocks(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the finite vectors, with the origin subtracted, as matrices of bounded size."""
    for block in rebatch_by_rows(batches, max(VALUES_PER_BLOCK // len(origin), 1)):
        rows = to_matrix(block["vector"], len(origin))
        if len(finite_rows := rows[np.isfinite(rows).all(1)]):
            yield finite_rows - origin


def _iter_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for row in table.sort_by("part").to_struct_array():
        mean, values, vectors = (
            np.array(row[col].values) for col in ("mean", "values", "vectors")
        )
        yield Spectrum(row["n"].as_py(), mean, values, vectors.reshape(len(mean), -1))


def compute_spectrum(vectors: DataFrame, origin: np.ndarray) -> Spectrum:
    """Compute the spectrum of a non-empty ``vector`` column; its mean is relative to ``origin``."""
    schema = arrow_schema(_SPECTRUM_SCHEMA)

    def serialize(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
        row = (
            partition_id,
            spectrum.n,
            spectrum.mean,
            spectrum.values,
            spectrum.vectors.ravel(),
        )
        return to_batch([[value] for value in row], schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            Spectrum.with_rows,
            _iter_centred_blocks(batches, origin),
            Spectrum.empty(len(origin)),
        )
        if spectrum.n:
            yield serialize(TaskContext.get().partitionId(), spectrum)

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            serialize(
                group["group"][0].as_py(), reduce(Spectrum.merged, _iter_spectra(group))
            )
        )

    spectra = stage(
        vectors.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA), "spectra"
    )
    min_part, max_part = spectra.agg(F.min("part"), F.max("part")).first()
    while min_part < max_part:
        groups = spectra.withColumn(
            "group", expr(f"part div {SPECTRA_PER_MERGE}")
        ).groupBy("group")
        spectra = groups.applyInArrow(merge_group, _SPECTRUM_SCHEMA)
        min_part = min_part // SPECTRA_PER_MERGE
        max_part = max_part // SPECTRA_PER_MERGE
    return next(_iter_spectra(spectra.toArrow()))


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray, offset: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the mean correction, the total variance and the covariance along ``basis``.

    Vectors are centred on the approximate mean ``origin + offset`` before aggregation.
    """
    dim, n_components = basis.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_centred_blocks(batches, origin):
            centred = block - offset
            scores = centred @ basis
            values = np.r_[
                len(block), (centred**2).sum(), centred.sum(0), (scores.T @ scores).flat
            ]
            yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "position long, value double"
    )
    totals = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("total")).toArrow()
    )
    if not len(totals):
        return np.zeros(dim), 0.0, np.zeros((n_components, n_components))
    totals = totals.sort_by("position")["total"].to_numpy()
    (_, mean_squared_norm), mean_delta, products = np.split(
        totals / totals[0], [2, 2 + dim]
    )
    covariance = products.reshape(n_components, n_components) - np.outer(
        mean_delta @ basis, mean_delta @ basis
    )
    return mean_delta, float(mean_squared_norm - mean_delta @ mean_delta), covariance


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model with the top ``n_components`` principal components (default: all).

    Vectors that are null, empty, not of the most common length or have a null or non-finite entry
    are ignored, as are other columns. Rows are not deduplicated. Zero-variance components are
    dropped, so an empty table or one of identical vectors yields no components. Components of
    equal variance form an arbitrary orthonormal basis of their span.
    """
    if n_components is not None and n_components < 1:
        raise ValueError(f"n_components must be positive, not {n_components}")
    vectors = _to_double_vectors(rows, vector_col)
    dim = most_common_length(vectors, "vector")
    vectors = vectors.where(array_size("vector") == dim)
    if not (first_row := vectors.where(is_finite("vector")).first()):
        return Whitening(0, 0.0, *np.zeros((4, 0)))
    origin = np.array(first_row.vector)
    spectrum = compute_spectrum(vectors, origin)

    n_requested = n_components or dim
    basis = spectrum.vectors[:, -(n_requested + EXTRA_COMPONENTS) :]
    mean_delta, total_variance, covariance = _compute_moments(
        vectors, origin, spectrum.mean, basis
    )
    variances, rotation = np.linalg.eigh(covariance)
    selected = np.flatnonzero(variances > NOISE_VARIANCE_RATIO * total_variance)[::-1][
        :n_requested
    ]
    components = (basis @ rotation[:, selected]).T
    largest_entries = np.take_along_axis(
        components, np.abs(components).argmax(1, keepdims=True), 1
    )
    components = components * np.sign(largest_entries)
    mean = spectrum.mean + mean_delta
    return Whitening(
        spectrum.n, total_variance, origin, mean, variances[selected], components
    )


def whiten_embeddings(
    rows: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column without a shuffle, preserving all rows and columns."""
    return rows.withColumn("whitened", model.whiten(vector_col))
