"""Principal component analysis (PCA) of fixed-length feature vectors.

Spark tasks aggregate the covariance matrix and NumPy decomposes it. MLlib's own decomposition has
returned zero-variance components when there are fewer vectors than dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit

from starsieve.functions.arrays import to_lists
from starsieve.session import cached
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

N_COMPONENTS = 16


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Only the lower triangle is filled."""
    lower_idx = np.tril_indices(len(mean))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = batch["vector"].flatten().to_numpy().reshape(-1, len(mean)) - mean
            total += centred.T @ centred
        yield pa.record_batch(
            {"cell": np.arange(len(lower_idx[0])), "total": total[lower_idx]}
        )

    totals_df = (
        vectors.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    scatter = np.zeros((len(mean), len(mean)))
    scatter[lower_idx] = totals_df.toArrow().sort_by("cell")[1].to_numpy()
    return scatter


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the mean vector and unit components, in descending order of variance.

    Constant input yields no components.
    """

    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str, n_components: int = N_COMPONENTS
    ) -> "Projection":
        """Fit on an array column. Each task emits only a partial covariance matrix."""
        with cached(df.select(col(vector_col).alias("vector"))) as vectors:
            metrics = Summarizer.metrics("mean", "count", "min", "max")
            summary = metrics.summary(array_to_vector(vectors.vector)).alias("of")
            # Summarizer fails on empty input; grouping by a constant returns no rows instead.
            stats = vectors.groupBy(lit(True)).agg(summary).select("of.*").first()
            mean = stats.mean.toArray() if stats else np.empty(0)
            if not stats or stats.min == stats.max:
                return cls(mean, np.empty((0, len(mean))), np.empty(0), np.empty(0))
            covariance = _compute_scatter_matrix(vectors, mean) / (stats["count"] - 1)

        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = np.maximum(variances[::-1][:n_components], 0)
        loadings = eigenvectors.T[::-1][:n_components]
        # An eigenvector's sign is arbitrary. Normalizing it keeps runs comparable.
        loadings *= np.sign(
            np.take_along_axis(loadings, np.abs(loadings).argmax(1)[:, None], 1)
        )
        return cls(mean, loadings, variances, variances / covariance.trace())

    def scores(self, vector_col: Column | str) -> Column:
        """Project an array column onto the principal components."""
        mean, loadings = self.mean, self.loadings
        if not len(loadings):
            return array().cast("array<double>")

        def project(batch: pa.Array) -> pa.Array:
            centred = batch.flatten().to_numpy().reshape(-1, len(mean)) - mean
            return to_lists(centred @ loadings.T)

        return arrow_udf(project, "array<double>")(vector_col)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to the tables that `load` reads."""
        components = zip(count(1), self.variances, self.shares, self.loadings)
        schema = "component int, variance double, share double, loadings array<double>"
        return {
            "components": create_small_table(spark, components, schema),
            "mean_vector": create_small_table(
                spark, [(self.mean,)], "mean array<double>"
            ),
        }

    @classmethod
    def load(cls, release: Release) -> "Projection":
        """Load a projection from a release that contains its `tables`."""
        mean = np.array(release.read("mean_vector").first().mean)
        table = release.read("components").toArrow().sort_by("component")
        loadings = np.array(table["loadings"].to_pylist()).reshape(
            table.num_rows, len(mean)
        )
        return cls(
            mean, loadings, table["variance"].to_numpy(), table["share"].to_numpy()
        )
