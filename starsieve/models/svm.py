"""Lightweight shape classifier: one-vs-rest linear SVMs on PCA features."""

from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from starsieve.functions.arrays import from_binary, to_lists
from starsieve.functions.categories import encode_category
from starsieve.functions.sql import number, text
from starsieve.models.classes import count_rows_by_class, compute_class_weights
from starsieve.models.components import Projection
from starsieve.session import cached, run_concurrently
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

N_COMPONENTS = 20
REGULARISATION = 0.03
MAX_ITERATIONS = 25


class DecisionBoundary(NamedTuple):
    """The one-vs-rest separating hyperplane for a class."""

    coarse_class: str
    intercept: float
    weights: list[float]


def _sqrt_stretch(thumbnail_col: str) -> Column:
    """Scale pixels to [0, 1] and take the square root to boost faint arms relative to the core."""

    def stretch(batch: pa.Array) -> pa.Array:
        return to_lists(np.sqrt(from_binary(batch) / 255))

    return arrow_udf(stretch, "array<double>")(thumbnail_col)


def _with_features(df: DataFrame, projection: Projection) -> DataFrame:
    # Rotating a galaxy flips the sign of many PCA scores, so include their absolute values too.
    return df.withColumn(
        "_features", projection.scores(_sqrt_stretch("thumbnail"))
    ).withColumn(
        "_features",
        expr("concat(_features, transform(_features, score -> abs(score)))"),
    )


def _fit_boundary(examples: DataFrame, name: str) -> DecisionBoundary:
    labelled_df = examples.withColumn(
        "label", expr(f"double(coarse_class = {text(name)})")
    )
    model = LinearSVC(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, weightCol="weight"
    ).fit(labelled_df)
    return DecisionBoundary(
        name, model.intercept, model.coefficients.toArray().tolist()
    )


@dataclass(frozen=True)
class ShapeSvm:
    """Classifier that assigns each ``thumbnail`` the class with the largest decision margin."""

    THUMBNAIL_SIZE: ClassVar[int] = 10

    projection: Projection
    boundaries: list[DecisionBoundary]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ShapeSvm":
        """Fit on ``thumbnail`` and ``coarse_class`` without repartitioning the input."""
        class_counts = count_rows_by_class(train_df)
        vectors_df = train_df.select(_sqrt_stretch("thumbnail").alias("levels"))
        projection = Projection.fit(vectors_df, "levels", N_COMPONENTS)
        if len(class_counts) < 2 or not len(projection.loadings):
            return cls(
                projection,
                [
                    DecisionBoundary(name, float(n), [])
                    for name, n in class_counts.items()
                ],
            )

        examples = _with_features(train_df, projection).select(
            "coarse_class",
            array_to_vector(col("_features")).alias("features"),
            encode_category("coarse_class", compute_class_weights(class_counts)).alias(
                "weight"
            ),
        )
        with cached(examples):
            fit_tasks = [
                partial(_fit_boundary, examples, name) for name in class_counts
            ]
            return cls(projection, run_concurrently(train_df.sparkSession, fit_tasks))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``thumbnail`` with ``predicted_class`` (null if the model has no boundaries)."""
        if not self.boundaries:
            return df.withColumn("predicted_class", expr("string(NULL)")).drop(
                "thumbnail"
            )

        def build_margin_sql(boundary: DecisionBoundary) -> str:
            terms = (
                f"{number(w)} * _features[{i}]" for i, w in enumerate(boundary.weights)
            )
            margin = " + ".join([number(boundary.intercept), *terms])
            return f"struct({margin} AS margin, {text(boundary.coarse_class)} AS name)"

        prediction_sql = f"array_max(array({', '.join(map(build_margin_sql, self.boundaries))})).name"
        scored_df = _with_features(df, self.projection).withColumn(
            "predicted_class", expr(prediction_sql)
        )
        return scored_df.drop("thumbnail", "_features")

    def save(self, release: Release) -> None:
        """Write the ``boundaries`` table and the projection tables to the release."""
        schema = "coarse_class string, intercept double, weights array<double>"
        release.write_all(
            boundaries=create_small_table(release.spark, self.boundaries, schema),
            **self.projection.tables(release.spark),
        )

    @classmethod
    def load(cls, release: Release) -> "ShapeSvm":
        """Load a model written by `save`."""
        boundaries = [
            DecisionBoundary(*row) for row in release.read("boundaries").collect()
        ]
        return cls(Projection.load(release), boundaries)
