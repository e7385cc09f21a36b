"""Class counts and class imbalance weights shared by the shape classifiers."""

import math

from pyspark.sql import DataFrame

from starsieve.domain import COARSE_CLASSES

CLASSES = tuple(COARSE_CLASSES.values())


def count_rows_by_class(train_df: DataFrame) -> dict[str, int]:
    """Count the rows of each coarse class present in the data, in `CLASSES` order."""
    labelled_df = train_df.where(train_df.coarse_class.isin(*CLASSES))
    class_counts = dict(labelled_df.groupBy("coarse_class").count().collect())
    return {name: class_counts[name] for name in CLASSES if name in class_counts}


def compute_class_weights(class_counts: dict[str, int]) -> dict[str, float]:
    """Compute inverse square root frequency class weights, normalized to a mean of 1 over rows.

    Full balancing would amplify label noise in rare classes.
    """
    n_rows = sum(class_counts.values())
    sqrt_sum = sum(map(math.sqrt, class_counts.values()))
    return {
        name: n_rows / sqrt_sum / math.sqrt(count)
        for name, count in class_counts.items()
    }
