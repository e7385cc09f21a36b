"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.sql import quote, text


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return expr(f"sqrt(avg(pow({quote(prediction_col)} - {quote(label_col)}, 2)))")


def regression_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return the row count, RMSE, MAE and R squared as a single row."""
    error = f"{quote(prediction_col)} - {quote(label_col)}"
    return scored_df.dropna(subset=[quote(label_col)]).agg(
        expr("count(*) AS n"),
        rmse(label_col, prediction_col).alias("rmse"),
        expr(f"avg(abs({error})) AS mae"),
        expr(
            f"1 - try_divide(avg(pow({error}, 2)), var_pop({quote(label_col)})) AS r2"
        ),
    )


def class_metrics(
    train_df: DataFrame, scored_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return counts, precision and recall per class, since overall metrics can mask rare classes.

    Both inputs must have ``coarse_class``, and ``scored_df`` must also have ``predicted_class``.
    """
    combined_df = scored_df.selectExpr(
        "coarse_class", "predicted_class", "true AS tested"
    ).union(train_df.selectExpr("coarse_class", "NULL", "false"))
    counts_sql = ", ".join(
        f"""{name},
            count_if(coarse_class = {name} AND NOT tested),
            count_if(coarse_class = {name} AND tested),
            count_if(predicted_class = {name}),
            count_if(predicted_class = {name} AND coarse_class = {name})"""
        for name in map(text, classes)
    )
    columns = "coarse_class, n_train, n_test, n_predicted, n_correct"
    return combined_df.selectExpr(
        f"stack({len(classes)}, {counts_sql}) AS ({columns})"
    ).selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_test) AS recall",
    )


def confusion_matrix(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count rows per (actual, predicted) class pair, both raw and normalized by actual class."""
    counts_sql = ", ".join(
        f"""{actual}, {predicted},
            count_if(coarse_class = {actual} AND predicted_class = {predicted}),
            count_if(coarse_class = {actual})"""
        for actual, predicted in product(map(text, classes), repeat=2)
    )
    columns = "coarse_class, predicted_class, n, n_test"
    counts_df = scored_df.selectExpr(
        f"stack({len(classes) ** 2}, {counts_sql}) AS ({columns})"
    )
    return counts_df.selectExpr("*", "try_divide(n, n_test) AS share")
