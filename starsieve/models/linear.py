"""Univariate least-squares regression on each feature: a simple, interpretable baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.models.metrics import rmse
from starsieve.operators.correlation import pair_moments
from starsieve.operators.joins import Lookup
from starsieve.operators.series import unpivot_with_target, join_by_column
from starsieve.operators.splitting import filter_test_rows, filter_train_rows


def fit_univariate_regressions(
    train_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Regress the target on each feature separately, in a single scan.

    A constant feature gets a null slope and intercept.
    """
    slope = "try_divide(nvl2(variance_y, covariance, 0D), variance_x)"
    return pair_moments(
        train_df, [(feature, target) for feature in features]
    ).selectExpr(
        "column_x AS column_name",
        "n AS n_train",
        f"{slope} AS slope",
        f"mean_y - {slope} * mean_x AS intercept",
        f"try_divide({slope} * covariance, variance_y) AS r2_train",
    )


def evaluate_univariate_regressions(
    split_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit the regressions on the training split and evaluate them on the test split."""
    models = Lookup.of(
        fit_univariate_regressions(filter_train_rows(split_df), features, target)
    )
    test_metrics_df = (
        models.attach_to(
            unpivot_with_target(filter_test_rows(split_df), features, target),
            ["column_name"],
        )
        .withColumn("prediction", expr("intercept + slope * x"))
        .groupBy("column_name")
        .agg(expr("count(*) AS n_test"), rmse("y", "prediction").alias("rmse_test"))
    )
    return (
        join_by_column(models.frame, test_metrics_df)
        .fillna(0, ["n_test"])
        .select(
            "column_name",
            "n_train",
            "n_test",
            "slope",
            "intercept",
            "r2_train",
            "rmse_test",
        )
    )
