"""Single-scan mean, standard deviation and skewness for weighted or unweighted series tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starsieve.functions.sql import quote
from starsieve.operators.series import WEIGHT_COLUMN, series_keys


def _merge_partial_moments(partial_moments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the partial central moments of each series, weighting rows by `WEIGHT_COLUMN`."""
    window_sql = f"OVER (PARTITION BY {', '.join(keys)})" if keys else "OVER ()"
    return (
        partial_moments.withColumn("n", col("n") * col(WEIGHT_COLUMN))
        .withColumn("centre", expr(f"sum(n * mean) {window_sql} / sum(n) {window_sql}"))
        .withColumn("shift", expr("mean - centre"))
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("max(centre) AS mean"),
            expr("sum(n * (second + shift * shift)) / sum(n) AS second"),
            expr(
                "sum(n * (third + 3 * shift * second + pow(shift, 3))) / sum(n) AS third"
            ),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )
    )


def compute_moments(series: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, population ``skewness``, min and max per series.

    Spark's numerically stable moment aggregates don't support weights, so rows are aggregated by
    weight and the partial results are merged. A total count of n yields fewer than sqrt(2n) groups.
    """
    keys = [*map(quote, series_keys(series))]
    is_weighted = WEIGHT_COLUMN in series.columns
    partial_moments = series.groupBy(
        *keys, *([WEIGHT_COLUMN] if is_weighted else [])
    ).agg(
        expr("count(*) AS n"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS second"),
        expr("coalesce(skewness(value), 0D) * pow(var_pop(value), 1.5D) AS third"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    # Merging partial aggregates introduces rounding error, so detect constant series by min = max.
    return (
        _merge_partial_moments(partial_moments, keys)
        if is_weighted
        else partial_moments
    ).selectExpr(
        *keys,
        "n",
        "mean",
        "sqrt(try_divide(if(min_value = max_value, 0D, second) * n, n - 1)) AS std",
        "if(min_value = max_value, 0D, try_divide(third, pow(second, 1.5D))) AS skewness",
        "min_value",
        "max_value",
    )
