"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Sequence
from itertools import chain, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.sql import quote, text
from starsieve.operators.comoments import all_pair_moments
from starsieve.operators.series import as_doubles, numeric_columns
from starsieve.sources.tables import create_small_table

# Up to this many columns, unpivoting pairs is cheaper than leaving the JVM for matrix products.
MAX_UNPIVOT_COLUMNS = 12

# Above this R squared, a column is treated as perfectly collinear and its VIF is null.
EXACT_FIT_THRESHOLD = 0.999999

# Relative variance below which a linear combination of standardised columns is rounding noise.
NOISE_VARIANCE = 1e-13


def pair_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, means, variances and covariance of each column pair in one scan.

    A variance is null if its column is constant over the pair's rows. Returns one row per pair and
    group. Without grouping, every pair gets a row even if the input is empty.
    """
    group_cols = [*map(quote, by)]
    aliases = {name: f"_{i}" for i, name in enumerate(dict.fromkeys(chain(*pairs)))}
    doubles_df = as_doubles(df, aliases, by).toDF(*by, *aliases.values())
    if not by:
        null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
            *["NULL"] * len(aliases)
        )
        doubles_df = doubles_df.union(null_row_df)
    pairs_sql = ", ".join(
        f"({aliases[x]}, {aliases[y]}) AS `{i}`" for i, (x, y) in enumerate(pairs, 1)
    )
    # Only SQL UNPIVOT supports multiple value columns; the DataFrame API does not.
    unpivoted_df = df.sparkSession.sql(
        f"SELECT * FROM {{doubles}} UNPIVOT INCLUDE NULLS ((x, y) FOR pair IN ({pairs_sql}))",
        doubles=doubles_df,
    )
    names_x, names_y = (", ".join(map(text, names)) for names in zip(*pairs))
    return (
        unpivoted_df.selectExpr(
            *group_cols, "pair", "nvl2(y, x, NULL) AS x", "nvl2(x, y, NULL) AS y"
        )
        .groupBy(*group_cols, "pair")
        .agg(
            expr(f"elt(int(pair), {names_x}) AS column_x"),
            expr(f"elt(int(pair), {names_y}) AS column_y"),
            expr("count(x) AS n"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("if(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
            expr("if(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
            expr("covar_pop(x, y) AS covariance"),
        )
        .drop("pair")
    )


def _correlations_from_moments(
    moments_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    # Spark's built-in corr raises an error on a constant column in ANSI mode.
    ratio_sql = "try_divide(covariance, sqrt(variance_x) * sqrt(variance_y)) AS ratio"
    return moments_df.selectExpr("*", ratio_sql).selectExpr(
        *map(quote, by),
        "column_x",
        "column_y",
        "n",
        "if(column_x = column_y OR abs(ratio) > 1, sign(ratio), ratio) AS corr",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Correlate every ordered pair of columns (default: all numeric columns) in one scan.

    The upper triangle is computed and then mirrored. ``corr`` is null if a pair has fewer than two
    complete rows or either column is constant over those rows.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        raise ValueError(f"There is no numeric column to correlate among {df.columns}")
    if len(columns) > MAX_UNPIVOT_COLUMNS:
        moments_df = all_pair_moments(df, columns)
    else:
        moments_df = pair_moments(df, list(combinations_with_replacement(columns, 2)))
    upper_triangle_df = _correlations_from_moments(moments_df)
    symmetric_pairs_sql = (
        "array_distinct(array(array(column_x, column_y), array(column_y, column_x)))"
    )
    return upper_triangle_df.selectExpr(
        f"explode({symmetric_pairs_sql}) AS pair", "n", "corr"
    ).selectExpr("pair[0] AS column_x", "pair[1] AS column_y", "n", "corr")


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each column with the target, over the whole table or within groups."""
    moments_df = pair_moments(df, [(column, target) for column in columns], by)
    return (
        _correlations_from_moments(moments_df, by)
        .drop("column_y")
        .withColumnRenamed("column_x", "column_name")
    )


def _r2_from_covariance(covariance: np.ndarray) -> list[float | None]:
    """Return the R squared of each column regressed on the others, or None if it is constant."""
    non_constant = np.flatnonzero(covariance.diagonal() > 0)
    std = np.sqrt(covariance.diagonal()[non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(std, std)
    r2_scores = [None] * len(covariance)
    for target_idx, column_idx in enumerate(non_constant):
        is_predictor = np.arange(len(non_constant)) != target_idx
        target_corr = correlation[is_predictor, target_idx]
        coefficients = np.linalg.lstsq(
            correlation[np.ix_(is_predictor, is_predictor)], target_corr, NOISE_VARIANCE
        )[0]
        r2_scores[column_idx] = float(np.clip(coefficients @ target_corr, 0, 1))
    return r2_scores


def collinearity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Regress each column on all the others in one scan, using only complete rows.

    Returns ``n``, ``r2`` and the variance inflation factor ``vif``; the last two are null for a
    constant column. Constant and redundant predictors do not affect the fit. Only the pairwise
    moments are collected to the driver.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    moments = pair_moments(as_doubles(df, columns).dropna(), pairs).collect()
    covariance = np.zeros((len(columns), len(columns)))
    for pair in moments:
        x = columns.index(pair.column_x)
        y = columns.index(pair.column_y)
        if pair.variance_x and pair.variance_y:
            covariance[x, y] = covariance[y, x] = pair.covariance
    rows = [
        (
            name,
            moments[0].n,
            r2,
            None if r2 is None or r2 > EXACT_FIT_THRESHOLD else 1 / (1 - r2),
        )
        for name, r2 in zip(columns, _r2_from_covariance(covariance))
    ]
    schema = "column_name string, n bigint, r2 double, vif double"
    return create_small_table(df.sparkSession, rows, schema)
