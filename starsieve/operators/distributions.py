"""Aggregations for histograms, box plots and scatter plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starsieve.functions.sql import number, quote
from starsieve.operators.frequencies import Source, source_to_series
from starsieve.operators.joins import Lookup
from starsieve.operators.quantiles import QUARTILE_PROBABILITIES, quantiles
from starsieve.operators.series import (
    unpivot_with_target,
    weighted_count_sql,
    series_keys,
    weight_sql,
    add_missing_column_rows,
)

BINS = 50

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

_IS_OUTLIER = "value < fence_low OR value > fence_high"


def _axis_range_aggregates(axis: str) -> list[Column]:
    """Build aggregates for the bounds of an axis; a constant column gets a range of width one."""
    margin = f"if(min({axis}) = max({axis}), 0.5D, 0D)"
    return [
        expr(f"min({axis}) - {margin} AS {axis}_low"),
        expr(f"max({axis}) + {margin} AS {axis}_high"),
    ]


def _bin_edge_sql(axis: str, index: str, bins: int) -> str:
    return f"{axis}_low + ({index}) * (({axis}_high - {axis}_low) / {bins})"


def _with_bin(df: DataFrame, axis: str, bins: int) -> DataFrame:
    """Add ``<axis>_bin``, the index of the last bin whose lower edge is at or below the value.

    Uses binary search over the edges, since dividing by the bin width misplaces values on an edge.
    """
    if bins < 1:
        raise ValueError(f"bins must be positive, not {bins}")
    bin_col = f"{axis}_bin"
    df = df.withColumn(bin_col, lit(0))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate_bin = f"{bin_col} + {2**bit}"
        should_advance = f"{candidate_bin} < {bins} AND {_bin_edge_sql(axis, candidate_bin, bins)} <= {axis}"
        df = df.withColumn(
            bin_col, expr(f"if({should_advance}, {candidate_bin}, {bin_col})")
        )
    return df


def histogram(series: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins.

    Each bin includes ``bin_low`` and excludes ``bin_high``, except the last, which includes both.
    """
    keys = series_keys(series)
    quoted_keys = [*map(quote, keys)]
    bounds = Lookup.of(
        series.groupBy(*quoted_keys).agg(*_axis_range_aggregates("value"))
    )
    group_cols = [*quoted_keys, "value_low", "value_high"]
    binned_df = _with_bin(bounds.attach_to(series, keys), "value", bins)
    empty_bins_df = bounds.frame.selectExpr(
        *group_cols, f"explode(sequence(0, {bins - 1})) AS bin", "0L AS n"
    )
    return (
        empty_bins_df.union(
            binned_df.selectExpr(*group_cols, "value_bin", weight_sql(series))
        )
        .groupBy(*group_cols, "bin")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            *quoted_keys,
            "bin",
            f"{_bin_edge_sql('value', 'bin', bins)} AS bin_low",
            f"if(bin = {bins - 1}, value_high, {_bin_edge_sql('value', 'bin + 1', bins)}) AS bin_high",
            "n",
        )
    )


def scatter_density(
    df: DataFrame, columns: Sequence[str], target: str, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of each column against the target, to avoid plotting every row.

    Each grid covers the rows where both values are present. Empty bins are omitted.
    """
    points_df = unpivot_with_target(df, columns, target)
    bounds = Lookup.of(
        points_df.groupBy("column_name").agg(
            *_axis_range_aggregates("x"), *_axis_range_aggregates("y")
        )
    )
    binned_df = _with_bin(
        _with_bin(bounds.attach_to(points_df, ["column_name"]), "x", bins), "y", bins
    )
    return binned_df.groupBy("column_name", "x_bin", "y_bin").agg(expr("count(*) AS n"))


def _with_fences(
    series: DataFrame, df: DataFrame, quartiles: Lookup | None = None
) -> DataFrame:
    keys = series_keys(series)
    margin = f"{number(IQR_MULTIPLIER)} * (q3 - q1)"

    def compute_fences(quartiles_df: DataFrame) -> DataFrame:
        fence_exprs = f"q1 - {margin} AS fence_low", f"q3 + {margin} AS fence_high"
        return quartiles_df.selectExpr(
            *map(quote, keys), *QUARTILE_PROBABILITIES, *fence_exprs
        )

    return (
        (quartiles or Lookup.of(quantiles(series)))
        .map(compute_fences)
        .attach_to(df, keys)
    )


def box_stats(series: DataFrame, quartiles: Lookup | None = None) -> DataFrame:
    """Compute each series' exact quartiles, whiskers and outlier count.

    Each whisker extends to the most extreme value within its fence and never ends inside the box.
    Pass ``quartiles`` to reuse precomputed values.
    """
    return (
        _with_fences(series, series, quartiles)
        .groupBy(*map(quote, series_keys(series)))
        .agg(
            expr(f"{weighted_count_sql(series)} AS n"),
            expr("max(q1) AS q1"),
            expr("max(median) AS median"),
            expr("max(q3) AS q3"),
            expr("min(if(value >= fence_low, least(value, q1), q1)) AS whisker_low"),
            expr(
                "max(if(value <= fence_high, greatest(value, q3), q3)) AS whisker_high"
            ),
            expr(f"{weighted_count_sql(series, _IS_OUTLIER)} AS n_outliers"),
        )
    )


def column_box_stats(
    source: Source, columns: Sequence[str], quartiles: Lookup | None = None
) -> DataFrame:
    """Compute `box_stats` for each listed column, including columns with no values."""
    stats_df = box_stats(source_to_series(source, columns), quartiles)
    return add_missing_column_rows(stats_df, columns, ["n", "n_outliers"])


def box_outliers(series: DataFrame, identity: Sequence[str] = ()) -> DataFrame:
    """Return the values outside their series' Tukey fences, with ``side`` set to low or high.

    ``identity`` lists row identifier columns to keep in the output but exclude from grouping.
    """
    return (
        _with_fences(series.drop(*identity), series)
        .where(_IS_OUTLIER)
        .selectExpr(
            *map(quote, series.columns), "if(value < fence_low, 'low', 'high') AS side"
        )
    )
