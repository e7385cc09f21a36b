"""Gaussian kernel density estimation (KDE), as used in violin plots.

Each kernel is evaluated only at grid points within its cutoff radius. The bandwidth shrinks as a
series grows, so a very large series needs about one kernel evaluation per value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.numeric import DOUBLE_BITS
from starsieve.functions.sql import number, quote
from starsieve.operators.joins import Lookup
from starsieve.operators.moments import compute_moments
from starsieve.operators.series import WEIGHT_COLUMN, series_keys, weight_sql

GRID_POINTS = 100

# In exact mode, densities below this threshold are reported as zero.
DENSITY_FLOOR = 1e-12

# Binning at this resolution keeps the approximation error within 0.2% of the peak density.
BINS_PER_BANDWIDTH = 64


def _compute_kde_parameters(measured: DataFrame) -> DataFrame:
    """Compute each series' range, bandwidth (Scott's rule), kernel peak and cutoff radius."""
    # Truncate the kernel where it is too small to change a double-precision value above the floor.
    decay_ratio = (
        f"greatest(peak / {number(DENSITY_FLOOR)}, 1D) * pow(2, {DOUBLE_BITS + 1})"
    )
    return (
        measured.selectExpr("*", "min_value AS low", "max_value - min_value AS span")
        .drop("skewness", "min_value", "max_value")
        .withColumn(
            "bandwidth", expr("if(span > 0 AND std > 0, std * pow(n, -0.2D), NULL)")
        )
        .withColumn("peak", expr("1 / (bandwidth * sqrt(2 * pi()))"))
        .withColumn("reach", expr(f"bandwidth * sqrt(2 * ln({decay_ratio}))"))
    )


def _bin_values(values_df: DataFrame) -> DataFrame:
    """Bin the values and return each bin's weighted mean and total weight."""
    bin_idx = expr(f"floor((value - low) / bandwidth * {BINS_PER_BANDWIDTH})")
    weight = weight_sql(values_df)
    return values_df.groupBy(*map(quote, series_keys(values_df)), bin_idx).agg(
        expr(f"low + sum({weight} * (value - low)) / sum({weight}) AS value"),
        expr(f"sum({weight}) AS {WEIGHT_COLUMN}"),
    )


def _grid_position_sql(last_idx: int) -> str:
    return f"low + point * span / {last_idx}"


def _evaluate_kernels(values_df: DataFrame, last_idx: int) -> DataFrame:
    """Compute each value's kernel ``mass`` at every grid ``point`` within the cutoff radius."""
    points_sql = (
        "if(first_point <= last_point, sequence(first_point, last_point), NULL)"
    )
    return (
        values_df.selectExpr(
            "*",
            f"greatest(ceil((value - low - reach) / span * {last_idx}), 0) AS first_point",
            f"least(floor((value - low + reach) / span * {last_idx}), {last_idx}) AS last_point",
        )
        .selectExpr("*", f"explode({points_sql}) AS point")
        .selectExpr(
            "*", f"({_grid_position_sql(last_idx)} - value) / bandwidth AS distance"
        )
        .selectExpr(
            "*", f"{weight_sql(values_df)} * exp(-distance * distance / 2) AS mass"
        )
    )


def density(
    series: DataFrame,
    n_points: int = GRID_POINTS,
    exact: bool = True,
    measured: Lookup | None = None,
) -> DataFrame:
    """Evaluate each series' KDE on an evenly spaced grid from its minimum to its maximum.

    Returns ``point``, its ``value`` and ``density``, and the series' ``n`` and ``mean``. The density
    is null for a constant series. With ``exact=False``, values are binned first so that kernel
    evaluations no longer scale with the row count. Pass the output of `compute_moments` as
    ``measured`` to reuse precomputed moments.
    """
    if n_points < 2:
        raise ValueError(f"points must be at least 2, not {n_points}")
    keys, last_idx = series_keys(series), n_points - 1
    quoted_keys = [*map(quote, keys)]
    kde_params = (measured or Lookup.of(compute_moments(series))).map(
        _compute_kde_parameters
    )

    values_df = kde_params.where("bandwidth IS NOT NULL").attach_to(series, keys)
    zero_grid_df = kde_params.frame.selectExpr(
        *quoted_keys, f"explode(sequence(0L, {last_idx}))", "0D"
    )
    kernel_sums_df = (
        _evaluate_kernels(values_df if exact else _bin_values(values_df), last_idx)
        .select(*quoted_keys, "point", "mass")
        .union(zero_grid_df)
        .groupBy(*quoted_keys, "point")
        .agg(expr("sum(mass) AS mass"))
    )
    density_floor = number(DENSITY_FLOOR if exact else 0)
    return kde_params.attach_to(kernel_sums_df, keys).selectExpr(
        *quoted_keys,
        "int(point) AS point",
        f"{_grid_position_sql(last_idx)} AS value",
        f"if(peak * mass / n < {density_floor}, 0D, peak * mass / n) AS density",
        "n",
        "mean",
    )
