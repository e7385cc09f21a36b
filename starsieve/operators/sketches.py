"""Approximate column profiles that need one scan and shuffle only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, spark_partition_id

from starsieve.functions.sql import number
from starsieve.operators.series import (
    as_doubles,
    nan_to_null,
    aggregate_per_column,
    add_missing_column_rows,
)

# A scan can have a million tasks. Their sketches are first merged in this many groups, so that no
# single task has to merge them all.
MERGE_GROUPS = 512

# HyperLogLog precision. Gives distinct counts a standard error of about 0.6%.
DISTINCT_REGISTER_BITS = 15

# KLL sketch size. Keeps the normalised rank error within 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def _build_partial_sketches(frame: DataFrame, **partial_aggs: str) -> GroupedData:
    """Aggregate every column within each merge group, and group the results by column."""
    merge_group = spark_partition_id() % MERGE_GROUPS
    return aggregate_per_column(
        frame, frame.columns, [merge_group], **partial_aggs
    ).groupBy("column_name")


def approx_quartiles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's approximate quartiles and its exact count, minimum and maximum."""
    merged = _build_partial_sketches(
        as_doubles(frame, columns),
        n="count({x})",
        low="min({x})",
        high="max({x})",
        sketch=f"kll_sketch_agg_double({{x}}, {QUANTILE_SKETCH_SIZE})",
    ).agg(
        expr("sum(n) AS n"),
        expr("min(low) AS min_value"),
        expr("max(high) AS max_value"),
        expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    estimates = merged.where("n > 0").selectExpr(
        "column_name",
        "n",
        "min_value",
        "kll_sketch_get_quantile_double(sketch, 0.25D) AS q1",
        "kll_sketch_get_quantile_double(sketch, 0.5D) AS median",
        "kll_sketch_get_quantile_double(sketch, 0.75D) AS q3",
        "max_value",
    )
    return add_missing_column_rows(estimates, columns, ["n"])


def approx_distinct_counts(frame: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and an exact ``is_constant`` flag."""
    estimates = _build_partial_sketches(
        nan_to_null(frame),
        n="count({x})",
        sketch=f"hll_sketch_agg(nvl2({{x}}, xxhash64({{x}}), NULL), {DISTINCT_REGISTER_BITS})",
        varies="min({x}) < max({x})",
        lowest="nvl2(min({x}), xxhash64(min({x})), NULL)",
    ).agg(
        expr("sum(n) AS n_non_null"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        expr("NOT any(varies) AND min(lowest) = max(lowest) AS is_constant"),
    )
    return add_missing_column_rows(
        estimates, frame.columns, ["n_non_null", "n_distinct"]
    ).fillna(False)


def approx_frequent_values(
    frame: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find all values with a relative frequency above ``support``, and none below half of it.

    The frequent-items sketch overcounts by at most ``3.5 * n / max_tracked``, which is kept under a
    quarter of the support. Filtering at three quarters of the support thus gives both guarantees.
    """
    max_tracked = math.ceil(14 / support)
    top_k = math.ceil(2 / support) + 1
    merged = _build_partial_sketches(
        as_doubles(frame, columns),
        n="count({x})",
        sketch=f"approx_top_k_accumulate({{x}} + 0D, {max_tracked})",
    ).agg(
        expr("sum(n) AS n"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_items_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, frequency)"
    )
    return (
        merged.selectExpr("column_name", "n", top_items_sql)
        .where(f"value IS NOT NULL AND frequency > {number(0.75 * support)} * n")
        .select("column_name", "value", "n", "frequency")
    )
