"""Exact column profiling for any table. NaN is treated as missing throughout.

Functions that accept ``described`` can reuse precomputed moments and quartiles: pass the result of
`descriptions.describe` for the relevant values, keyed by ``column_name``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.functions.numeric import TIE_DECIMALS, round_half_even
from starsieve.functions.sql import number, quote, text
from starsieve.operators.frequencies import Frequencies, Source, source_to_series
from starsieve.operators.joins import Lookup
from starsieve.operators.moments import compute_moments
from starsieve.operators.quantiles import QUARTILE_PROBABILITIES, quantiles
from starsieve.operators.series import (
    WEIGHT_COLUMN,
    as_doubles,
    weighted_count_sql,
    join_by_column,
    deduplicate_with_weights,
    nan_to_null,
    numeric_columns,
    aggregate_per_column,
    present_weight_columns,
    add_missing_column_rows,
)
from starsieve.session import stage

# Absolute skewness is classified as symmetric below the first threshold and high above the second.
SYMMETRIC_SKEW_THRESHOLD = 0.5
HIGH_SKEW_THRESHOLD = 1.0

# Merging partial aggregates introduces rounding error, so detect constant columns by min = max.
SAMPLE_STD_SQL = "if(min({x}) = max({x}) AND count({x}) > 1, 0D, stddev_samp({x}))"


def table_shape(df: DataFrame) -> DataFrame:
    """Count rows and columns."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def _with_schema(counts: DataFrame, schema: StructType) -> DataFrame:
    """Add position, type and ``n_null`` to each column's ``n_rows`` and ``n_non_null``."""
    names = ", ".join(text(field.name) for field in schema)
    types = ", ".join(text(field.dataType.simpleString()) for field in schema)
    ordinal_sql = f"int(array_position(array({names}), column_name))"
    return counts.selectExpr(
        "column_name",
        f"{ordinal_sql} AS ordinal",
        f"elt({ordinal_sql}, {types}) AS data_type",
        "n_rows",
        "n_rows - n_non_null AS n_null",
        "* EXCEPT (column_name, n_rows)",
    )


def schema_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and missing value count."""
    statistics = {"n_rows": "count(*)", "n_non_null": "count({x})"}
    return _with_schema(
        aggregate_per_column(nan_to_null(df), df.columns, **statistics), df.schema
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-missing value in a column."""
    values = nan_to_null(df.select(quote(column), *present_weight_columns(df))).dropna()
    return deduplicate_with_weights(values).withColumnRenamed(WEIGHT_COLUMN, "n")


def distinct_counts(source: Source) -> DataFrame:
    """Return `schema_info` plus the number of distinct non-missing values in each column."""
    count_exprs = {
        "n_rows": F.sum("n"),
        "n_non_null": F.expr("sum(if(is_missing, 0L, n))"),
        "n_distinct": F.expr("count_if(NOT is_missing)"),
    }
    by_column = Frequencies.of(source).table.groupBy("column_name")
    totals = by_column.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return _with_schema(
        add_missing_column_rows(totals, source.columns, list(count_exprs)),
        source.schema,
    )


def describe_numeric(source: Source, described: Lookup | None = None) -> DataFrame:
    """Return count, mean, sample std, min, max and exact quartiles for each numeric column."""
    columns = numeric_columns(source)
    if described:
        statistics = add_missing_column_rows(described.frame, columns, ["n"])
    else:
        series = source_to_series(source, columns)
        moments = add_missing_column_rows(compute_moments(series), columns, ["n"])
        statistics = join_by_column(moments, quantiles(series).drop("n"))
    return statistics.select(
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *QUARTILE_PROBABILITIES,
        "max_value",
    )


def profile_table(source: Source, described: Lookup | None = None) -> DataFrame:
    """Combine `distinct_counts` and `describe_numeric` into one row per column.

    Each column is scanned once to count its values, and all statistics come from those counts.
    """
    if not isinstance(source, Frequencies):
        source = Frequencies.of(source).without_slots().staged()
    return join_by_column(
        distinct_counts(source), describe_numeric(source, described).drop("n")
    )


def rank_columns(statistics: DataFrame, by: str) -> DataFrame:
    """Rank per-column statistics in descending order of ``by``, with nulls last."""
    order_sql = f"round({quote(by)}, {TIE_DECIMALS}) DESC NULLS LAST, column_name"
    return statistics.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_sql}) AS place"
    )


def column_skewness(
    source: Source, decimals: int = 3, described: Lookup | None = None
) -> DataFrame:
    """Rank and classify the numeric columns by bias-corrected sample skewness."""
    columns = numeric_columns(source)
    moments = (
        described.frame
        if described
        else compute_moments(source_to_series(source, columns))
    )
    sample_skewness_sql = (
        "CASE WHEN n >= 3 THEN skewness * sqrt(double(n) * (n - 1)) / (n - 2) END"
    )
    category_sql = f"""
        CASE WHEN abs(skewness) < {number(SYMMETRIC_SKEW_THRESHOLD)} THEN 'symmetric'
             WHEN abs(skewness) > {number(HIGH_SKEW_THRESHOLD)} THEN 'high'
             WHEN skewness IS NOT NULL THEN 'moderate' END"""
    return rank_columns(
        add_missing_column_rows(
            moments.select("column_name", "n", "skewness"), columns, ["n"]
        )
        .withColumn("skewness", F.expr(sample_skewness_sql))
        .withColumn("skewness", round_half_even("skewness", decimals))
        .withColumn("verdict", F.expr(category_sql)),
        by="skewness",
    )


def range_and_mode(source: Source, columns: Sequence[str]) -> DataFrame:
    """Return each column's min, max, mode (the smallest value on ties) and distinct count."""
    counts = deduplicate_with_weights(source_to_series(source, columns))
    modes = counts.groupBy("column_name").agg(
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(f"min(struct(-{WEIGHT_COLUMN}, value)).value AS mode_value"),
        F.expr(f"max({WEIGHT_COLUMN}) AS mode_count"),
        F.expr("count(*) AS n_distinct"),
    )
    return add_missing_column_rows(modes, columns, ["mode_count", "n_distinct"])


def sign_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts of zero, negative and positive values, and their percentages of all rows."""
    predicates = {"zero": "{x} = 0", "negative": "{x} < 0", "positive": "{x} > 0"}
    row_count_sql = weighted_count_sql(df)
    count_exprs = {
        sign: weighted_count_sql(df, predicates[sign]) for sign in predicates
    }
    return aggregate_per_column(
        as_doubles(df, columns),
        columns,
        n_rows=row_count_sql,
        **{f"n_{sign}": expr for sign, expr in count_exprs.items()},
        **{
            f"pct_{sign}": f"try_divide(100D * {expr}, {row_count_sql})"
            for sign, expr in count_exprs.items()
        },
    )


def _stage_target_counts(df: DataFrame, target: str) -> DataFrame:
    """Return the target column as a weighted table, staging it unless it is already weighted."""
    values = as_doubles(df, [target])
    return (
        values
        if WEIGHT_COLUMN in values.columns
        else stage(deduplicate_with_weights(values), "target")
    )


def target_summary(
    df: DataFrame, target: str, described: Lookup | None = None
) -> DataFrame:
    """Summarise a regression target in one row: range, central tendency, spread and sign counts."""
    target_counts = _stage_target_counts(df, target)
    return join_by_column(
        sign_shares(target_counts, [target]),
        describe_numeric(target_counts, described).select(
            "column_name", "mean", "std", "median"
        ),
        range_and_mode(target_counts, [target]),
    ).select(
        *(
            "n_rows",
            "min_value",
            "max_value",
            "mean",
            "median",
            "mode_value",
            "std",
            "n_distinct",
        ),
        *(
            "n_zero",
            "n_negative",
            "n_positive",
            "pct_zero",
            "pct_negative",
            "pct_positive",
        ),
    )


def positive_target_summary(
    df: DataFrame, target: str, described: Lookup | None = None
) -> DataFrame:
    """Count rows by the sign of the target and summarise its positive values in one row."""
    target_counts = _stage_target_counts(df, target)
    positive_stats = describe_numeric(
        target_counts.where(f"{quote(target)} > 0"), described
    )
    return join_by_column(
        sign_shares(target_counts, [target]), positive_stats
    ).selectExpr(
        *("n_rows", "n_positive", "n_zero", "n_negative", "pct_positive"),
        "min_value AS min_positive",
        "max_value AS max_positive",
        "mean AS mean_positive",
        "median AS median_positive",
    )
