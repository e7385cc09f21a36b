"""Drop rows with failed measurements, drop identifier columns and encode the object class.

Configured band and identifier columns that are missing from the input are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, translate, when

from starsieve.domain import (
    CHECKED_BANDS,
    CLASS_CODES,
    IDENTIFIERS,
    ROW_ID,
    SENTINEL,
    TARGET,
)
from starsieve.functions.categories import encode_category
from starsieve.functions.sql import number, quote
from starsieve.operators.series import (
    WEIGHT_COLUMN,
    weighted_count_sql,
    nan_to_null,
    aggregate_per_column,
    present_columns,
    require_columns,
    present_weight_columns,
)
from starsieve.sources.tables import create_small_table


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for sentinel filtering, identifier removal and class encoding."""

    bands: Sequence[str] = CHECKED_BANDS
    sentinel: float = SENTINEL
    identifiers: Sequence[str] = IDENTIFIERS
    class_codes: Mapping[str, int] = field(default_factory=CLASS_CODES.copy)


DEFAULT_RULES = CleaningRules()


def has_sentinel(frame: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a predicate for a sentinel in any checked band. Missing values do not match."""
    bands = present_columns(frame, rules.bands)
    # Parquet statistics may omit NaN. A plain comparison would be pushed down and could skip a
    # row group containing only sentinels and NaNs, incorrectly dropping the NaN rows.
    conditions = [
        f"nanvl({quote(band)}, NULL) <=> {number(rules.sentinel)}" for band in bands
    ]
    return expr(" OR ".join(conditions) or "false")


def sentinel_counts(
    frame: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count sentinel values in each checked band."""
    counts_df = aggregate_per_column(
        frame,
        present_columns(frame, rules.bands),
        n_sentinel=weighted_count_sql(frame, f"{{x}} = {number(rules.sentinel)}"),
    )
    return counts_df.withColumnRenamed("column_name", "band")


def drop_sentinel_rows(
    frame: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows with a sentinel value in any checked band."""
    return frame.where(~has_sentinel(frame, rules))


def drop_identifier_columns(
    frame: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop observation and instrument identifier columns."""
    return frame.drop(*present_columns(frame, rules.identifiers))


def encode_class(frame: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace ``class`` with ``class_code`` in the same position; unknown labels become null."""
    require_columns(frame, ["class"])
    encoded_df = frame.withColumn("class", encode_category("class", rules.class_codes))
    return encoded_df.withColumnRenamed("class", "class_code")


def clean_catalog(frame: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply all cleaning steps. They run in the scan stage and support streaming DataFrames."""
    valid_df = drop_identifier_columns(drop_sentinel_rows(frame, rules), rules)
    return encode_class(nan_to_null(valid_df), rules)


def with_column_roles(
    columns_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add each column's preprocessing ``role``, based on ``column_name`` and ``data_type``.

    The role is ``target`` for the target, ``dropped`` for identifiers, ``feature`` for the class
    and remaining numeric columns, and ``left_out`` for remaining string columns.
    """
    lower_name = translate("column_name", ascii_uppercase, ascii_lowercase)
    role = (
        when(lower_name == TARGET, "target")
        .when(
            lower_name.isin([identifier.lower() for identifier in rules.identifiers]),
            "dropped",
        )
        .when((lower_name == "class") | (col("data_type") != "string"), "feature")
        .otherwise("left_out")
    )
    return columns_df.withColumn("role", role)


def class_mapping(
    spark: SparkSession, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the class-to-code lookup table to store alongside encoded data."""
    return create_small_table(
        spark, rules.class_codes.items(), "class string, class_code int"
    )


def cleaning_report(
    frame: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return a one-row summary of what cleaning removes. Column counts exclude the row ID."""
    n_columns_before = len(frame.drop(ROW_ID, WEIGHT_COLUMN).columns)
    dropped_cols = present_columns(frame, rules.identifiers)
    flags_df = frame.select(
        has_sentinel(frame, rules).alias("failed"),
        encode_category("class", rules.class_codes).alias("code"),
        *present_weight_columns(frame),
    )
    return flags_df.selectExpr(
        f"{weighted_count_sql(flags_df)} AS rows_before",
        f"{weighted_count_sql(flags_df, 'failed')} AS rows_removed",
        f"{weighted_count_sql(flags_df, 'NOT failed')} AS rows_after",
        f"{n_columns_before} AS columns_before",
        f"{len(dropped_cols)} AS columns_removed",
        f"{n_columns_before - len(dropped_cols)} AS columns_after",
        f"{weighted_count_sql(flags_df, 'NOT failed AND code IS NULL')} AS rows_without_code",
    ).withColumn("dropped_columns", lit(dropped_cols).cast("array<string>"))
