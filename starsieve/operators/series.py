"""Helpers for computing column statistics in long and wide format.

A *series table* is in long format: each row has one non-null double in ``value``, and the other
columns form the series key. The same operator can therefore handle a single column, every column of
a table, or every column within every group, always in the same number of scans.

A table is *weighted* if it has `WEIGHT_COLUMN`, the number of identical rows that each row
represents. Reshaping preserves the weights and the statistics account for them, so many reports can
be computed from one pre-aggregated table.

A few ungrouped statistics are cheaper as a single wide aggregate; see `aggregate_per_column`.
Spark disables whole-stage code generation for aggregates with more than 100 fields, so a series
table is faster for many statistics over many columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType

from starsieve.functions.sql import quote, text

WEIGHT_COLUMN = "_weight"


def present_weight_columns(frame: DataFrame) -> list[str]:
    """Return ``[WEIGHT_COLUMN]`` if the DataFrame is weighted, otherwise an empty list."""
    return [WEIGHT_COLUMN] if WEIGHT_COLUMN in frame.columns else []


def weight_sql(frame: DataFrame) -> str:
    """Return the SQL expression for a row's weight, which is 1 in an unweighted DataFrame."""
    return WEIGHT_COLUMN if WEIGHT_COLUMN in frame.columns else "1L"


def weighted_count_sql(frame: DataFrame, condition: str = "true") -> str:
    """Return the SQL expression for the weighted count of rows matching a condition."""
    return f"coalesce(sum(if({condition}, {weight_sql(frame)}, 0L)), 0L)"


def deduplicate_with_weights(frame: DataFrame) -> DataFrame:
    """Deduplicate rows, storing each distinct row's weighted count in `WEIGHT_COLUMN`."""
    grouped = frame.groupBy(*map(quote, frame.drop(WEIGHT_COLUMN).columns))
    return grouped.agg(expr(f"{weighted_count_sql(frame)} AS {WEIGHT_COLUMN}"))


def numeric_columns(frame: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, including decimals but not the weight."""
    names = [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in names if name != WEIGHT_COLUMN]


def present_columns(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names found in the DataFrame, in its casing. Matching ignores case, like Spark."""
    columns_by_lower = {column.lower(): column for column in frame.columns}
    return [
        columns_by_lower[name.lower()]
        for name in names
        if name.lower() in columns_by_lower
    ]


def require_columns(frame: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ValueError if any required column is missing."""
    missing = [name for name in names if not present_columns(frame, [name])]
    if missing:
        raise ValueError(f"Required columns {missing} are missing from {frame.columns}")


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it and sort it above every number."""
    return frame.selectExpr(
        *(
            (
                f"nanvl({quote(field.name)}, NULL) AS {quote(field.name)}"
                if isinstance(field.dataType, DoubleType | FloatType)
                else quote(field.name)
            )
            for field in frame.schema
        )
    )


def as_doubles(
    frame: DataFrame, columns: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` cast to double with NaN as null, keeping ``by`` and weights unchanged."""
    cast_exprs = (
        f"nanvl(double({quote(name)}), NULL) AS {quote(name)}" for name in columns
    )
    return frame.selectExpr(
        *map(quote, by), *cast_exprs, *present_weight_columns(frame)
    )


def to_series(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into a series table keyed by ``by`` and ``column_name``."""
    id_columns = [*map(quote, by), *present_weight_columns(frame)]
    if not columns:
        return frame.selectExpr(*id_columns, "'' AS column_name", "0D AS value").limit(
            0
        )
    return (
        as_doubles(frame, columns, by)
        .unpivot(id_columns, [*map(quote, columns)], "column_name", "value")
        .where("value IS NOT NULL")
    )


def unpivot_with_target(
    frame: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Unpivot to ``column_name``, value ``x`` and target ``y``, dropping rows that lack either."""
    with_target = frame.selectExpr("*", f"nanvl(double({quote(target)}), NULL) AS _y")
    series = to_series(with_target.where("_y IS NOT NULL"), columns, by=["_y"])
    return series.selectExpr("column_name", "value AS x", "_y AS y")


def series_keys(series: DataFrame) -> list[str]:
    """Return the key columns that identify each series."""
    return [name for name in series.columns if name not in ("value", WEIGHT_COLUMN)]


def aggregate_per_column(
    frame: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[Column] = (),
    **statistics: str,
) -> DataFrame:
    """Compute SQL aggregates of ``{x}`` for many columns in one scan, one result row per column.

    Every column gets a row, even when the input is empty. With ``group_by``, it gets one row per
    group instead.
    """

    def build_struct_sql(name: str, column_sql: str) -> str:
        fields = (
            f"{text(alias)}, {sql.format(x=column_sql)}"
            for alias, sql in statistics.items()
        )
        return f"named_struct('column_name', {text(name)}, {', '.join(fields)})"

    if not columns:
        return frame.selectExpr(
            f"inline(array({build_struct_sql('', 'double(NULL)')}))"
        ).limit(0)
    structs = ", ".join(build_struct_sql(name, quote(name)) for name in columns)
    return (
        frame.groupBy(*group_by)
        .agg(expr(f"array({structs}) AS _rows"))
        .selectExpr("inline(_rows)")
    )


def join_by_column(left: DataFrame, *others: DataFrame) -> DataFrame:
    """Left-join results on ``column_name``. With one row per column, they are safe to broadcast."""
    for other in others:
        left = left.join(broadcast(other), "column_name", "left")
    return left


def add_missing_column_rows(
    statistics: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column without values: zero in ``count_columns`` and null elsewhere."""
    name_literals = ", ".join(map(text, columns))
    expected_rows = statistics.sparkSession.sql(
        f"SELECT explode(CAST(array({name_literals}) AS array<string>)) AS column_name"
    )
    return join_by_column(expected_rows, statistics).fillna(0, list(count_columns))
