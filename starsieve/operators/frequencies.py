"""Per-column value frequencies, computed once and reused for multiple statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructType,
)

from starsieve.functions.sql import quote, text
from starsieve.operators.series import WEIGHT_COLUMN, nan_to_null, to_series
from starsieve.session import stage

# Each value is stored in the column matching its type, so long identifiers don't lose precision.
VALUE_COLUMN_TYPES = {
    "integer_value": "decimal(20,0)",
    "double_value": "double",
    "text_value": "string",
}


def _value_column_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DoubleType | FloatType):
        return "double_value"
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if isinstance(data_type, IntegralType) or (
        is_integral_decimal and data_type.precision <= 20
    ):
        return "integer_value"
    return "text_value"


def _counts_by_type(df: DataFrame, subset: Column | None) -> Iterator[DataFrame]:
    """Yield value counts for one data type at a time, which keeps the shuffle keys narrow."""
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    count_exprs = {"n": count("*")} | (
        {} if subset is None else {"n_subset": count_if("_chosen")}
    )
    df = nan_to_null(df).withColumn("_chosen", lit(False) if subset is None else subset)
    for data_type, names in columns_by_type.items():
        # Nearly every value is shuffled, so identify its column by position instead of by name.
        exploded = df.selectExpr(
            "_chosen", f"posexplode(array({', '.join(map(quote, names))}))"
        )
        counts = exploded.groupBy("pos", "col").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        typed_value_exprs = (
            f"CAST({'col' if column == _value_column_for_type(data_type) else 'NULL'} AS {sql_type}) AS {column}"
            for column, sql_type in VALUE_COLUMN_TYPES.items()
        )
        name_sql = f"elt(pos + 1, {', '.join(map(text, names))}) AS column_name"
        value_sql = f"double({'col' if isinstance(data_type, NumericType) else 'NULL'}) AS value"
        yield counts.selectExpr(
            name_sql,
            *typed_value_exprs,
            value_sql,
            "col IS NULL AS is_missing",
            *count_exprs,
        )


@dataclass(frozen=True)
class Frequencies:
    """Value counts for a table with the given ``schema``.

    ``table`` contains ``column_name``, the columns in `VALUE_COLUMN_TYPES`, ``value`` (numeric
    values cast to double) and the count ``n``. A row with ``is_missing`` set counts the column's
    missing values, including NaN.
    """

    table: DataFrame
    schema: StructType

    @classmethod
    def of(cls, source: "Source", subset: Column | None = None) -> "Frequencies":
        """Compute value counts, or return ``source`` unchanged if it is already a `Frequencies`.

        If ``subset`` is given, the DataFrame rows matching it are also counted separately.
        """
        if isinstance(source, Frequencies):
            return source
        return cls(
            reduce(DataFrame.union, _counts_by_type(source, subset)), source.schema
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def staged(self) -> "Frequencies":
        """Materialise the counts so that later queries don't rescan the source table."""
        return replace(self, table=stage(self.table, "frequencies"))

    def without_slots(self) -> "Frequencies":
        """Drop the typed value columns, which only `present_values` needs."""
        return replace(self, table=self.table.drop(*VALUE_COLUMN_TYPES))

    def in_subset(self) -> "Frequencies":
        """Return the counts for the rows that matched the ``subset`` predicate."""
        table = self.table.where("n_subset > 0").withColumn("n", col("n_subset"))
        return replace(self, table=table)

    def present_values(self) -> DataFrame:
        """Return the counts of non-missing values."""
        return self.table.where("NOT is_missing").select(
            "column_name", *VALUE_COLUMN_TYPES, "n"
        )

    def series(self, columns: Sequence[str]) -> DataFrame:
        """Return the given numeric columns as a weighted series table."""
        numeric_counts = self.table.where(
            col("column_name").isin(list(columns)) & isnotnull("value")
        )
        return numeric_counts.selectExpr(
            "column_name", "value", f"n AS {WEIGHT_COLUMN}"
        )


# Single-column statistics can be computed from either raw rows or precomputed value counts.
Source = DataFrame | Frequencies


def source_to_series(source: Source, columns: Sequence[str]) -> DataFrame:
    """Convert numeric columns to a series table keyed by ``column_name``."""
    return (
        source.series(columns)
        if isinstance(source, Frequencies)
        else to_series(source, columns)
    )
