"""Statistics that several reports need, computed once for the series of all of them.

A statistic takes the same number of jobs for any number of series. Stacking the series tables of
several reports therefore saves all but one of their searches, and the reports are left with
little more than picking their rows from a small result.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starsieve.functions.sql import quote
from starsieve.operators.joins import Lookup
from starsieve.operators.moments import compute_moments
from starsieve.operators.quantiles import quantiles
from starsieve.operators.series import WEIGHT_COLUMN, series_keys, weight_sql

_SOURCE_TABLE_COLUMN = "_origin"

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def describe(series: DataFrame) -> DataFrame:
    """Give the `moments` and the exact quartiles of each series in one row."""
    keys = series_keys(series)
    halves = _union_by_name(compute_moments(series), quantiles(series))
    figures = (F.max(name).alias(name) for name in halves.drop(*keys).columns)
    return halves.groupBy(*map(quote, keys)).agg(*figures)


def compute_over_union(
    statistic: Callable[[DataFrame], DataFrame], *tables: DataFrame
) -> list[Lookup]:
    """Apply a statistic to several series tables in one go, and give the result of each.

    The tables may differ in their keys and in whether they are weighted, and may be empty.
    """
    marked = (
        table.withColumns(
            {_SOURCE_TABLE_COLUMN: lit(number), WEIGHT_COLUMN: expr(weight_sql(table))}
        )
        for number, table in enumerate(tables)
    )
    stacked = reduce(_union_by_name, marked)
    results = Lookup.of(statistic(stacked))

    def result_of(number: int, table: DataFrame) -> Lookup:
        foreign = [key for key in series_keys(stacked) if key not in table.columns]
        return results.where(f"{_SOURCE_TABLE_COLUMN} = {number}").map(
            lambda rows: rows.drop(*foreign)
        )

    return [result_of(*numbered) for numbered in enumerate(tables)]
