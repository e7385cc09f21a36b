"""Exact quantiles for series of any size, without sorting or collecting a whole series.

Spark's ``percentile`` holds all distinct values of a group in one task. Here the first scan builds
a histogram of each series, whose cumulative counts identify the cells (bins) that contain the
requested positions. A second scan selects the values in those cells, typically a few percent. If a
cell is still too large to sort, these candidates are staged and iteratively binned into finer
cells. The input is therefore scanned twice regardless of its size, and only counts and the values
in the final cells are shuffled.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.numeric import round_to_bits
from starsieve.functions.sql import number, quote
from starsieve.operators.joins import Lookup
from starsieve.operators.series import series_keys, present_weight_columns, weight_sql
from starsieve.session import stage

QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN_PROBABILITY = {"median": 0.5}

# First-level cells, called zones, group values rounded to this many significant bits.
ZONE_BITS = 9
PARTS_PER_CELL = 4096
SORTABLE_VALUES = 250_000


def _with_zone(series: DataFrame) -> DataFrame:
    return series.withColumn("zone", round_to_bits("value", ZONE_BITS))


def _cell_aggregates(series: DataFrame) -> list[Column]:
    return [
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr(f"sum({weight_sql(series)}) AS size"),
        expr(f"sum(value * {weight_sql(series)}) AS total"),
    ]


def build_coarse_cells(series: DataFrame) -> DataFrame:
    """Bin each series into disjoint cells: ``zone``, ``low``, ``high``, ``size``, ``total``."""
    keys = map(quote, series_keys(series))
    return _with_zone(series).groupBy(*keys, "zone").agg(*_cell_aggregates(series))


def _values_in_cells(series: DataFrame, cells: Lookup) -> DataFrame:
    joined = cells.attach_to(_with_zone(series), [*series_keys(series), "zone"])
    return joined.where("value >= low AND value <= high")


def refine_cells(series: DataFrame, cells: Lookup) -> DataFrame:
    """Split multi-valued cells into finer cells that inherit their parent's extra columns."""
    inherited_columns = [
        quote(name) for name in cells.frame.drop("low", "high", "size", "total").columns
    ]
    binned = _values_in_cells(series, cells).selectExpr(
        *inherited_columns,
        "value",
        *present_weight_columns(series),
        "low AS parent",
        f"if(size <= {PARTS_PER_CELL}, value,"
        f" floor((value - low) / (high - low) * {PARTS_PER_CELL})) AS part",
    )
    subcells = binned.groupBy(*inherited_columns, "parent", "part").agg(
        *_cell_aggregates(series)
    )
    return subcells.drop("parent", "part")


def _find_bracketing_cells(
    series: DataFrame, positions: Collection[str]
) -> tuple[Lookup, DataFrame]:
    """Find small or single-valued cells that contain the values on both sides of each position.

    For each cell, ``below`` is the number of values in lower cells and ``n`` is the series size.
    Also returns a series table that contains at least the values of the multi-valued cells.
    """
    keys = ", ".join(map(quote, series_keys(series)))
    covers_position = " OR ".join(
        f"({pos} > below - 1 AND {pos} < below + size)" for pos in positions
    )
    cells = Lookup.of(
        build_coarse_cells(series)
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {keys} ORDER BY low) - size AS below",
            f"sum(size) OVER (PARTITION BY {keys}) AS n",
        )
        .where(covers_position)
    )
    too_large = f"low < high AND size > {SORTABLE_VALUES}"
    if not cells.any(too_large):
        return cells, series

    candidates = _values_in_cells(series, cells.where("low < high"))
    series = stage(
        candidates.select(*map(quote, series.columns)), "quantile-candidates"
    )
    offset_in_parent = (
        f"sum(size) OVER (PARTITION BY {keys}, below ORDER BY low) - size"
    )
    while cells.any(too_large):
        refined = (
            refine_cells(series, cells.where(too_large))
            .withColumn("below", expr(f"below + {offset_in_parent}"))
            .where(covers_position)
        )
        cells = Lookup.of(refined.unionByName(cells.frame.where(f"NOT ({too_large})")))
    return cells, series


def _value_at_sql(position: str) -> str:
    return f"max(if({position} >= below AND {position} < below + size, value, NULL))"


def order_statistics(series: DataFrame, positions: Mapping[str, str]) -> DataFrame:
    """Return each series' size ``n`` and its value at each named, zero-based sorted position.

    Each position is a SQL expression in ``n``. Fractional positions are linearly interpolated.
    """
    keys = [*map(quote, series_keys(series))]
    positions = {name: f"({position})" for name, position in positions.items()}
    cells, candidates = _find_bracketing_cells(series, positions.values())

    values_to_sort = _values_in_cells(candidates, cells.where("low < high"))
    single_value_cells = cells.frame.where("low = high")
    cell_window = (
        f"PARTITION BY {', '.join(keys)}, below ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    ranked = (
        values_to_sort.selectExpr(
            *keys, "n", "below", f"{weight_sql(series)} AS size", "value"
        )
        .union(single_value_cells.select(*keys, "n", "below", "size", "low"))
        .repartition(*keys)
        .withColumn("below", expr(f"below + sum(size) OVER ({cell_window}) - size"))
    )

    def interpolate(name: str, position: str) -> Column:
        lower = _value_at_sql(f"floor({position})")
        upper = _value_at_sql(f"ceil({position})")
        fraction = f"{position} - floor({position})"
        return expr(f"{lower} + ({upper} - {lower}) * ({fraction}) AS {quote(name)}")

    return ranked.groupBy(*keys, "n").agg(
        *(interpolate(*item) for item in positions.items())
    )


def quantiles(
    series: DataFrame, probabilities: Mapping[str, float] = QUARTILE_PROBABILITIES
) -> DataFrame:
    """Return each series' size ``n`` and, per named probability, its value at ``p * (n - 1)``."""
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"Probabilities must lie between 0 and 1: {dict(probabilities)}"
        )
    positions = {name: f"{number(p)} * (n - 1)" for name, p in probabilities.items()}
    return order_statistics(series, positions)
