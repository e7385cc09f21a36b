"""Iterative removal of IQR outliers until none remain.

The values left after each round form a contiguous range of the sorted series, so trimming can be
simulated on a table of histogram cells. When a quartile or a fence falls in a cell with multiple
distinct values, the simulation interpolates an estimate and flags the cell. One scan then splits
all flagged cells, and the simulation repeats until it needs no estimates. The result is exact and
takes a few scans in total, whereas recomputing the quartiles would take three per round. After each
simulation, cells far from any quartile or fence are merged so they do not accumulate across scans.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, IntegerType, StructType

from starsieve.functions.sql import quote
from starsieve.operators.distributions import IQR_MULTIPLIER
from starsieve.operators.joins import Lookup
from starsieve.operators.quantiles import build_coarse_cells, refine_cells
from starsieve.operators.series import series_keys
from starsieve.session import stage

# Estimation error accumulates, so a simulation stops for a scan after flagging this many cells.
CELLS_PER_SCAN = 64

# Cells left unmerged on each side of an accessed cell, as lookups may shift in the next simulation.
UNMERGED_NEIGHBOUR_CELLS = 256


class _SortedSeries:
    """Rank and quartile lookups over sorted cells, tracking which cells required an estimate."""

    def __init__(self, cells: pd.DataFrame):
        self.low, self.high, self.size = (
            cells[c].to_numpy() for c in ("low", "high", "size")
        )
        self.start = np.cumsum(self.size) - self.size
        self.n = int(self.size.sum())
        self.estimated: set[int] = set()
        self.consulted: set[int] = set()

    def value_at(self, rank: int) -> float:
        cell = np.searchsorted(self.start, rank, "right") - 1
        self.consulted.add(cell)
        if self.low[cell] == self.high[cell]:
            return self.low[cell]
        self.estimated.add(cell)
        fraction = (rank - self.start[cell]) / (self.size[cell] - 1)
        return self.low[cell] + fraction * (self.high[cell] - self.low[cell])

    def quartile(self, quartile_number: int, first: int, end: int) -> float:
        offset, remainder = divmod(quartile_number * (end - first - 1), 4)
        lower = self.value_at(first + offset)
        upper = self.value_at(first + offset + (remainder > 0))
        return lower + (upper - lower) * (remainder / 4)

    def rank_of(self, value: float, side: str) -> int:
        """Count the values below ``value``, including equal values if ``side`` is ``right``."""
        cell = np.searchsorted(self.high, value, side)
        self.consulted.add(cell)
        if cell == len(self.high):
            return self.n
        if cell == np.searchsorted(self.low, value, side):
            return int(self.start[cell])
        self.estimated.add(cell)
        fraction = (value - self.low[cell]) / (self.high[cell] - self.low[cell])
        return int(self.start[cell] + fraction * self.size[cell])


def _merge_distant_cells(cells: pd.DataFrame, accessed_cells: set[int]) -> pd.DataFrame:
    """Within each zone, merge consecutive sorted cells that are far from every accessed cell."""
    zone = cells["zone"].to_numpy()
    is_run_start = np.append(True, zone[1:] != zone[:-1])
    for cell in accessed_cells:
        is_run_start[
            max(cell - UNMERGED_NEIGHBOUR_CELLS, 0) : cell
            + UNMERGED_NEIGHBOUR_CELLS
            + 2
        ] = True
    run_starts = np.flatnonzero(is_run_start)
    return cells.iloc[run_starts].assign(
        high=np.maximum.reduceat(cells["high"].to_numpy(), run_starts),
        size=np.add.reduceat(cells["size"].to_numpy(), run_starts),
        total=np.add.reduceat(cells["total"].to_numpy(), run_starts),
    )


def _trim_series_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Simulate trimming on one series, flagging the cells to keep and the cells to split."""
    cells = cells.sort_values("low")
    series = _SortedSeries(cells)
    first, end, n_rounds = 0, series.n, 0
    while first < end and len(series.estimated) < CELLS_PER_SCAN:
        q1 = series.quartile(1, first, end)
        q3 = series.quartile(3, first, end)
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        inlier_range = (
            max(first, series.rank_of(q1 - fence_offset, "left")),
            min(end, series.rank_of(q3 + fence_offset, "right")),
        )
        if inlier_range == (first, end):
            break
        first, end = inlier_range
        n_rounds += 1

    # An estimate may be one cell off, so splitting the neighbours too usually saves a scan.
    split_candidates = [
        cell + offset for cell in series.estimated for offset in (-1, 0, 1)
    ]
    flagged_cells = cells.assign(
        unsure=np.isin(np.arange(len(cells)), split_candidates)
        & (series.low < series.high),
        kept=(series.start >= first) & (series.start < end),
        removals=n_rounds,
    )
    return _merge_distant_cells(flagged_cells, series.consulted)


def trim_outliers(series: DataFrame) -> DataFrame:
    """Iteratively remove outliers from each series and summarise the remaining values."""
    keys = [*map(quote, series_keys(series))]
    cells = build_coarse_cells(series)
    columns = [*map(quote, cells.columns)]
    flagged_schema = (
        StructType(list(cells.schema))
        .add("unsure", BooleanType())
        .add("kept", BooleanType())
        .add("removals", IntegerType())
    )
    while True:
        flagged_cells = stage(
            cells.groupBy(*keys).applyInPandas(_trim_series_cells, flagged_schema),
            "trimming",
        )
        cells_to_refine = Lookup.of(flagged_cells.where("unsure").select(*columns))
        if cells_to_refine.frame.isEmpty():
            break
        cells = (
            flagged_cells.where("NOT unsure")
            .select(*columns)
            .unionByName(refine_cells(series, cells_to_refine))
        )

    return flagged_cells.groupBy(*keys).agg(
        expr("sum(size) AS n_before"),
        expr("max(removals) AS n_rounds"),
        expr("sum(size) FILTER (WHERE kept) AS n_after"),
        expr("min(low) FILTER (WHERE kept) AS min_value"),
        expr("max(high) FILTER (WHERE kept) AS max_value"),
        expr("sum(total) FILTER (WHERE kept) / sum(size) FILTER (WHERE kept) AS mean"),
    )
