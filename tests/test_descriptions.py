"""Test statistics computed over a union of series tables against per-table NumPy results."""

import numpy as np
import pytest

from starsieve.operators import joins
from starsieve.operators.descriptions import describe, compute_over_union
from starsieve.operators.distributions import box_stats, histogram
from starsieve.operators.series import WEIGHT_COLUMN
from starsieve.sources.tables import create_small_table

UNWEIGHTED_ROWS = [
    ("a", 1.0),
    ("a", 2.0),
    ("a", 3.0),
    ("a", 10.0),
    (None, 7.0),
    (None, 9.0),
]
WEIGHTED_ROWS = [(None, -1.0, 5), (None, 4.0, 2), (None, 90.0, 1)]
EXPANDED_VALUES = [value for _, value, weight in WEIGHTED_ROWS for _ in range(weight)]
STAT_COLUMNS = ["n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]


@pytest.fixture
def tables(spark):
    """Both non-empty tables have a series with all-null keys; the two must not be merged."""
    unweighted_df = create_small_table(
        spark, UNWEIGHTED_ROWS, "name string, value double"
    )
    weighted_df = create_small_table(
        spark, WEIGHTED_ROWS, f"code int, value double, {WEIGHT_COLUMN} long"
    )
    return unweighted_df, weighted_df, unweighted_df.limit(0)


def expected_stats(values: list[float]):
    percentiles = np.percentile(values, [0, 25, 50, 75, 100])
    return pytest.approx(
        [len(values), np.mean(values), np.std(values, ddof=1), *percentiles]
    )


@pytest.mark.parametrize("most_broadcast", [joins.BROADCAST_ROWS, 2])
def test_summary_stats_are_computed_per_table(tables, monkeypatch, most_broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_broadcast)
    unweighted, weighted, empty = compute_over_union(describe, *tables)
    assert set(unweighted.frame.columns) - set(weighted.frame.columns) == {"name"}
    actual = {
        name: stats
        for name, *stats in unweighted.frame.select("name", *STAT_COLUMNS).collect()
    }
    assert actual == {"a": expected_stats([1, 2, 3, 10]), None: expected_stats([7, 9])}
    assert [*map(list, weighted.frame.select(STAT_COLUMNS).collect())] == [
        expected_stats(EXPANDED_VALUES)
    ]
    assert empty.frame.isEmpty()
    assert box_stats(tables[1], weighted).collect() == [(None, 8, -1, -1, 4, -1, 4, 1)]


def test_histogram_ranges_are_computed_per_table(tables):
    unweighted, weighted, empty = compute_over_union(
        lambda series: histogram(series, bins=4), *tables
    )
    assert weighted.frame.columns == ["code", "bin", "bin_low", "bin_high", "n"]
    for result, values in (
        (unweighted.where("name IS NULL"), [7, 9]),
        (weighted, EXPANDED_VALUES),
    ):
        counts, edges = np.histogram(values, 4)
        assert sorted(result.frame.select("bin_low", "n").collect()) == [
            *zip(edges, counts)
        ]
    assert empty.frame.isEmpty()
