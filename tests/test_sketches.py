"""Approximate queries stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starsieve.domain import CATALOG_SCHEMA, MEASUREMENTS
from starsieve.operators import sketches
from starsieve.queries import profiling
from tests.support.compare import collect_rows
from tests.support.datasets import read_rows


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "single", "empty"])
def catalog(request, data_folders) -> tuple[str, dict[str, list]]:
    """Return a data folder and the non-missing values of each catalog column."""
    folder = data_folders[request.param]
    rows = read_rows(folder, "photometry")
    return folder, {
        name: [row[name] for row in rows if pd.notna(row[name])]
        for name in CATALOG_SCHEMA.names
    }


def check_quartiles(row: dict, values) -> None:
    sorted_values, n = np.sort(values), len(values)
    assert row["n"] == n
    if not n:
        assert set(row.values()) == {row["column_name"], 0, None}
        return
    assert (row["min_value"], row["max_value"]) == (sorted_values[0], sorted_values[-1])
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        min_rank = np.searchsorted(sorted_values, row[name]) + 1
        max_rank = np.searchsorted(sorted_values, row[name], "right")
        assert min_rank <= max_rank
        assert min_rank - (0.001 * n + 1) <= p * n <= max_rank + (0.001 * n + 1)


def check_frequent_items(rows: list[dict], values) -> None:
    counts, n = Counter(values), len(values)
    estimates = {row["value"]: row["frequency"] for row in rows}
    assert len(estimates) == len(rows) and all(row["n"] == n for row in rows)
    assert {value for value, count in counts.items() if count > 0.001 * n} <= set(
        estimates
    )
    for value, frequency in estimates.items():
        assert counts[value] >= 0.0005 * n
        assert abs(frequency - counts[value]) <= 0.0005 * n


def test_quartiles(spark, catalog):
    folder, values = catalog
    rows = collect_rows(profiling.approx_column_quartiles(spark, folder))
    assert [row["column_name"] for row in rows] == list(MEASUREMENTS)
    for row in rows:
        check_quartiles(row, values[row["column_name"]])


def test_distinct_counts(spark, catalog):
    folder, values = catalog
    rows = collect_rows(profiling.approx_distinct_counts(spark, folder))
    assert [row["column_name"] for row in rows] == CATALOG_SCHEMA.names
    for row in rows:
        exact_distinct = len(set(values[row["column_name"]]))
        assert row["n_non_null"] == len(values[row["column_name"]])
        assert abs(row["n_distinct"] - exact_distinct) <= 0.05 * exact_distinct
        assert row["is_constant"] == (exact_distinct == 1)


def test_frequent_values(spark, catalog):
    folder, values = catalog
    rows = collect_rows(profiling.approx_frequent_values(spark, folder))
    for name in MEASUREMENTS:
        check_frequent_items(
            [row for row in rows if row["column_name"] == name], values[name]
        )


def test_error_bounds_hold_after_merging_many_full_sketches(spark):
    near_threshold_expr = (
        "if(id % 4 = 0, floor(sqrt(pmod(hash(id), 90000))), id + 0.5D) AS x"
    )
    df = spark.range(1_500_000, numPartitions=48).selectExpr(near_threshold_expr)
    values = df.toArrow()["x"].to_pylist()
    check_frequent_items(
        collect_rows(sketches.approx_frequent_values(df, ["x"])), values
    )
    check_quartiles(collect_rows(sketches.approx_quartiles(df, ["x"]))[0], values)


def test_approx_density_is_within_tolerance_of_exact_density(answer, data_dir):
    def get_density_curves(query: str) -> pd.DataFrame:
        pdf = answer(query, data_dir).to_pandas()
        return pdf.set_index(["class_name", "point"]).sort_index()

    exact = get_density_curves("redshift_density_by_class")
    approx = get_density_curves("approx_redshift_density")
    assert approx[["n", "redshift"]].equals(exact[["n", "redshift"]])
    assert approx.density.isna().equals(exact.density.isna())
    peak = exact.density.groupby("class_name").transform("max")
    assert not ((approx.density - exact.density).abs() > 0.01 * peak).any()
