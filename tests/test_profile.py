"""Test profiling and distribution operators against pandas on a generic, non-astronomy table."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starsieve.domain import FEATURES
from starsieve.operators import correlation, distributions, profile
from starsieve.operators.density import density
from starsieve.operators.series import to_series
from starsieve.queries import sql
from tests.support.compare import assert_rows, connect_duckdb, collect_rows
from tests.support.datasets import make_series_table

RNG = np.random.default_rng(4)
SALES = pd.DataFrame(
    {
        "unit.price": np.where(RNG.random(300) < 0.1, np.nan, RNG.lognormal(size=300)),
        "it's `n` {x}": RNG.integers(0, 9, 300),
        "value": RNG.normal(size=300),
        "column_name": 0.1,
        "shop": RNG.choice(["north", "North", ""], 300),
    }
)
NUMERIC_COLUMNS = list(SALES.columns[:-1])


@pytest.fixture(scope="module")
def sales(spark):
    columns = {name: pa.array(SALES[name].to_numpy()) for name in SALES}
    return spark.createDataFrame(pa.table(columns))


def index_by_column_name(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("column_name")


def test_profile_matches_pandas(sales):
    result = index_by_column_name(profile.profile_table(sales)).loc[SALES.columns]
    assert list(result.ordinal) == [1, 2, 3, 4, 5]
    assert list(result.n_null) == list(SALES.isna().sum())
    assert list(result.n_distinct) == list(SALES.nunique())
    summary_stats = result.loc[NUMERIC_COLUMNS, "mean":"max_value"]
    np.testing.assert_allclose(
        summary_stats, SALES.describe().T.iloc[:, 1:], atol=1e-12
    )
    assert result.loc["column_name", "std"] == 0
    assert collect_rows(profile.table_shape(sales)) == [{"n_rows": 300, "n_columns": 5}]


def test_profile_handles_table_without_numeric_columns(sales):
    (row,) = collect_rows(profile.profile_table(sales.select("shop")))
    assert (row["n_distinct"], row["mean"], row["median"]) == (3, None, None)
    assert profile.column_skewness(sales.select("shop")).isEmpty()


def test_skewness_matches_pandas(sales):
    result = index_by_column_name(profile.column_skewness(sales)).loc[NUMERIC_COLUMNS]
    assert list(result.skewness) == list(SALES[NUMERIC_COLUMNS].skew().round(3))
    assert (result.verdict.iloc[0], result.place.iloc[0]) == ("high", 1)


def test_correlations_use_pairwise_complete_rows(sales):
    result = (
        correlation.correlation_matrix(sales, NUMERIC_COLUMNS).toArrow().to_pandas()
    )
    matrix = result.pivot(index="column_x", columns="column_y", values="corr").loc[
        NUMERIC_COLUMNS, NUMERIC_COLUMNS
    ]
    np.testing.assert_allclose(matrix, SALES[NUMERIC_COLUMNS].corr())


def test_collinearity_handles_constant_duplicate_shifted_and_scaled_columns(spark):
    a, b, noise = RNG.normal(size=(3, 200))
    columns = {"a": a, "copy": 1e6 - 3e3 * a, "b": b, "mix": 1e-6 * (a + b + noise)}
    columns["flat"] = [0.1] * 200
    df = spark.createDataFrame(pa.table(columns))
    result = index_by_column_name(correlation.collinearity(df, list(columns)))
    r2 = 1 - np.linalg.lstsq(np.c_[a, b, np.ones(200)], noise)[1][0] / 200 / np.var(
        a + b + noise
    )
    assert list(result.loc["mix"]) == pytest.approx([200, r2, 1 / (1 - r2)])
    assert list(result.r2[["a", "copy"]]) == pytest.approx([1, 1])
    assert result.vif[["a", "copy", "flat"]].isna().all() and np.isnan(
        result.r2["flat"]
    )


def test_feature_collinearity_matches_least_squares_regression(answer, data_dir):
    clean_pdf = connect_duckdb(data_dir).sql(sql.build_statement("catalog_clean")).df()
    rows = clean_pdf[list(FEATURES)].dropna().astype(float)
    centred, expected = rows - rows.mean(), []
    for name in FEATURES:
        r2 = None
        if rows[name].nunique() > 1:
            predictors = centred.drop(columns=name)
            residuals = (
                centred[name]
                - predictors @ np.linalg.lstsq(predictors, centred[name])[0]
            )
            r2 = 1 - residuals.var() / centred[name].var()
        expected.append(
            {"feature": name, "n": len(rows), "r2": r2, "vif": r2 and 1 / (1 - r2)}
        )
    assert_rows(answer("feature_collinearity", data_dir), expected)


def test_mode_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(pa.table({"x": [5, 5, 1, 1, 9, 9, 0]}))
    (row,) = collect_rows(profile.range_and_mode(df, ["x"]))
    assert (row["mode_value"], row["mode_count"], row["n_distinct"]) == (1, 2, 4)


@pytest.mark.parametrize("bins", [1, 3, 50, 64])
def test_histogram_matches_numpy_at_bin_edges(spark, bins):
    series = {
        "on_edges": np.arange(101) / 100,
        "constant": [301, 301],
        "sentinel": [-9999, 20, 21],
    }
    expected = []
    for name, values in series.items():
        counts, edges = np.histogram(values, bins)
        expected += [
            {
                "name": name,
                "bin": b,
                "bin_low": edges[b],
                "bin_high": edges[b + 1],
                "n": int(n),
            }
            for b, n in enumerate(counts)
        ]
    df = spark.createDataFrame(make_series_table(**series))
    assert_rows(distributions.histogram(df, bins), expected)


def test_scatter_density_matches_numpy(sales):
    complete_rows = SALES.dropna()
    expected, _, _ = np.histogram2d(
        complete_rows["unit.price"], complete_rows["value"], 7
    )
    grid = np.zeros((7, 7))
    for cell in collect_rows(
        distributions.scatter_density(sales, ["unit.price"], "value", 7)
    ):
        grid[cell["x_bin"], cell["y_bin"]] = cell["n"]
    np.testing.assert_array_equal(grid, expected)


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = spark.createDataFrame(pa.table({"id": [1, 2, 3, 4], "x": [1, 2, 3, 10]}))
    box_stats = {
        "q1": 1.75,
        "median": 2.5,
        "q3": 4.75,
        "whisker_low": 1.0,
        "whisker_high": 4.75,
    }
    assert_rows(
        distributions.column_box_stats(df, ["x"]),
        [{"column_name": "x", "n": 4, **box_stats, "n_outliers": 1}],
    )
    assert_rows(
        distributions.box_outliers(to_series(df, ["x"], by=["id"]), identity=["id"]),
        [{"id": 4, "column_name": "x", "value": 10.0, "side": "high"}],
    )


@pytest.mark.parametrize("exact", [True, False])
def test_density_matches_brute_force_kde(spark, exact):
    series = {
        "few": np.array([1, 2, 3, 10]),
        "skewed": RNG.exponential(size=5000),
        "between_points": np.concatenate([RNG.normal(0.3, 0.02, 20_000), [-10, 10]]),
    }
    df = spark.createDataFrame(make_series_table(**series, constant=[0.1] * 9))
    curves = density(df, exact=exact).toArrow().to_pandas().sort_values("point")
    assert curves[curves.name == "constant"].density.isna().sum() == 100
    for name, values in series.items():
        grid = np.linspace(values.min(), values.max(), 100)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(1) / (bandwidth * np.sqrt(2 * np.pi))
        expected[expected < 1e-12] = 0
        tolerance = {"rtol": 1e-9} if exact else {"atol": 0.002 * expected.max()}
        np.testing.assert_allclose(
            curves[curves.name == name].density, expected, **tolerance
        )
