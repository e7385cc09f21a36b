import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from starsieve.functions.numeric import round_to_bits
from starsieve.operators import joins, quantiles, trimming
from starsieve.operators.moments import compute_moments
from starsieve.operators.series import WEIGHT_COLUMN
from tests.support.compare import assert_rows
from tests.support.datasets import make_series_table

RNG = np.random.default_rng(3)
SERIES = {
    "normal": RNG.normal(20, 2, 4001),
    "heavy_tails": RNG.standard_cauchy(3000),
    "hot_value": np.where(RNG.random(3000) < 0.4, 0.0, RNG.normal(0, 1, 3000)),
    "one_zone": 2.0**52 + RNG.integers(0, 10**6, 2000),
    "neighbouring_doubles": 1 + RNG.integers(0, 4, 500) * 2.0**-52,
    "ever_denser": 1 + 0.7 ** np.arange(90),
    "extremes": np.array(
        [-1e300, -1e295, -5e-324, -0.0, 0.0, 5e-324, 1e-310, 1e295, 1e300]
    ),
    "pair": np.array([1.0, 2.0]),
    "single": np.array([7.0]),
}


@pytest.fixture(params=["default", "tiny_cells", "no_broadcast"])
def series(request, spark, monkeypatch):
    """Return the test series under default limits and lower ones that force large-input paths."""
    if request.param != "default":
        monkeypatch.setattr(quantiles, "SORTABLE_VALUES", 20)
        monkeypatch.setattr(quantiles, "PARTS_PER_CELL", 16)
        monkeypatch.setattr(trimming, "CELLS_PER_SCAN", 8)
    if request.param == "no_broadcast":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 700)
    return spark.createDataFrame(make_series_table(**SERIES))


def test_quantiles_match_numpy(series):
    probabilities = {"least": 0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "most": 1}
    expected = [
        {"name": name, "n": len(values)}
        | {label: np.quantile(values, p) for label, p in probabilities.items()}
        for name, values in SERIES.items()
    ]
    result_df = quantiles.quantiles(series, probabilities)
    assert_rows(result_df, expected)
    medians = dict(result_df.select("name", "median").collect())
    assert medians["one_zone"] == np.median(SERIES["one_zone"])
    assert medians["neighbouring_doubles"] == np.median(SERIES["neighbouring_doubles"])


def test_weighted_statistics_match_repeated_values(series):
    weight = pmod(F.hash("value"), 40) + 1
    weighted_df = series.where("name != 'extremes'").withColumn(WEIGHT_COLUMN, weight)
    repeated = {
        name: pd.Series(np.repeat(rows.value.to_numpy(), rows[WEIGHT_COLUMN]))
        for name, rows in weighted_df.toArrow().to_pandas().groupby("name")
    }
    expected = [
        {"name": name, "n": len(values)}
        | {
            label: values.quantile(p)
            for label, p in quantiles.QUARTILE_PROBABILITIES.items()
        }
        for name, values in repeated.items()
    ]
    assert_rows(quantiles.quantiles(weighted_df), expected)
    for row in (
        compute_moments(weighted_df)
        .where("name IN ('normal', 'heavy_tails', 'pair')")
        .collect()
    ):
        values = repeated[row.name]
        skewness = ((values - values.mean()) ** 3).mean() / values.std(ddof=0) ** 3
        assert row[2:5] == pytest.approx(
            (values.mean(), values.std(), skewness), rel=1e-9
        )


def reference_trimmed_stats(values: np.ndarray) -> dict:
    trimmed, n_rounds = values, 0
    while True:
        q1, q3 = np.quantile(trimmed, [0.25, 0.75])
        inliers = trimmed[
            (trimmed >= q1 - 1.5 * (q3 - q1)) & (trimmed <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(trimmed):
            break
        trimmed, n_rounds = inliers, n_rounds + 1
    return {
        "n_before": len(values),
        "n_rounds": n_rounds,
        "n_after": len(trimmed),
        "min_value": trimmed.min(),
        "max_value": trimmed.max(),
        "mean": trimmed.mean(),
    }


def test_trimming_matches_iterative_outlier_removal(series):
    expected = [
        {"name": name, **reference_trimmed_stats(values)}
        for name, values in SERIES.items()
    ]
    assert max(row["n_rounds"] for row in expected) > 5
    assert_rows(trimming.trim_outliers(series), expected)


def test_trimming_merges_cells_far_from_quartiles_and_fences():
    values = RNG.uniform(0, 4, 200_000)
    cells = pd.DataFrame(
        dict(zone=values.round(), low=values, high=values, size=1, total=values)
    )
    merged = trimming._trim_series_cells(cells)
    assert len(merged) < 8 * trimming.UNMERGED_NEIGHBOUR_CELLS
    assert merged["size"].sum() == len(values) and merged.total.sum() == pytest.approx(
        values.sum()
    )
    assert (merged.low.round() == merged.high.round()).all()
    assert not trimming._trim_series_cells(merged).unsure.any()


def test_null_key_forms_separate_group(spark):
    df = spark.createDataFrame(
        pa.table({"odd key": [None, None, 1], "value": [1.0, 2.0, 9.0]})
    )
    expected = [
        {"odd key": None, "n": 2, "median": 1.5},
        {"odd key": 1, "n": 1, "median": 9.0},
    ]
    assert_rows(quantiles.quantiles(df, quantiles.MEDIAN_PROBABILITY), expected)


def test_quantiles_reject_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.quantiles(
            spark.createDataFrame(make_series_table(a=[1])), {"too_high": 1.5}
        )


def test_round_to_bits_is_monotonic(spark):
    random_doubles = RNG.integers(0, 2**64, 20_000, np.uint64).view(float)
    midpoints = (np.arange(256, 512) + 0.5) * 2.0 ** RNG.integers(-1070, 900, (20, 1))
    near_midpoints = [
        np.nextafter(midpoints, target).ravel() for target in (0, midpoints, np.inf)
    ]
    values = np.concatenate(
        [
            random_doubles[np.isfinite(random_doubles)],
            *near_midpoints,
            np.arange(2000) * 5e-324,
        ]
    )
    df = spark.createDataFrame(pa.table({"value": values}))
    rounded = (
        df.withColumn("zone", round_to_bits("value", 9))
        .toArrow()
        .sort_by("value")["zone"]
    )
    assert (np.diff(rounded.to_numpy()) >= 0).all()
