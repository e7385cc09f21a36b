"""Test the cleaning, splitting and scaling operators."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from starsieve.functions.categories import decode_category
from starsieve.operators import cleaning
from starsieve.operators.cleaning import CleaningRules
from starsieve.operators.scaling import Scaler
from starsieve.operators.splitting import (
    assign_split,
    filter_test_rows,
    filter_train_rows,
    train_test_split,
)
from starsieve.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.datasets import NAN, write_tables


@pytest.fixture
def partial_catalog(spark):
    columns = {
        "obj_ID": [1, 2, 3, 4],
        "u": [20.0, -9999.0, None, NAN],
        "r": [-9999.0, -1.0, 19.0, 19.0],
        "class": ["GALAXY", "STAR", "QSO", "star"],
        "MJD": [51700] * 4,
    }
    return spark.createDataFrame(pa.table(columns))


def test_cleaning_skips_absent_columns_and_keeps_missing_values(partial_catalog):
    expected = [
        {"u": 20.0, "r": -9999.0, "class_code": 0},
        {"u": None, "r": 19.0, "class_code": 2},
        {"u": None, "r": 19.0, "class_code": None},
    ]
    assert_rows(cleaning.clean_catalog(partial_catalog), expected)
    assert collect_rows(cleaning.sentinel_counts(partial_catalog)) == [
        {"band": "u", "n_sentinel": 1}
    ]
    assert cleaning.sentinel_counts(partial_catalog.drop("u")).isEmpty()
    (report,) = collect_rows(cleaning.cleaning_report(partial_catalog))
    assert (report["rows_removed"], report["dropped_columns"]) == (1, ["obj_ID", "MJD"])


def test_sentinel_filter_keeps_nan_when_file_has_only_nan_and_sentinels(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, bands=pa.table({"u": [-9999.0, NAN, -9999.0]}))
    assert (
        cleaning.drop_sentinel_rows(read_table(spark, data_dir, "bands")).count() == 1
    )


def test_cleaning_accepts_custom_rules(partial_catalog):
    rules = CleaningRules(
        ["r"], -1, identifiers=["u", "r", "mjd"], class_codes={"star": 9}
    )
    expected = [
        {"obj_ID": obj_id, "class_code": code}
        for obj_id, code in ((1, None), (3, None), (4, 9))
    ]
    assert_rows(cleaning.clean_catalog(partial_catalog, rules), expected)


def test_class_codes_decode_to_class_names(partial_catalog):
    decoded_df = cleaning.encode_class(partial_catalog).select(
        decode_category("class_code")
    )
    assert [row[0] for row in decoded_df.collect()] == ["GALAXY", "STAR", "QSO", None]


@pytest.mark.parametrize(
    ("n", "test_size", "seed", "n_test"),
    [
        (1, 0.2, 42, 1),
        (11, 0.2, 42, 3),
        (100, 0.07, 1, 7),
        (50, 0.99, -3, 50),
        (600_000, 0.5, 8, 300_000),
    ],
)
def test_split_assigns_smallest_hashes_to_test_set(spark, n, test_size, seed, n_test):
    expected = sorted(
        range(n), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).digest()
    )
    split_df = assign_split(spark.range(n, numPartitions=7), "id", test_size, seed)
    assert set(filter_test_rows(split_df).toArrow()["id"].to_pylist()) == set(
        expected[:n_test]
    )
    assert filter_train_rows(split_df).count() == n - n_test


def test_split_is_exact_when_cutoff_falls_in_large_hash_bucket(spark, monkeypatch):
    keys_df = spark.range(5000).selectExpr("concat('object ', id) AS name")
    expected = collect_rows(assign_split(keys_df, "name"))
    monkeypatch.setattr("starsieve.operators.splitting.LEADING_DIGITS", 1)
    assert_rows(assign_split(keys_df.repartition(3), "name"), expected)


def test_any_column_can_be_the_target(spark):
    df = spark.range(5).selectExpr("id AS row_id", "1 AS a", "2 AS b", "3 AS c")
    assert train_test_split(df, target="a").columns == [
        "row_id",
        "split",
        "b",
        "c",
        "a",
    ]
    with pytest.raises(ValueError, match="redshift"):
        train_test_split(df)
    with pytest.raises(ValueError, match="test_size"):
        train_test_split(df, target="a", test_size=1)


def test_scaler_uses_population_standard_deviation(spark):
    columns = {
        "x": [1, 2, 3, 10, NAN],
        "flat": [0.1] * 5,
        "blank": pa.nulls(5, pa.float64()),
    }
    df = spark.createDataFrame(pa.table(columns))
    scaler = Scaler.fit(df, df.columns)
    scaled = scaler.transform(df.fillna(1.0, ["blank"])).toArrow().to_pydict()
    expected = [-0.848528, -0.565685, -0.282843, 1.697056]
    assert scaled["x_scaled"][:4] == pytest.approx(expected, 1e-5)
    assert scaled["x_scaled"][4] is None
    assert scaled["flat_scaled"] == [0.0] * 5
    assert scaled["blank_scaled"] == [None] * 5
    assert Scaler.from_table(scaler.to_table(spark)) == scaler


def test_held_out_values_do_not_leak_into_scaler(spark):
    split_df = assign_split(
        spark.range(100).selectExpr("id AS row_id", "sqrt(id) AS x")
    )
    modified_df = split_df.withColumn("x", expr("if(split = 'test', 1e6, x)"))
    assert Scaler.fit(filter_train_rows(modified_df), ["x"]) == Scaler.fit(
        filter_train_rows(split_df), ["x"]
    )
