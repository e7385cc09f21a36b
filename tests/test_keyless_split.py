"""Tests for train/test splits of tables without a primary key, and for leakage detection."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starsieve.operators import splitting
from starsieve.operators.splitting import split_leakage, train_test_split
from starsieve.plans.tables import publish_split
from starsieve.sources.tables import create_small_table
from tests.support.compare import collect_rows
from tests.support.datasets import read_rows


def test_label_split_preserves_rows_and_is_unbiased_with_exact_sizes(answer, data_dir):
    result = answer("keyless_table_split", data_dir)
    input_counts = Counter(map(repr, read_rows(data_dir, "morphology")))
    assert (
        Counter(map(repr, collect_rows(result.drop_columns("split")))) == input_counts
    )
    result_pdf = result.to_pandas()
    assert (result_pdf.split == "test").sum() == math.ceil(len(result_pdf) / 5)
    for column in ("dr7objid", "ra_deg", "total_votes"):
        lowest_pdf = result_pdf.sort_values(column).head(100)
        assert abs(
            (lowest_pdf.split == "test").sum() - len(lowest_pdf) / 5
        ) <= 2.5 * math.sqrt(len(lowest_pdf))


@pytest.mark.parametrize("n_equal", [500, 1003])
def test_duplicates_are_split_proportionally_regardless_of_partitioning(
    spark, monkeypatch, n_equal
):
    input_df = spark.range(1003).selectExpr(
        f"greatest(id, {n_equal - 1}) AS x", "1 AS y"
    )

    def count_split_rows(df, seed: int = 42) -> Counter:
        return Counter(train_test_split(df, "y", seed=seed).collect())

    expected = count_split_rows(input_df.coalesce(1))
    assert sum(n for row, n in expected.items() if row.split == "test") == 201
    assert abs(expected["test", n_equal - 1, 1] - n_equal / 5) < 30
    assert (count_split_rows(input_df, seed=1) == expected) == (n_equal == 1003)

    monkeypatch.setattr(splitting, "COPIES_PER_SLICE", 7)
    assert count_split_rows(input_df.repartition(13)) == expected
    partition_sizes_df = (
        splitting.with_identity(input_df).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.where("count > 20").count() > 4


def test_split_preserves_near_duplicate_rows_of_any_type(spark, tmp_path):
    input_df = spark.range(8).selectExpr(
        "if(id = 1, -0.0D, 0D) AS n",
        "timestamp_micros(if(id = 2, 1, 0)) AS row",
        "map('k', if(id = 3, NULL, double('NaN'))) AS `dotted.name`",
        "if(id = 4, '', NULL) AS digest",
        "if(id = 5, '', NULL) AS copy",
    )
    release = publish_split(input_df, str(tmp_path), target="copy", test_size=0.25)
    stored_rows = collect_rows(release.read("rows").drop("split"))
    assert sorted(map(repr, stored_rows)) == sorted(map(repr, collect_rows(input_df)))
    assert set(release.read("split_report").collect()) == {
        ("train", 6, 4, 75),
        ("test", 2, 4, 25),
    }


def test_leakage_counts_only_training_rows_and_null_ids_never_match(spark):
    train_rows = [(1, 0.0), (1, 0.0), (None, None), (2, 5.0)]
    expected_counts = {
        (1, 9.0): (2, 0),
        (None, -0.0): (0, 2),
        (3, None): (0, 1),
        (3, 9.0): (0, 0),
    }
    rows = [("train", *row) for row in train_rows] + [
        ("test", *row) for row in expected_counts
    ]
    leakage_df = split_leakage(
        create_small_table(spark, rows, "split string, id int, x double"), "id", ["x"]
    )
    actual = {(row.id, row.x): tuple(row[-3:]) for row in leakage_df.collect()}
    assert actual == {
        row: (*match_counts, any(match_counts))
        for row, match_counts in expected_counts.items()
    }
