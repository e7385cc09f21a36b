import pytest
from pyspark.sql.functions import spark_partition_id

from starsieve.operators import joins
from starsieve.session import overridden
from tests.support.compare import assert_rows, collect_rows
from tests.support.settings import NO_BROADCAST_NO_AQE_CONF


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_unsalted_join(spark, how, nulls_match):
    left_key = "CASE id % 3 WHEN 0 THEN -1 WHEN 2 THEN id END AS key"
    right_key = (
        "CASE WHEN id < 3 THEN -1 WHEN id < 130 THEN 2 WHEN id > 131 THEN id END AS key"
    )
    left_df = spark.range(600).selectExpr(left_key, "id % 5 AS a")
    right_df = spark.range(200).selectExpr(right_key, "id AS b")
    if nulls_match:
        expected_df = joins.join_null_safe(left_df, right_df, ["key"], how)
    else:
        expected_df = left_df.join(right_df, "key", how)
    assert_rows(
        joins.skew_join(left_df, right_df, ["key"], how, nulls_match),
        collect_rows(expected_df),
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(3200, numPartitions=32).selectExpr("7L AS key")
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = joins.skew_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 1600


def test_keys_beyond_hot_key_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 1)
    left_df = spark.range(900).selectExpr("least(id % 4, 2) AS key")
    assert joins.skew_join(left_df, spark.range(3).toDF("key"), ["key"]).count() == 900


def test_int_and_bigint_join_keys_match(spark):
    bigint_df = spark.range(300).selectExpr("id % 2 AS key")
    int_df = spark.range(2).selectExpr("int(id) AS key")
    assert joins.skew_join(bigint_df, int_df, ["key"]).count() == 300
    assert joins.Lookup.of(int_df).attach_to(bigint_df, ["key"]).count() == 300


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_is_broadcast_only_below_thresholds(spark, monkeypatch, limit):
    groups_df = spark.range(20).selectExpr("nullif(id, 0) AS key", "id * 2 AS twice")
    assert joins.Lookup.of(groups_df).is_small
    monkeypatch.setattr(joins, limit, 10)
    lookup = joins.Lookup.of(groups_df)
    assert not lookup.is_small
    assert_rows(
        lookup.attach_to(groups_df.select("key"), ["key"]), collect_rows(groups_df)
    )


def test_hot_keys_are_detected_by_absolute_row_count(spark):
    left_df = spark.range(400_000).selectExpr("if(id < 120, -1, id) AS key")
    assert [
        row[1:] for row in joins._find_hot_keys(left_df, left_df.limit(0), ["key"])
    ] == [(3, 1)]


def test_large_lookup_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    lookup = joins.Lookup.of(
        spark.range(100, numPartitions=2).mapInArrow(count_rows, "id long")
    )
    assert (lookup.is_small, lookup.frame.count(), rows_computed.value) == (
        False,
        100,
        100,
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_keys_are_spread_across_partitions_and_never_match(spark, how):
    left_df = spark.range(1600).selectExpr("if(id < 1500, NULL, id) AS key", "id")
    right_df = spark.range(1550, 1700).selectExpr("id AS key", "-id AS partner")
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = joins.join_with_salted_nulls(left_df, right_df, "key", how)
        assert_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 400
        )
