"""Tests that bucketed images are joined to their labels without shuffling pixel data."""

from pathlib import Path

import pytest

from starsieve.plans import images as jobs
from starsieve.queries.labels import delivered_crop_dataset
from starsieve.session import overridden
from starsieve.sources.buckets import Buckets
from starsieve.sources.releases import Release, get_latest_release
from starsieve.sources.tables import read_tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.settings import NO_BROADCAST_NO_AQE_CONF


@pytest.fixture
def awkward(spark, data_folders):
    return lambda *table_names: read_tables(
        spark, data_folders["awkward"], *table_names
    )


def get_exchange_and_sort_columns(plan) -> set[str]:
    """Return the columns that pass through any exchange or sort node in a physical plan."""
    is_exchange_or_sort = plan.nodeName() in ("Exchange", "BroadcastExchange", "Sort")
    child_columns = (
        get_exchange_and_sort_columns(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return set(plan.schema().fieldNames() if is_exchange_or_sort else ()).union(
        *child_columns
    )


def test_bucketed_images_produce_same_crops_without_shuffling_pixels(
    spark, awkward, tmp_path, monkeypatch
):
    unbucketed_df, *lookup_dfs = awkward("galaxy_images", "asset_map", "morphology")
    null_id_df = unbucketed_df.limit(2).selectExpr(
        "NULL AS asset_id", "* EXCEPT (asset_id)"
    )
    jobs.publish_bucketed_images(
        unbucketed_df.union(null_id_df), f"{tmp_path}/a b", n_buckets=3
    )
    images_release = get_latest_release(spark, f"{tmp_path}/a b")
    bucketed_df = images_release.read("images")
    assert_rows(bucketed_df, collect_rows(unbucketed_df))
    assert images_release.read("quarantine").count() == 2
    assert len(list(Path(images_release.table_path("images")).glob("*.parquet"))) == 3
    assert [Buckets.of(df, "asset_id") for df in (bucketed_df, unbucketed_df)] == [
        ("asset_id", 3),
        None,
    ]
    assert not spark.catalog.listTables(pattern="starsieve*")

    shuffled_cols = []
    original_write = Release.write_screened

    def spy_write_screened(release, name, screened):
        shuffled_cols.append(
            get_exchange_and_sort_columns(
                screened.routed(name)._jdf.queryExecution().executedPlan()
            )
        )
        return original_write(release, name, screened)

    monkeypatch.setattr(Release, "write_screened", spy_write_screened)
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        unbucketed_release, bucketed_release = (
            jobs.publish_labelled_crops(images_df, *lookup_dfs, f"{tmp_path}/crops")
            for images_df in (unbucketed_df, bucketed_df)
        )
    assert (
        "crop" in shuffled_cols[0]
        and "asset_id" in shuffled_cols[1]
        and not shuffled_cols[1] & {"crop", "pixels"}
    )
    for table in ("crops", "quarantine"):
        assert_rows(
            bucketed_release.read(table), collect_rows(unbucketed_release.read(table))
        )


def test_delivered_crop_dataset_uses_latest_images(
    spark, awkward, data_folders, tmp_path
):
    deliveries = awkward("image_files", "image_redeliveries")
    latest_df = jobs.publish_latest_images(deliveries, f"{tmp_path}/newest").read(
        "images"
    )
    release = jobs.publish_labelled_crops(
        latest_df, *awkward("asset_map", "morphology"), str(tmp_path)
    )
    expected = collect_rows(release.read("crops"))
    assert len(expected) > 5
    assert_rows(delivered_crop_dataset(spark, data_folders["awkward"]), expected)
    assert delivered_crop_dataset(spark, data_folders["empty"]).isEmpty()
