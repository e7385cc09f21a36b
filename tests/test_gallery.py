import pytest

from starsieve.operators import gallery
from starsieve.operators.gallery import get_gallery_page, sample_images_by_class
from starsieve.operators.labels import asset_classes
from starsieve.sources.tables import read_tables
from tests.support.compare import collect_rows


@pytest.mark.parametrize("skippable", [gallery.SKIPPABLE_KEYS, 0])
def test_pagination_returns_each_readable_image_once(spark, monkeypatch, skippable):
    monkeypatch.setattr(gallery, "SKIPPABLE_KEYS", skippable)
    # Groups of five consecutive asset IDs round to the same double.
    images_df = spark.range(40).selectExpr(
        f"{2**60} + 50 * id AS asset_id",
        *("1 AS height", "1 AS width", "1 AS channels"),
        "if(id % 4 = 0, NULL, binary('x')) AS pixels",
    )
    pages = [get_gallery_page(images_df, offset, 13) for offset in (0, 13, 26, 39)]
    actual = sorted(
        (row["ordinal"], row["asset_id"])
        for page in pages
        for row in collect_rows(page)
    )
    assert actual == list(enumerate(2**60 + 50 * i for i in range(40) if i % 4))


def test_sample_depends_on_seed_but_not_partitioning(spark, data_folders):
    data_dir = data_folders["sf0.01"]
    images_df, *lookup_dfs = read_tables(
        spark, data_dir, "galaxy_images", "asset_map", "morphology"
    )
    classes_df = asset_classes(*lookup_dfs)

    def collect_sample(df, seed: int) -> set:
        return set(
            sample_images_by_class(df, classes_df, seed=seed)
            .select("draw", "asset_id")
            .collect()
        )

    assert (
        collect_sample(images_df, 1)
        == collect_sample(images_df.repartition(5), 1)
        != collect_sample(images_df, 2)
    )
