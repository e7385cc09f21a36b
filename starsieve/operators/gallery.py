"""Image pagination and sampling for visual inspection.

Images are selected by ``asset_id`` alone, and pixel data is fetched only for the selected assets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from starsieve.domain import SEED
from starsieve.functions.sql import number, quote
from starsieve.operators.joins import Lookup
from starsieve.operators.pictures import filter_readable
from starsieve.operators.quantiles import order_statistics
from starsieve.operators.series import to_series
from starsieve.operators.splitting import seeded_digest
from starsieve.session import stage

# OFFSET sends all skipped keys through one task, so larger offsets first seek to the start key.
SKIPPABLE_KEYS = 100_000


def _with_pictures(selected: DataFrame, images: DataFrame) -> DataFrame:
    """Join images to the selected assets. Small selections use a filter to prune row groups."""
    lookup = Lookup.of(selected)
    if lookup.is_small:
        asset_ids = lookup.frame.toArrow()["asset_id"].to_pylist()
        images = images.where(col("asset_id").isin(asset_ids))
    columns = dict.fromkeys([*selected.columns, *images.columns])
    return lookup.attach_to(images, ["asset_id"]).select(*map(quote, columns))


def _seek_to_offset(assets: DataFrame, offset: int) -> tuple[DataFrame, int]:
    """Filter out assets before ``offset`` and return the rest with a residual offset.

    The residual counts earlier IDs that remain because they round to the same double as the start.
    """
    boundary = order_statistics(
        to_series(assets, ["asset_id"]), {"start": f"{offset:d}L"}
    ).first()
    if boundary is None:
        return assets.limit(0), 0
    remaining = assets.where(f"double(asset_id) >= {number(boundary.start)}")
    return remaining, offset - (boundary.n - remaining.count())


def get_gallery_page(images: DataFrame, offset: int, size: int) -> DataFrame:
    """Return up to ``size`` readable images starting at ``offset``, numbered by ``ordinal``."""
    assets = filter_readable(images).select("asset_id")
    rows_to_skip = offset
    if offset > SKIPPABLE_KEYS:
        assets, rows_to_skip = _seek_to_offset(stage(assets, "assets"), offset)
    page = assets.orderBy("asset_id").offset(rows_to_skip).limit(size)
    ordinal_sql = f"{offset:d}L + row_number() OVER (ORDER BY asset_id) - 1 AS ordinal"
    return _with_pictures(page.selectExpr(ordinal_sql, "asset_id"), images)


def sample_images_by_class(
    images: DataFrame, classes: DataFrame, samples_per_class: int = 8, seed: int = SEED
) -> DataFrame:
    """Return a uniform, reproducible sample of images from each class.

    Each task keeps only its top ``samples_per_class`` candidates per class, so a large class is
    never shuffled to a single task in full.
    """
    candidates = stage(
        filter_readable(images).select("asset_id").join(classes, "asset_id"), "members"
    )
    window = Window.partitionBy("coarse_class").orderBy(seeded_digest("asset_id", seed))
    sampled = candidates.withColumn("draw", row_number().over(window)).where(
        f"draw <= {samples_per_class:d}"
    )
    class_sizes = candidates.groupBy("coarse_class").agg(expr("count(*) AS n_in_class"))
    selected = sampled.join(class_sizes, "coarse_class")
    return _with_pictures(
        selected.select("coarse_class", "draw", "n_in_class", "asset_id"), images
    )
