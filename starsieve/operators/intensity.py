"""Greyscale conversion and intensity statistics, per image and across a corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.pixels import (
    LEVELS,
    SWAPPED_GREY_WEIGHTS,
    ImageStack,
    count_bins,
    count_levels,
)
from starsieve.operators.pictures import SHAPE_COLUMNS, map_images

ChannelWeights = tuple[int, int, int]


def to_greyscale(
    images: DataFrame, weights: ChannelWeights = SWAPPED_GREY_WEIGHTS
) -> DataFrame:
    """Convert each image to 8-bit greyscale."""
    return map_images(
        images,
        lambda stack: {"grey": stack.grey(weights)},
        "grey binary",
        keep=SHAPE_COLUMNS[:2],
    )


def to_luminance(images: DataFrame) -> DataFrame:
    """Convert each image to unrounded per-pixel luminance, from 0 (black) to 1 (white)."""
    return map_images(
        images,
        lambda stack: {"luminance": stack.brightness / stack.white},
        "luminance array<double>",
        keep=SHAPE_COLUMNS[:2],
    )


def intensity_histograms(images: DataFrame) -> DataFrame:
    """Compute a 256-bin histogram of per-pixel channel means over each image's own range.

    A constant image has all its pixels in the middle bin.
    """

    def compute_histograms(stack: ImageStack) -> dict:
        channel_sums = stack.weighted((1, 1, 1))
        low = channel_sums.min((1, 2))
        high = channel_sums.max((1, 2))
        counts = count_bins(channel_sums, low, high - low)
        counts[low == high] = np.roll(counts[low == high], LEVELS // 2, axis=1)
        return {
            "min_intensity": low / stack.channels,
            "max_intensity": high / stack.channels,
            "counts": counts,
        }

    schema = "min_intensity double, max_intensity double, counts array<bigint>"
    return map_images(images, compute_histograms, schema)


def grey_sums(
    images: DataFrame, weights: ChannelWeights = SWAPPED_GREY_WEIGHTS
) -> DataFrame:
    """Return each image's shape with its pixel count, grey-level sum and sum of squares.

    The three statistics are null for unreadable images. They are integers and sum exactly, so
    totals do not depend on partitioning or row order.
    """

    def compute_sums(stack: ImageStack) -> dict:
        grey = stack.grey(weights).reshape(stack.count, -1)
        return {
            "n_pixels": np.full(stack.count, grey.shape[1]),
            "level_sum": grey.sum(1, dtype=np.int64),
            "square_sum": np.square(grey, dtype=np.uint16).sum(1, dtype=np.int64),
        }

    schema = "n_pixels bigint, level_sum bigint, square_sum bigint"
    return map_images(
        images, compute_sums, schema, keep=SHAPE_COLUMNS, keep_unreadable=True
    )


def _decimal_cast_sql(column: str) -> str:
    return f"CAST({column} AS decimal(28, 0))"


def _variance_sql(n: str, level_sum: str, square_sum: str) -> str:
    """Build SQL for population variance, using exact integer arithmetic for the subtraction."""
    return f"double({n} * {square_sum} - {level_sum} * {level_sum}) / {n} / {n}"


def image_moments(
    images: DataFrame, weights: ChannelWeights = SWAPPED_GREY_WEIGHTS
) -> DataFrame:
    """Return each image's pixel count and the mean and population variance of its grey levels."""
    moments = {
        "mean": expr("level_sum / n_pixels"),
        "variance": expr(
            _variance_sql(
                "n_pixels",
                _decimal_cast_sql("level_sum"),
                _decimal_cast_sql("square_sum"),
            )
        ),
    }
    sums = grey_sums(images, weights).where("n_pixels IS NOT NULL")
    return sums.withColumns(moments).drop(*SHAPE_COLUMNS, "level_sum", "square_sum")


def intensity_aggregates() -> list[Column]:
    """Return aggregate expressions over `grey_sums` that weight every pixel equally."""
    level_sum, square_sum = (
        f"sum({_decimal_cast_sql(name)})" for name in ("level_sum", "square_sum")
    )
    return [
        expr("coalesce(sum(n_pixels), 0) AS n_pixels"),
        expr(f"double({level_sum}) / sum(n_pixels) AS mean_intensity"),
        expr(
            f"sqrt({_variance_sql('sum(n_pixels)', level_sum, square_sum)}) AS std_intensity"
        ),
    ]


def corpus_intensity(
    images: DataFrame, weights: ChannelWeights = SWAPPED_GREY_WEIGHTS
) -> DataFrame:
    """Return the mean and population standard deviation of all grey levels as a single row.

    Supports streaming DataFrames.
    """
    return grey_sums(images, weights).agg(
        expr("count(level_sum) AS n_images"),
        expr("count_if(level_sum IS NULL) AS n_unreadable"),
        *intensity_aggregates(),
    )


def corpus_histogram(
    images: DataFrame, weights: ChannelWeights = SWAPPED_GREY_WEIGHTS
) -> DataFrame:
    """Count the pixels at each of the 256 grey levels, and the images containing that level."""

    def compute_level_counts(stack: ImageStack) -> dict:
        counts = count_levels(stack.grey(weights))
        return {
            "level": np.arange(LEVELS),
            "n_pixels": counts.sum(0),
            "n_images": np.count_nonzero(counts, axis=0),
        }

    schema = "level int, n_pixels bigint, n_images bigint"
    partial_counts = map_images(
        images.select(*SHAPE_COLUMNS, "pixels"), compute_level_counts, schema
    )
    zero_counts = images.sparkSession.range(LEVELS, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L"
    )
    cumulative_share_sql = (
        "try_divide(sum(n_pixels) OVER (ORDER BY level), sum(n_pixels) OVER ())"
    )
    return (
        partial_counts.union(zero_counts)
        .groupBy("level")
        .agg(expr("sum(n_pixels) AS n_pixels"), expr("sum(n_images) AS n_images"))
        .withColumn("cumulative_share", expr(cumulative_share_sql))
    )
