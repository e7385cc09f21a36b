"""Image segmentation of objects from the sky background: thresholds, masks, regions and crops.

Each image is processed independently, so a blank image never affects the others.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.domain import CROP_FACTOR, MASK_LEVEL
from starsieve.functions.pixels import Regions, ImageStack, pool
from starsieve.operators.pictures import SHAPE_COLUMNS, map_images

MASK_LEVELS = {"masking": MASK_LEVEL, "cropping": 1.0}
FEATURE_GRID = 16
CROP_COLUMNS = ("status", "crop_height", "crop_width", "crop")

_BBOX_COLUMNS = ("min_row", "min_col", "max_row", "max_col")
_REGION_SCHEMA = (
    "region_id int, area bigint, min_row int, min_col int, max_row int, max_col int"
)
_CROP_SCHEMA = "status string, crop_height int, crop_width int, crop binary"


def otsu_thresholds(images: DataFrame) -> DataFrame:
    """Return each image's Otsu foreground threshold as a luminance from 0 to 1."""
    return map_images(
        images,
        lambda stack: {"threshold": stack.threshold / stack.white},
        "threshold double",
    )


def foreground_masks(
    images: DataFrame, levels: Mapping[str, float] = MASK_LEVELS
) -> DataFrame:
    """Flag the pixels above each named fraction of the threshold, one row per image and ``kind``."""

    def compute_masks(stack: ImageStack) -> dict:
        masks = np.concatenate([stack.foreground(level) for level in levels.values()])
        return {
            "picture": np.tile(np.arange(stack.count), len(levels)),
            "kind": np.repeat(list(levels), stack.count),
            "mask": masks,
            "n_foreground": [np.count_nonzero(mask) for mask in masks],
        }

    return map_images(
        images, compute_masks, "kind string, mask binary, n_foreground bigint"
    )


def _apply_foreground_mask(stack: ImageStack, level: float) -> dict:
    masks = stack.foreground(level)
    return {
        "masked": stack.pixels * np.stack([masks] * stack.channels, axis=-1),
        "n_kept": [np.count_nonzero(mask) for mask in masks],
    }


def remove_background(images: DataFrame, level: float = MASK_LEVEL) -> DataFrame:
    """Set background pixels to zero. All foreground objects are kept, not just the largest."""
    schema = "masked binary, n_kept bigint"
    return map_images(
        images,
        lambda stack: _apply_foreground_mask(stack, level),
        schema,
        keep=SHAPE_COLUMNS,
    )


def region_label_maps(images: DataFrame) -> DataFrame:
    """Label each pixel with its foreground region ID, or 0 for background."""
    return map_images(
        images,
        lambda stack: {
            "n_regions": stack.regions.count,
            "region_ids": stack.regions.painted(),
        },
        "n_regions int, region_ids array<int>",
        keep=SHAPE_COLUMNS[:2],
    )


def _describe_regions(
    regions: Regions, selection: np.ndarray | slice = slice(None)
) -> dict:
    return {
        "picture": regions.picture[selection],
        "n_regions": regions.count[regions.picture[selection]],
        "region_id": regions.number[selection],
        "area": regions.area[selection],
        **dict(zip(_BBOX_COLUMNS, regions.box[selection].T)),
    }


def region_properties(images: DataFrame) -> DataFrame:
    """Return one row per foreground region with its area and bounding box (maxima exclusive)."""
    return map_images(
        images, lambda stack: _describe_regions(stack.regions), _REGION_SCHEMA
    )


def largest_regions(images: DataFrame) -> DataFrame:
    """Return each image's largest region, if any, and whether its bounding box covers the centre."""
    largest = map_images(
        images,
        lambda stack: _describe_regions(stack.regions, stack.regions.largest()),
        f"n_regions int, {_REGION_SCHEMA}",
        keep=SHAPE_COLUMNS[:2],
    )
    is_central = (
        "height div 2 BETWEEN min_row AND max_row - 1"
        " AND width div 2 BETWEEN min_col AND max_col - 1"
    )
    return largest.withColumn("is_central", expr(is_central)).drop(*SHAPE_COLUMNS)


def object_sizes(images: DataFrame) -> DataFrame:
    """Return each image's region count and the ``area`` of its largest region, or 0 if none."""

    def compute_sizes(stack: ImageStack) -> dict:
        max_area = np.zeros(stack.count, np.int64)
        np.maximum.at(max_area, stack.regions.picture, stack.regions.area)
        return {"n_regions": stack.regions.count, "area": max_area}

    return map_images(images, compute_sizes, "n_regions int, area bigint")


def _validate_crop_factor(factor: float) -> None:
    if not factor > 0:
        raise ValueError(f"The crop factor must be positive, not {factor}")


def _compute_crop_windows(stack: ImageStack, factor: float) -> dict:
    windows, clipped = stack.windows(factor)
    top, left, bottom, right = windows.T
    failure_conditions = [stack.regions.count == 0, top == bottom]
    return {
        "status": np.select(failure_conditions, ["no_foreground", "empty_crop"], "ok"),
        "start_row": top,
        "end_row": bottom,
        "start_col": left,
        "end_col": right,
        "clipped": clipped,
        "crop_height": bottom - top,
        "crop_width": right - left,
        "crop": _cut(stack.pixels, windows),
    }


def _cut(images: np.ndarray, windows: np.ndarray) -> list[np.ndarray]:
    return [
        image[top:bottom, left:right]
        for image, (top, left, bottom, right) in zip(images, windows.tolist())
    ]


def crop_windows(images: DataFrame, factor: float = CROP_FACTOR) -> DataFrame:
    """Compute a square crop window around the largest object, ``factor`` times as wide as it.

    The window is clipped to the image bounds. ``status`` is ``ok``, ``no_foreground`` (the window
    is the whole image) or ``empty_crop`` (the object is too small to have a window).
    """
    _validate_crop_factor(factor)
    bounds_schema = "start_row int, end_row int, start_col int, end_col int"
    schema = f"status string, {bounds_schema}, clipped boolean"
    return map_images(
        images, lambda stack: _compute_crop_windows(stack, factor), schema
    )


def crop_to_object(
    images: DataFrame, factor: float = CROP_FACTOR, keep_unreadable: bool = False
) -> DataFrame:
    """Crop each image to its window from `crop_windows`, without padding or resizing."""
    _validate_crop_factor(factor)
    return map_images(
        images,
        lambda stack: _compute_crop_windows(stack, factor),
        _CROP_SCHEMA,
        ["channels"],
        keep_unreadable,
    )


def mask_then_crop(
    images: DataFrame, level: float = MASK_LEVEL, factor: float = CROP_FACTOR
) -> DataFrame:
    """Remove the background, then segment the masked image and crop to the object, in one pass."""
    _validate_crop_factor(factor)
    return map_images(
        images,
        lambda stack: _compute_crop_windows(
            ImageStack(_apply_foreground_mask(stack, level)["masked"]), factor
        ),
        _CROP_SCHEMA,
    )


def clean_images(
    images: DataFrame,
    level: float = MASK_LEVEL,
    factor: float = CROP_FACTOR,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Add a background-masked copy and a crop of each original image, using a shared threshold."""
    _validate_crop_factor(factor)
    return map_images(
        images,
        lambda stack: _apply_foreground_mask(stack, level)
        | _compute_crop_windows(stack, factor),
        f"masked binary, {_CROP_SCHEMA}",
        [*SHAPE_COLUMNS, "pixels"],
        keep_unreadable,
    )


def crop_feature_vectors(
    images: DataFrame, size: int = FEATURE_GRID, factor: float = CROP_FACTOR
) -> DataFrame:
    """Build ``features`` by average-pooling the luminance of each ``ok`` crop to a square grid."""
    _validate_crop_factor(factor)

    def compute_features(stack: ImageStack) -> dict:
        crops = _cut(stack.brightness, stack.windows(factor)[0])
        valid_indices = [
            index for index in np.flatnonzero(stack.regions.count) if crops[index].size
        ]
        pooled = np.array(
            [pool(crops[index], size) for index in valid_indices]
        ).reshape(-1, size * size)
        return {"picture": valid_indices, "features": pooled / stack.white}

    return map_images(images, compute_features, "features array<double>")


def make_thumbnails(
    images: DataFrame, size: int, factor: float = CROP_FACTOR
) -> DataFrame:
    """Resample each image's crop to a square RGB ``thumbnail`` for use as classifier input.

    Greyscale images get three identical channels. Images without a valid window are not cropped.
    """
    _validate_crop_factor(factor)

    def compute_thumbnails(stack: ImageStack) -> dict:
        thumbnails = np.empty((stack.count, 3, size, size))
        for index, crop in enumerate(_cut(stack.pixels, stack.windows(factor)[0])):
            source = crop if crop.size else stack.pixels[index]
            thumbnails[index] = pool(source.transpose(2, 0, 1), size)
        return {"thumbnail": np.rint(thumbnails).astype(np.uint8).transpose(0, 2, 3, 1)}

    return map_images(images, compute_thumbnails, "thumbnail binary")
