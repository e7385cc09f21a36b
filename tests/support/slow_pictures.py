"""Naive per-pixel reference implementations of image operations, using exact fractions."""

import math
from collections import Counter
from fractions import Fraction
from functools import cache, cached_property
from itertools import product

import numpy as np

from tests.support.datasets import read_rows


class Picture:
    def __init__(self, height: int, width: int, channels: int, pixels: bytes):
        self.height = height
        self.width = width
        self.channels = channels
        self.pixels = pixels
        self.points = [
            pixels[i : i + channels] for i in range(0, len(pixels), channels)
        ]
        self.white = 2550000 if channels == 3 else 255
        if channels == 3:
            self.brightness = [2125 * r + 7154 * g + 721 * b for r, g, b in self.points]
            self.grey = [
                (114 * r + 587 * g + 299 * b + 500) // 1000 for r, g, b in self.points
            ]
        else:
            self.brightness = self.grey = list(pixels)

    @classmethod
    def of(cls, array: np.ndarray) -> "Picture":
        return cls(*array.shape, array.tobytes())

    @cached_property
    def threshold(self) -> Fraction:
        low = min(self.brightness)
        high = max(self.brightness)
        if low == high:
            return Fraction(low)
        if self.channels == 1:
            bins = {Fraction(level): n for level, n in Counter(self.brightness).items()}
        else:
            counts = Counter(
                min((v - low) * 256 // (high - low), 255) for v in self.brightness
            )
            bins = {
                low + Fraction((2 * b + 1) * (high - low), 512): n
                for b, n in counts.items()
            }
        total = sum(centre * n for centre, n in bins.items())
        scores, bg_count, bg_total = {}, 0, 0
        for centre in sorted(bins)[:-1]:
            bg_count += bins[centre]
            bg_total += centre * bins[centre]
            fg_count = len(self.points) - bg_count
            scores[centre] = (
                bg_count
                * fg_count
                * (bg_total / bg_count - (total - bg_total) / fg_count) ** 2
            )
        return max(scores, key=scores.get)

    def mask(self, threshold_scale: str = "1") -> list[bool]:
        cutoff = Fraction(threshold_scale) * self.threshold
        return [
            value * cutoff.denominator > cutoff.numerator for value in self.brightness
        ]

    def masked(self) -> "Picture":
        black = bytes(self.channels)
        masked_pixels = (
            pixel if is_fg else black
            for pixel, is_fg in zip(self.points, self.mask("0.99"))
        )
        return Picture(self.height, self.width, self.channels, b"".join(masked_pixels))

    @cached_property
    def regions(self) -> list[list[tuple[int, int]]]:
        foreground = [
            divmod(i, self.width) for i, is_fg in enumerate(self.mask()) if is_fg
        ]
        unvisited, regions = set(foreground), []
        for seed in foreground:
            if seed in unvisited:
                unvisited.remove(seed)
                region = [seed]
                for y, x in region:
                    neighbours = unvisited.intersection(
                        product((y - 1, y, y + 1), (x - 1, x, x + 1))
                    )
                    unvisited -= neighbours
                    region.extend(neighbours)
                regions.append(region)
        return regions

    def describe(self, region: list[tuple[int, int]]) -> dict:
        rows, columns = zip(*region)
        return {
            "region_id": self.regions.index(region) + 1,
            "area": len(region),
            "min_row": min(rows),
            "min_col": min(columns),
            "max_row": max(rows) + 1,
            "max_col": max(columns) + 1,
        }

    def largest(self) -> dict:
        return self.describe(max(self.regions, key=len))

    def window(self, factor: float = 1.5) -> dict:
        status, bounds = "no_foreground", (0, self.height, 0, self.width)
        if self.regions:
            _, _, top, left, bottom, right = self.largest().values()
            half_size = math.floor(factor * max(bottom - top, right - left)) // 2
            y, x = (top + bottom) // 2, (left + right) // 2
            status = "ok" if half_size else "empty_crop"
            bounds = (y - half_size, y + half_size, x - half_size, x + half_size)
        limits = (self.height, self.height, self.width, self.width)
        clipped_bounds = tuple(
            min(max(edge, 0), limit) for edge, limit in zip(bounds, limits)
        )
        edges = dict(
            zip(("start_row", "end_row", "start_col", "end_col"), clipped_bounds)
        )
        return {"status": status, **edges, "clipped": clipped_bounds != bounds}

    def crop(self, factor: float = 1.5) -> dict:
        status, top, bottom, left, right, _ = self.window(factor).values()
        coordinates = product(range(top, bottom), range(left, right))
        return {
            "status": status,
            "crop_height": bottom - top,
            "crop_width": right - left,
            "crop": b"".join(self.points[y * self.width + x] for y, x in coordinates),
        }

    def features(self) -> list[float]:
        """Average-pool the window to 16x16, upsampling 16x so each cell covers whole pixels."""
        _, top, bottom, left, right, _ = self.window().values()
        window = np.reshape(self.brightness, (self.height, self.width))[
            top:bottom, left:right
        ]
        cells = (
            window.repeat(16, 0)
            .repeat(16, 1)
            .reshape(16, bottom - top, 16, right - left)
        )
        return (cells.mean((1, 3)) / self.white).ravel().tolist()


@cache
def readable_pictures(data_dir: str) -> dict[int, Picture]:
    images = {}
    for row in read_rows(data_dir, "galaxy_images"):
        asset_id, height, width, channels, pixels = row.values()
        if None not in row.values() and min(height, width) > 0 and channels in (1, 3):
            if len(pixels) == height * width * channels:
                images[asset_id] = Picture(height, width, channels, pixels)
    return images


def get_unambiguous_classes(data_dir: str) -> dict[int, str]:
    """Return the coarse class of each asset whose labels map to exactly one class."""
    class_by_prefix = {"E": "smooth", "S": "features_or_disk", "A": "star_or_artifact"}
    object_classes, asset_classes = {}, {}
    for row in read_rows(data_dir, "morphology"):
        if (
            row["dr7objid"] is not None
            and (row["gz2_class"] or " ")[0] in class_by_prefix
        ):
            object_classes.setdefault(row["dr7objid"], set()).add(
                class_by_prefix[row["gz2_class"][0]]
            )
    for row in read_rows(data_dir, "asset_map"):
        asset_classes.setdefault(row["asset_id"], set()).update(
            object_classes.get(row["objid"], ())
        )
    return {
        asset_id: min(classes)
        for asset_id, classes in asset_classes.items()
        if len(classes) == 1
    }
