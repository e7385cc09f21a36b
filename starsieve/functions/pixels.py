"""Pixel arithmetic on a stack of equally shaped pictures, as a task receives them.

Brightness is kept in whole numbers, so that a pixel on a bin edge falls on the same side on
every machine.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np

LEVELS = 256

# Weights of red, green and blue. The archive's recorded brightness figures were measured with the
# red and blue weights of the usual grey conversion exchanged, so that is the default.
STANDARD_GREY_WEIGHTS = (299, 587, 114)
SWAPPED_GREY_WEIGHTS = (114, 587, 299)
LUMINANCE_WEIGHTS = (2125, 7154, 721)


def count_levels(levels: np.ndarray) -> np.ndarray:
    """Count each picture's pixels at the levels 0 to 255."""
    slots = levels + np.arange(len(levels))[:, None, None] * LEVELS
    return np.bincount(slots.ravel(), minlength=len(levels) * LEVELS).reshape(
        -1, LEVELS
    )


def count_bins(values: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Count each picture's pixels in 256 equal bins over its own range; the last is closed."""
    bins = (values - low[:, None, None]) * LEVELS
    for picture, divisor in zip(bins, np.maximum(span, 1)):
        picture //= divisor
    return count_levels(np.minimum(bins, LEVELS - 1, out=bins))


def otsu_thresholds(counts: np.ndarray) -> np.ndarray:
    """Find the darkest bin after which a cut maximises between-class variance (Otsu, 1979)."""
    dark = counts.cumsum(1)
    dark_sum = (counts * np.arange(LEVELS)).cumsum(1)
    light = dark[:, -1:] - dark
    light_sum = dark_sum[:, -1:] - dark_sum
    gap = light_sum * dark.astype(float) - dark_sum * light.astype(float)
    score = np.where(counts > 0, gap**2 / np.maximum(dark * light, 1), -1.0)

    def exact_score(at: tuple[int, int]) -> Fraction:
        below, above = int(dark[at]), int(light[at])
        exact_gap = int(light_sum[at]) * below - int(dark_sum[at]) * above
        return Fraction(exact_gap**2, below * above)

    # Floating point cannot tell a tie from a near miss, so close calls are decided in fractions.
    close = score >= score.max(1, keepdims=True) * (1 - 1e-9)
    cuts = close.argmax(1)
    for picture in np.flatnonzero(close.sum(1) > 1):
        contenders = [(picture, cut) for cut in np.flatnonzero(close[picture])]
        cuts[picture] = max(contenders, key=exact_score)[1]
    return cuts


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give each node of a graph the lowest node that it is connected to."""
    root = np.arange(count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, shortcut := root[root]):
            root = shortcut
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return root


class Regions:
    """The 8-connected regions of a stack of masks, in the order of their first pixels.

    Regions are assembled from horizontal runs, which are far fewer than pixels. ``picture``,
    ``number``, ``area`` and ``box`` have an entry per region, and ``count`` one per picture. A box
    is top, left, bottom and right, the last two exclusive.
    """

    def __init__(self, masks: np.ndarray):
        pictures, height, width = masks.shape
        # A blank column and row keep runs from touching across an edge or between pictures.
        stride = width + 1
        flat = np.pad(masks, ((0, 0), (0, 1), (0, 1))).ravel()
        start, end = np.flatnonzero(np.diff(flat, prepend=False)).reshape(-1, 2).T
        line, column = np.divmod(start, stride)
        picture, row = np.divmod(line, height + 1)

        first_below = np.searchsorted(end, start + stride)
        n_below = np.searchsorted(start, end + stride, "right") - first_below
        upper = np.repeat(np.arange(len(start)), n_below)
        lower = (
            np.arange(len(upper)) + (first_below + n_below - n_below.cumsum())[upper]
        )
        first_runs, region = np.unique(
            _label_components(len(start), upper, lower), return_inverse=True
        )

        self._masks = masks
        self._run_region = region
        self._run_length = end - start
        self.picture = picture[first_runs]
        self.count = np.bincount(self.picture, minlength=pictures)
        self._earlier = self.count.cumsum() - self.count
        self.number = np.arange(1, len(first_runs) + 1) - self._earlier[self.picture]
        self.area = np.bincount(region, self._run_length).astype(np.int64)
        self.box = np.column_stack([row, column, row, column])[first_runs]
        np.minimum.at(self.box[:, 1], region, column)
        np.maximum.at(self.box[:, 2], region, row + 1)
        np.maximum.at(self.box[:, 3], region, column + self._run_length)

    def largest(self) -> np.ndarray:
        """Index the largest region of each picture that has any; the earliest wins a tie."""
        return np.lexsort((-self.area, self.picture))[self._earlier[self.count > 0]]

    def painted(self) -> np.ndarray:
        """Give each pixel its region's number, or 0 for background."""
        numbers = np.zeros(self._masks.shape, np.int32)
        numbers[self._masks] = np.repeat(
            self.number[self._run_region], self._run_length
        )
        return numbers


class ImageStack:
    """Pictures as one array of count, height, width and channels. Shared steps run only once."""

    def __init__(self, pixels: np.ndarray):
        self.pixels = pixels
        self.count, self.height, self.width, self.channels = pixels.shape
        self.white = 255 * (sum(LUMINANCE_WEIGHTS) if self.channels == 3 else 1)

    def weighted(self, weights: tuple[int, int, int]) -> np.ndarray:
        """Sum the weighted channels; a single channel is taken as it is."""
        if self.channels == 1:
            return self.pixels[..., 0].astype(np.int32)
        total = self.pixels[..., 0] * np.int32(weights[0])
        total += self.pixels[..., 1] * np.int32(weights[1])
        total += self.pixels[..., 2] * np.int32(weights[2])
        return total

    def grey(self, weights: tuple[int, int, int]) -> np.ndarray:
        """Give the weighted mean of the channels, rounded half up to a level."""
        if self.channels == 1:
            return self.pixels[..., 0]
        return ((self.weighted(weights) + sum(weights) // 2) // sum(weights)).astype(
            np.uint8
        )

    @cached_property
    def brightness(self) -> np.ndarray:
        """Luminance on a scale from 0 to ``white``."""
        return self.weighted(LUMINANCE_WEIGHTS)

    @cached_property
    def threshold(self) -> np.ndarray:
        """The centre of the bin below each picture's best cut; one channel has a bin per level."""
        if self.channels == 1:
            return otsu_thresholds(count_levels(self.brightness)).astype(float)
        low = self.brightness.min((1, 2))
        span = self.brightness.max((1, 2)) - low
        return (
            low
            + (otsu_thresholds(count_bins(self.brightness, low, span)) + 0.5)
            * span
            / LEVELS
        )

    def foreground(self, level: float = 1.0) -> np.ndarray:
        """Mark the pixels that are brighter than ``level`` times the threshold."""
        return (
            self.brightness
            > np.floor(level * self.threshold).astype(np.int32)[:, None, None]
        )

    @cached_property
    def regions(self) -> Regions:
        return Regions(self.foreground())

    def windows(self, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Box a square around each largest region, and tell whether the picture's edge cut it.

        A picture without foreground gets its full extent.
        """
        limits = np.array([self.height, self.width] * 2)
        wanted = np.tile(limits * [0, 0, 1, 1], (self.count, 1))
        near, far = np.hsplit(self.regions.box[self.regions.largest()], 2)
        centre = (near + far) // 2
        half = (
            np.floor((far - near).max(1, keepdims=True) * factor).astype(np.int64) // 2
        )
        wanted[self.regions.count > 0] = np.hstack([centre - half, centre + half])
        windows = wanted.clip(0, limits)
        return windows, (windows != wanted).any(1)


def pool(picture: np.ndarray, size: int) -> np.ndarray:
    """Average the last two axes over ``size`` by ``size`` equal cells, by overlapping area."""

    def overlaps(length: int) -> np.ndarray:
        cell = np.arange(size)[:, None] * length
        pixel = np.arange(length) * size
        shared = np.minimum(cell + length, pixel + size) - np.maximum(cell, pixel)
        return np.maximum(shared, 0).astype(float)

    height, width = picture.shape[-2:]
    return (
        overlaps(height) @ picture.astype(float) @ overlaps(width).T / (height * width)
    )
