"""Test vectorised image operations against the per-pixel reference on arbitrary images."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starsieve.functions.pixels import (
    STANDARD_GREY_WEIGHTS,
    SWAPPED_GREY_WEIGHTS,
    Regions,
    ImageStack,
    otsu_thresholds,
    pool,
)
from tests.support.datasets import blocks
from tests.support.slow_pictures import Picture

IMAGE_DIMENSIONS = st.integers(1, 9)
IMAGE_BATCHES = arrays(
    np.uint8,
    st.tuples(
        st.integers(1, 3), IMAGE_DIMENSIONS, IMAGE_DIMENSIONS, st.sampled_from([1, 3])
    ),
    elements=st.sampled_from([0, 1, 2, 128, 255]) | st.integers(0, 255),
)


@settings(max_examples=300, deadline=None, database=None)
@given(IMAGE_BATCHES, st.sampled_from([0.5, 1.0, 1.5, 2.7]))
def test_batch_segmentation_matches_per_image_reference(pixels, factor):
    stack = ImageStack(pixels)
    windows, clipped = stack.windows(factor)
    for index, reference in enumerate(map(Picture.of, pixels)):
        assert stack.threshold[index] == reference.threshold
        assert stack.foreground(0.99)[index].ravel().tolist() == reference.mask("0.99")
        in_image = stack.regions.picture == index
        actual = np.column_stack(
            [stack.regions.number, stack.regions.area, stack.regions.box]
        )[in_image]
        assert actual.tolist() == [
            list(reference.describe(region).values()) for region in reference.regions
        ]
        _, top, bottom, left, right, is_clipped = reference.window(factor).values()
        assert (*windows[index], clipped[index]) == (
            top,
            left,
            bottom,
            right,
            is_clipped,
        )


@pytest.mark.parametrize("share", [0.2, 0.4, 0.5, 0.7])
def test_connected_components_match_reference_on_random_masks(share):
    mask = np.random.default_rng(6).random((1, 90, 70)) < share
    expected = np.zeros((90, 70), int)
    for label, region in enumerate(
        Picture.of(mask[0, :, :, None].astype(np.uint8)).regions, 1
    ):
        expected[tuple(zip(*region))] = label
    np.testing.assert_array_equal(Regions(mask).painted()[0], expected)


@pytest.mark.parametrize(
    ("boxes", "areas", "window"),
    [
        ([(6, 10, 5, 11)], [24], [4, 4, 12, 12]),
        ([(0, 4, 0, 4)], [16], [0, 0, 5, 5]),
        ([(4, 6, 4, 6), (6, 8, 6, 8)], [8], [3, 3, 9, 9]),
        ([(2, 4, 10, 12), (10, 12, 2, 4)], [4, 4], [2, 10, 4, 12]),
        ([(1, 6, 1, 6), (8, 10, 8, 10)], [25, 4], [0, 0, 6, 6]),
        ([(8, 9, 8, 9)], [1], [8, 8, 8, 8]),
        ([], [], [0, 0, 16, 16]),
    ],
    ids=["plain", "clipped", "diagonal", "tie", "off_centre", "one_pixel", "blank"],
)
def test_crop_windows_for_known_images(boxes, areas, window):
    stack = ImageStack(blocks(*boxes)[None])
    assert stack.regions.area.tolist() == areas
    assert stack.windows(1.5)[0].tolist() == [window]


def test_otsu_picks_lowest_threshold_on_ties_and_optimum_on_near_ties():
    counts = np.zeros((3, 256), np.int64)
    peak = 10**9
    counts[:, [0, 100, 200]] = [
        [peak, 7, peak],
        [peak - 1, 7, peak],
        [peak, 7, peak - 1],
    ]
    assert otsu_thresholds(counts).tolist() == [0, 100, 0]


def test_grey_weights():
    red_and_blue = ImageStack(np.array([[[[255, 0, 0], [0, 0, 255]]]], np.uint8))
    assert red_and_blue.grey(SWAPPED_GREY_WEIGHTS).ravel().tolist() == [29, 76]
    assert red_and_blue.grey(STANDARD_GREY_WEIGHTS).ravel().tolist() == [76, 29]


@settings(deadline=None, database=None)
@given(arrays(np.uint8, st.tuples(st.integers(1, 40), st.integers(1, 40))))
def test_pooling_preserves_mean(image):
    assert pool(image, 16).mean() == pytest.approx(image.mean())
