"""Test query scans and behaviour in caller-provided Spark sessions."""

import re
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsieve.domain import FILE_SCHEMA, IMAGE_SCHEMA
from starsieve.queries.models import redshift_forest
from tests.support.compare import assert_rows, collect_rows
from tests.support.datasets import make_arrow_table
from tests.support.plain_session import PlainRun
from tests.support.png import encode_png

PROFILE_QUERIES = (
    "catalog_profile",
    "redshift_summary",
    "star_redshift_summary",
    "catalog_exploration_report",
)

# Sized so that two tasks would exceed the heap if each loaded all images in its file at once.
FILES, PICTURES_PER_FILE, HEAP = 2, 600, "1g"


@pytest.fixture(scope="module")
def catalog_run(data_folders, tmp_path_factory) -> PlainRun:
    queries = dict.fromkeys(
        [*PROFILE_QUERIES, "run_band_box_stats"], data_folders["sf0.01"]
    )
    queries["redshift_forest"] = data_folders["sf0.1"]
    return PlainRun.of(tmp_path_factory.mktemp("catalog"), queries, cores=3, heap="2g")


@pytest.fixture(scope="module")
def n_rows(data_folders) -> int:
    return pq.read_table(
        f"{data_folders['sf0.01']}/photometry.parquet", columns=[]
    ).num_rows


@pytest.mark.parametrize(
    ("name", "most_scans"), list(zip(PROFILE_QUERIES, [4, 1, 1, 8]))
)
def test_reports_stay_within_scan_limit(catalog_run, n_rows, name, most_scans):
    assert (
        0
        < sum(rows_read for _, rows_read in catalog_run.scans(name, "photometry"))
        <= most_scans * n_rows
    )


def test_profile_reads_each_column_once(catalog_run, n_rows):
    rows_read_by_column = Counter()
    for columns, rows_read in catalog_run.scans("catalog_profile", "photometry"):
        rows_read_by_column.update(dict.fromkeys(columns, rows_read))
    assert list(rows_read_by_column.values()) == [n_rows] * 18


@pytest.mark.parametrize("name", [*PROFILE_QUERIES, "run_band_box_stats"])
def test_reports_avoid_python_udfs_and_unbounded_aggregates(catalog_run, name):
    plan_text = "\n".join(node["simpleString"] for node in catalog_run.nodes[name])
    assert "HashAggregate" in plan_text
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|percentile|collect_", plan_text
    )


def test_forest_is_independent_of_core_count(spark, data_folders, catalog_run):
    expected = collect_rows(redshift_forest(spark, data_folders["sf0.1"]))
    assert_rows(catalog_run.result("redshift_forest"), expected)


def write_full_size_images(data_dir, n_files: int, images_per_file: int) -> None:
    """Write 424 x 424 images to Parquet as distinct decoded images and as copies of one PNG."""
    image = np.zeros((424, 424, 3), np.uint8)
    image[150:250, 150:250] = 200
    delivered_at = datetime(2024, 3, 1, tzinfo=UTC)
    content = encode_png(image)
    for table in ("galaxy_images", "image_files"):
        (data_dir / f"{table}.parquet").mkdir(parents=True)
    for file_index, asset_ids in enumerate(
        np.arange(n_files * images_per_file).reshape(n_files, -1).tolist()
    ):
        rows = [
            (a, *image.shape, bytes(divmod(a, 64)) + image.tobytes()[2:])
            for a in asset_ids
        ]
        path = data_dir / "galaxy_images.parquet" / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, IMAGE_SCHEMA), path, write_batch_size=4)
        rows = [(f"{asset_id}.png", delivered_at, content) for asset_id in asset_ids]
        pq.write_table(
            make_arrow_table(rows, FILE_SCHEMA),
            data_dir / "image_files.parquet" / path.name,
        )


def test_full_size_image_queries_run_with_small_heap(tmp_path):
    write_full_size_images(tmp_path / "data", FILES, PICTURES_PER_FILE)
    names = [
        "corpus_intensity",
        "crop_to_object",
        "image_folder_clean",
        "stream_image_crops",
    ]
    run = PlainRun.of(
        tmp_path, dict.fromkeys(names, f"{tmp_path}/data"), cores=FILES, heap=HEAP
    )
    assert run.result("corpus_intensity")["n_images"].to_pylist() == [
        FILES * PICTURES_PER_FILE
    ]
    for name in names[1:]:
        crop_heights = pq.read_table(tmp_path / name, columns=["crop_height"])[
            "crop_height"
        ]
        assert crop_heights.to_pylist() == [150] * (FILES * PICTURES_PER_FILE)
