"""Test queries on small synthetic datasets against hand-computed results."""

import hashlib
import math

import pyarrow as pa
import pytest

from starsieve.domain import IMAGE_SCHEMA
from starsieve.queries import discover_queries
from tests.support.datasets import NAN, make_catalog, make_arrow_table, write_tables

FAILED_SENTINEL = -9999.0
LARGE_INT = 2**62


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name: str, rows: list[dict] = (), **tables: pa.Table) -> list[tuple]:
        folder = write_tables(tmp_path, photometry=make_catalog(rows), **tables)
        return sorted(
            map(tuple, discover_queries()[name](spark, folder).collect()), key=repr
        )

    return run_query


def test_repeated_object_ids(ask):
    rows = [
        {"obj_id": LARGE_INT + 1},
        {"obj_id": LARGE_INT, "u": NAN},
        {"obj_id": LARGE_INT, "u": None},
        {"obj_id": LARGE_INT, "spec_obj_id": 10**19},
        {"obj_id": LARGE_INT, "spec_obj_id": None},
        {"obj_id": None},
        {"obj_id": None},
        {"obj_id": 5},
        {"obj_id": 5, "class": "star"},
    ]
    assert ask("repeated_object_ids", rows) == [
        (LARGE_INT, 4, 3, 2, 1),
        (5, 2, 2, 1, 7),
    ]


def test_spectrum_class_conflicts(ask):
    classes = {
        1: ["STAR", "star", "STAR", "", None],
        2: ["QSO", "QSO", None],
        None: ["A", "B"],
    }
    rows = [
        {"spec_obj_id": key, "class": name} for key in classes for name in classes[key]
    ]
    assert ask("spectrum_class_conflicts", rows) == [(1, 4, 3, ["", "STAR", "star"])]


def test_run_quality_profile(ask):
    rows = [
        {"obj_id": 1, "redshift": 1.0},
        {"obj_id": 1, "redshift": 2.0, "r": FAILED_SENTINEL},
        {"obj_id": 2, "redshift": 6.0, "class": None},
        {"obj_id": None, "redshift": NAN},
        {"obj_id": 3, "redshift": 50.0, "g": FAILED_SENTINEL, "alpha": None},
        {"run_id": None, "redshift": 4.0, "plate": None},
    ]
    assert ask("run_quality_profile", rows) == [
        (1, 5, 3, 1, 3, 2.0, pytest.approx(math.sqrt(7))),
        (None, 1, 1, 0, 0, 4.0, None),
    ]


def test_sentinel_patterns(ask):
    rows = [
        {"u": NAN},
        *(dict.fromkeys(bands, FAILED_SENTINEL) for bands in ("i", "zgu", "ir", "i")),
    ]
    expected = [("i", 2, 1, False), ("ri", 1, 3, False), ("ugz", 1, 2, True)]
    assert ask("sentinel_patterns", rows) == expected


def test_label_conflicts(ask):
    assets = {
        "objid": [1, 2, 2, 2, 3, 3, None, 4],
        "asset_id": [10, 10, 20, 21, 30, 30, 30, None],
    }
    labels = {
        "dr7objid": [1, 1, 2, 2, 2, None, None],
        "gz2_class": [*"Ee", "S", "S", "", *"AB"],
    }
    assert ask(
        "label_conflicts", asset_map=pa.table(assets), morphology=pa.table(labels)
    ) == [
        ("asset_with_many_objects", 10, 2),
        ("object_with_many_assets", 2, 3),
        ("object_with_many_labels", 1, 2),
    ]


def test_redshift_summary(ask):
    rows = [
        {"redshift": value} for value in (-2.0, 0.0, -0.0, 3.0, 3.0, 8.0, NAN, None)
    ]
    summary_stats = (-2, 8, 2, 1.5, 0, math.sqrt(62 / 5))
    sign_stats = (2, 1, 3, 25, 12.5, 37.5)
    assert ask("redshift_summary", rows) == [
        pytest.approx((8, *summary_stats, 4, *sign_stats))
    ]


def test_star_redshift_summary(ask):
    rows = [{"redshift": value} for value in (1.0, 1.0, 2.0, 8.0, 0.0, -1.0, -1.0, NAN)]
    rows += [{"class": "STAR "}, {"class": "QSO"}]
    assert ask("star_redshift_summary", rows) == [
        (8, 4, 1, 2, 50.0, 1.0, 8.0, 3.0, 1.5)
    ]


def test_band_linear_fits(ask):
    test_id, *train_ids = sorted(
        range(5), key=lambda key: hashlib.md5(b"42:%d" % key).digest()
    )
    points = zip(
        train_ids, [0.0, 1.0, 2.0, 3.0], [0.0, 2.0, 2.0, 4.0], [0.0, 1.0, 1.0, None]
    )
    rows = [{"row_id": key, "u": u, "redshift": y, "g": g} for key, u, y, g in points]
    rows += [
        {"row_id": test_id, "u": 4.0, "redshift": 8.0, "g": None},
        {"row_id": 9, "z": FAILED_SENTINEL},
    ]
    fits = {row[0]: row[1:] for row in ask("band_linear_fits", rows)}
    assert fits.pop("u") == pytest.approx((4, 1, 1.2, 0.2, 0.9, 3.0))
    assert fits.pop("g") == pytest.approx((3, 0, 2.0, 0.0, 1.0, None))
    assert fits == dict.fromkeys("riz", (4, 1, None, None, None, None))


def test_class_filters_and_counts(ask):
    observations = [("STAR", 0.5), ("STAR", 0.0), ("STAR", NAN), ("star", 1.0)]
    observations += [("QSO", -0.0), (None, 0.0)]
    rows = [{"class": name, "redshift": redshift} for name, redshift in observations]
    rows.append({"class": "QSO", "redshift": 0.0, "u": FAILED_SENTINEL})
    assert [row[0] for row in ask("catalog_preview", rows)] == [0, 1, 2, 3, 4]
    assert [row[0] for row in ask("receding_stars", rows)] == [0]
    assert ask("zero_redshift_classes", rows) == [("QSO", 2), ("STAR", 1)]
    assert ask("class_counts", rows) == [
        ("QSO", 2, 1),
        ("STAR", 1, 3),
        ("star", None, 1),
    ]
    assert ask("encoded_class_counts", rows) == [(1, 3), (2, 1)]


def test_correlations_with_redshift(ask):
    values = [
        (1.0, 3.0, 1.0),
        (2.0, 2.0, 3.0),
        (3.0, 1.0, 2.0),
        (9.0, FAILED_SENTINEL, 9.0),
    ]
    rows = [dict(zip(("redshift", "u", "g"), row)) for row in values]
    actual = {
        name: corr for name, _, corr, _ in ask("redshift_correlations", rows) if corr
    }
    assert actual == pytest.approx({"redshift": 1, "g": 0.5, "u": -1})


def test_partially_matched_files_images_and_labels(ask):
    files = {"path": ["a/1.jpg", "a/3.jpg", "9.png"], "content": [b"xy", b"", b"z"]}
    tables = {
        "image_files": pa.table(files),
        "galaxy_images": make_arrow_table(
            [(1, 1, 2, 1, b"ab"), (2, 1, 2, 1, b"cut")], IMAGE_SCHEMA
        ),
        "asset_map": pa.table(
            {"objid": [10, 20, 30], "sample": ["s"] * 3, "asset_id": [1, 2, 3]}
        ),
        "morphology": pa.table(
            {"dr7objid": [10, 20, 40], "gz2_class": ["Er", "Sb", "Ei"]}
        ),
    }
    assert ask("image_file_inventory", **tables) == [
        ("", "png", 1, 1, 0),
        ("a", "jpg", 2, 2, 1),
    ]
    assert ask("image_shape_counts", **tables) == [(1, 2, 1, 1, 1)]
    assert ask("image_label_join", **tables) == [("a/1.jpg", 1, 10, "Er")]
    assert ask("unmatched_assets", **tables) == [
        *[("image_without_label", 3), ("image_without_mapping", 9)],
        *[("label_without_image", 20), ("label_without_mapping", 40)],
    ]
    assert ask("missing_picture_bias", **tables) == [
        ("s", "features_or_disk", 1, 1, 0.5, 0),
        ("s", "smooth", 1, 0, 0.5, 1),
        ("unknown", "smooth", 1, 1, 1, None),
    ]


def test_csv_audit_accounts_for_every_input_line(ask):
    record = "7,1.5,2.5,20,19,18,17,16,1,301,2,3,99,STAR,0.1,4,52000,5"
    header = ",".join(make_catalog([]).column_names[1:])
    parseable = [
        record,
        record,
        record.replace("STAR", '"a, ""b"""'),
        record.replace("1.5", "NA"),
    ]
    parseable += [record.replace(",20,", ",-9999,"), record.replace(",17,", ",-9999,")]
    bad_shape = [
        f"{record},6",
        record.replace(",", ";"),
        record.replace("STAR", '"STAR'),
    ]
    bad_value = [header, f"7e0{record[1:]}", f" {record}", record.replace("0.1", "far")]
    files = {
        "a.csv": [header, "", *parseable, *bad_shape, *bad_value],
        "A.csv": [record],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    table = pa.Table.from_pylist(
        [{"line_id": n, **line} for n, line in enumerate(lines)]
    )
    assert ask("catalog_csv_audit", catalog_lines=table) == [
        ("A.csv", 1, 0, 1, 0, 0, 0),
        ("a.csv", 15, 6, 2, 3, 4, 1),
    ]
