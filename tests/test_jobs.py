"""What the batch jobs store beside their main results. The CSV lines here are made up."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsieve.domain import CATALOG_SCHEMA, FEATURES
from starsieve.operators.pictures import decode_files
from starsieve.plans import catalog, exploration, images, labels
from starsieve.queries import images as image_queries
from starsieve.session import run_concurrently
from starsieve.sources.csv_schema import infer_schema_from_header
from starsieve.sources.releases import get_latest_release
from starsieve.sources.tables import read_tables
from tests.support import datasets
from tests.support.compare import assert_rows, collect_rows
from tests.support.slow_pictures import Picture


@pytest.fixture
def awkward(spark, data_folders):
    return lambda *names: read_tables(spark, data_folders["awkward"], *names)


def test_ingest_accounts_for_every_line(awkward, tmp_path):
    (lines,) = awkward("catalog_lines")
    release = catalog.ingest_catalog(lines, str(tmp_path))
    loaded = release.read("catalog")
    quarantine = release.read("quarantine")
    rejected = lines.where("line_no > 1 AND line != ''").join(
        loaded, loaded.row_id == lines.line_id, "left_anti"
    )
    assert_rows(quarantine.drop("reason"), collect_rows(rejected))
    assert {row["reason"] for row in collect_rows(quarantine)} == {
        "bad_shape",
        "bad_value",
    }
    assert collect_rows(release.read("shape")) == [
        {"n_rows": loaded.count(), "n_columns": 18}
    ]


def test_prepare_works_from_files_that_lack_bands_and_identifiers(spark, tmp_path):
    records = [
        f"{n},{20 + n % 3},{'STAR' if n % 2 else 'QSO'},{n / 10},seen"
        for n in range(10)
    ]
    text = [
        "MJD,u,class,redshift,remark",
        *records,
        "1,-9999,STAR,0,failed",
        "too,short",
    ]
    (tmp_path / "in.csv").write_text("\n".join(text))
    source = str(tmp_path / "in.csv")
    output = str(tmp_path / "out")

    first = catalog.prepare_from_files(spark, source, output, test_size=0.3, seed=7)
    assert set(first.schemas) == {
        *(
            "catalog",
            "quarantine",
            "prepared",
            "scaler",
            "class_mapping",
            "feature_names",
        ),
        "column_roles",
    }
    assert [row.feature for row in first.read("feature_names").collect()] == [
        "u",
        "class_code",
    ]
    assert first.read("quarantine").select("line_no", "line").collect() == [
        (13, "too,short")
    ]

    catalog.prepare_from_files(
        spark, source, output, test_size=0.3, seed=7, verbose=True
    )
    rerun = get_latest_release(spark, output)
    assert_rows(rerun.read("prepared"), collect_rows(first.read("prepared")))
    sides = rerun.read("split_report").select("split", "n_rows")
    assert dict(sides.collect()) == {"train": 7, "test": 3}
    assert rerun.read("correlation_matrix").count() == 9
    assert rerun.read("column_profile").count() == 5


def test_an_undeclared_numeric_column_becomes_a_scaled_feature(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "u,sky.level,class,redshift,note\n20,1,STAR,0.5,clear\n"
    )
    records = "".join(f"21,{level},QSO,1,\n" for level in ("3", "--", "5.5", "7"))
    (tmp_path / "in/b.csv").write_text(
        '"u","sky.level","class","redshift","note"\n' + records
    )
    output = str(tmp_path / "out")
    release = catalog.prepare_from_files(
        spark, str(tmp_path / "in"), output, missing=["", "--"]
    )

    prepared = release.read("prepared").toArrow().to_pandas()
    level = prepared["sky.level"]
    train = prepared["sky.level"][prepared.split == "train"]
    assert sorted(level.dropna()) == [1, 3, 5.5, 7] and len(level) == 5
    expected = (level - train.mean()) / train.std(ddof=0)
    np.testing.assert_allclose(prepared["sky.level_scaled"], expected)
    roles = dict(release.read("column_roles").select("column_name", "role").collect())
    assert (roles["sky.level"], roles["note"]) == ("feature", "left_out")

    late = datasets.make_lines_table(
        late=["u,sky.level,class", "20,3,QSO", "20,cloudy,QSO"]
    )
    lines = spark.createDataFrame(late)
    scaled = catalog.scale_delivery(
        lines, output, infer_schema_from_header(lines, CATALOG_SCHEMA)
    )
    (row,) = collect_rows(scaled)
    assert row["sky.level_scaled"] == pytest.approx(expected[level == 3].item())


@pytest.mark.parametrize(
    ("header", "missing"), [("u,class", "redshift"), ("u,redshift", "class")]
)
def test_prepare_names_a_missing_column_before_it_writes(
    spark, tmp_path, header, missing
):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match=f"Required columns \\['{missing}'\\]"):
        catalog.prepare_from_files(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_a_delivery_is_scaled_exactly_like_the_prepared_rows(awkward, tmp_path):
    (lines,) = awkward("catalog_lines")
    prepared = catalog.prepare_training_data(lines, str(tmp_path)).read("prepared")
    expected = prepared.selectExpr(
        "row_id AS line_id", *(f"{name}_scaled" for name in FEATURES)
    )
    assert_rows(catalog.scale_delivery(lines, str(tmp_path)), collect_rows(expected))


def test_a_delivery_that_lacks_a_scaled_feature_is_refused(spark, awkward, tmp_path):
    catalog.publish_scaler(*awkward("photometry"), str(tmp_path))
    lines = spark.createDataFrame(
        datasets.make_lines_table(late=["u,class", "20,STAR"])
    )
    with pytest.raises(ValueError, match="alpha"):
        catalog.scale_delivery(
            lines, str(tmp_path), infer_schema_from_header(lines, CATALOG_SCHEMA)
        )


def test_the_clean_catalogue_comes_with_its_codes_and_report(awkward, tmp_path):
    release = catalog.publish_clean_catalog(*awkward("photometry"), str(tmp_path))
    assert dict(release.read("class_mapping").collect()) == {
        "GALAXY": 0,
        "STAR": 1,
        "QSO": 2,
    }
    report = release.read("cleaning_report").first()
    assert (report.rows_after, len(report.dropped_columns)) == (
        release.read("clean").count(),
        9,
    )


def test_exploration_stores_every_report_as_it_is_computed_alone(
    spark, data_dir, tmp_path
):
    (photometry,) = read_tables(spark, data_dir, "photometry")
    release = exploration.explore_catalog(photometry, str(tmp_path))

    def compare(report: exploration.Report) -> None:
        assert_rows(release.read(report.__name__), collect_rows(report(photometry)))

    reports = (*exploration.SUMMARY_REPORTS, *exploration.CHART_REPORTS)
    run_concurrently(spark, [partial(compare, report) for report in reports])


def test_ingested_pictures_are_the_ones_that_were_encoded(spark, data_folders):
    ingested = image_queries.image_folder_ingest(spark, data_folders["awkward"])
    rows = {row["path"]: row for row in collect_rows(ingested)}
    originals = datasets.get_images_by_path()
    assert len(rows) == datasets.image_files().num_rows
    decoded = {
        path: ("ok", *array.shape, array.tobytes()) for path, array in originals.items()
    }
    for path, row in rows.items():
        assert tuple(row.values())[2:] == decoded.get(
            path, ("unreadable", None, None, None, None)
        )
    assets = {
        "batch/redo/001.jpg": 1,
        "a.b/77": 77,
        "batch/40.jpg": 40,
        "batch/5 (1).jpg": None,
    }
    assets |= {"batch/6.tar.jpg": None, "batch/1234567890123456789.jpg": None}
    assert {path: rows[path]["asset_id"] for path in assets} == assets


def test_each_asset_gets_its_newest_readable_file(awkward, tmp_path):
    deliveries = awkward("image_files", "image_redeliveries")
    release = images.publish_latest_images(deliveries, str(tmp_path))
    stored = collect_rows(release.read("images"))
    rows = {row["asset_id"]: row for row in stored}
    assert len(stored) == len(rows) and set(rows) == {*range(30), 40, 77}

    again = {
        0: "_late/0.PNG",
        3: ".sync/0003",
        6: "batch/6.png",
        8: "z/8.jpg",
        40: "z/40.jpg",
    }
    first = {
        1: "batch/redo/001.jpg",
        2: "batch/2.jpg",
        7: "batch/7.jpg",
        11: "batch/11.jpg",
    }
    assert {asset: rows[asset]["path"] for asset in again | first} == again | first
    for asset, row in rows.items():
        resent = asset in again
        array = (
            datasets.blocks((2, 9, 3, 12))
            if resent
            else datasets.get_images_by_path()[row["path"]]
        )
        assert tuple(row.values())[3:] == (*array.shape, array.tobytes())

    quarantine = release.read("quarantine").collect()
    assert len(quarantine) == 13
    assert {(1, "z/11.png", "unreadable"), (1, "z/_DSC12.jpg", "no_asset_id")} < set(
        quarantine
    )
    assert {(0, "notes.txt", "no_asset_id"), (1, "notes.txt", "no_asset_id")} < set(
        quarantine
    )


def test_newest_pictures_equal_a_choice_among_all_decoded_files(
    spark, answer, data_dir
):
    candidates = []
    for delivery, files in enumerate(
        read_tables(spark, data_dir, *datasets.FILE_TABLES)
    ):
        for row in collect_rows(decode_files(files)):
            named = re.fullmatch(r"(?:.*/)?([0-9]{1,18})(?:\.[^./]*)?", row["path"])
            if named and row["pixels"]:
                candidates.append(
                    (row["modified_at"], row["path"], delivery, int(named[1]), row)
                )
    newest = {
        asset: {"asset_id": asset, **row} for *_, asset, row in sorted(candidates)
    }
    assert_rows(answer("newest_asset_images", data_dir), list(newest.values()))


def test_pictures_without_an_asset_are_quarantined_by_the_crop_job(awkward, tmp_path):
    pictures, *links = awkward("galaxy_images", "asset_map", "morphology")
    nameless = pictures.where("asset_id = 0").withColumn(
        "asset_id", lit(None).cast("long")
    )
    release = images.publish_labelled_crops(nameless, *links, str(tmp_path))
    assert release.read("quarantine").collect() == [(None, "no_asset_id")]


def decoded_files(answer, data_dir: str) -> dict[str, Picture]:
    rows = (
        row.values() for row in collect_rows(answer("image_folder_ingest", data_dir))
    )
    return {
        path: Picture(*picture) for path, _, status, *picture in rows if status == "ok"
    }


def test_cleaning_a_folder_masks_and_crops_each_colour_original(answer, data_dir):
    expected = [
        {
            "path": path,
            "height": picture.height,
            "width": picture.width,
            "pixels": picture.pixels,
        }
        | {"masked": picture.masked().pixels, **picture.crop()}
        for path, picture in decoded_files(answer, data_dir).items()
        if picture.channels == 3
    ]
    assert_rows(answer("image_folder_clean", data_dir), expected)


def test_the_corpus_profile_covers_the_files_named_jpg(answer, data_dir):
    paths = [row["path"] for row in datasets.read_rows(data_dir, "image_files")]
    pictures = [
        p
        for path, p in decoded_files(answer, data_dir).items()
        if path.endswith(".jpg")
    ]
    (profile,) = collect_rows(answer("image_corpus_profile", data_dir))
    assert profile.pop("n_files") == sum(path.endswith(".jpg") for path in paths)
    if not pictures:
        assert list(profile.values()) == [0, *[None] * 8, 0, None, None]
        return
    shapes = np.array([(p.height, p.width, p.channels) for p in pictures])
    grey = np.concatenate([picture.grey for picture in pictures])
    extremes = [end(shapes[:, axis]) for axis in (0, 1) for end in (min, max)]
    assert profile.pop("same_shape") == (len(np.unique(shapes, axis=0)) == 1)
    assert list(profile.values()) == pytest.approx(
        [len(pictures), *shapes.mean(0), *extremes, len(grey), grey.mean(), grey.std()]
    )


def test_cleaning_takes_a_crop_factor_and_says_why_files_were_left_out(
    awkward, tmp_path
):
    release = images.publish_clean_images(
        *awkward("image_files"), str(tmp_path), factor=2.5
    )
    originals = datasets.get_images_by_path()
    for row in collect_rows(release.read("images")):
        assert row["crop"] == Picture.of(originals[row["path"]]).crop(2.5)["crop"]
    reasons = dict(release.read("quarantine").collect())
    assert (reasons["batch/9.png"], reasons["batch/40.jpg"]) == (
        "not_colour",
        "unreadable",
    )


def test_the_crop_data_set_counts_what_it_dropped(awkward, tmp_path):
    tables = awkward("galaxy_images", "asset_map", "morphology")
    release = images.publish_labelled_crops(*tables, str(tmp_path))
    dropped = dict(release.read("dropped").collect())
    assert release.read("crops").count() + sum(dropped.values()) == tables[0].count()
    assert (dropped["unreadable"], dropped["conflicting_labels"]) == (7, 2)
    assert {"not_colour", "no_foreground", "empty_crop"} < set(dropped)


def test_label_files_are_described(awkward, tmp_path):
    release = labels.describe_label_files(*awkward("label_lines"), str(tmp_path))
    assert release.read("label_count").first().n_labels == 13
    examples = release.read("examples").orderBy("first_line_id").collect()
    assert len(examples) == 10 and [row.gz2_class for row in examples[:3]] == [
        "Er",
        "Er ",
        " Sb",
    ]
    assert release.read("quarantine").count() == 3
    assert release.read("columns").where("column_name = 'dr7objid'").first().n_null == 1


def test_a_merge_is_all_or_nothing_and_can_be_repeated(
    spark, awkward, tmp_path, monkeypatch
):
    store = str(tmp_path)
    morphology, lines = awkward("morphology", "label_lines")
    labels.publish_labels(morphology, store)

    def failing_upsert(table, *_arguments, **_options):
        return table.where("raise_error('stopped') IS NULL")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(labels, "upsert", failing_upsert)
        labels.merge_label_files(lines, store)
    assert_rows(
        get_latest_release(spark, store).read("labels"), collect_rows(morphology)
    )

    once = labels.merge_label_files(lines, store)
    twice = labels.merge_label_files(lines, store)
    assert_rows(
        twice.read("labels").drop("outcome"),
        collect_rows(once.read("labels").drop("outcome")),
    )
    assert twice.read("labels").where("outcome = 'inserted'").isEmpty()
    assert once.read("quarantine").where("reason = 'missing_id'").count() == 1


def test_reconciling_counts_every_problem(awkward, tmp_path):
    tables = awkward("image_files", "asset_map", "morphology")
    release = labels.reconcile_assets(*tables, str(tmp_path))
    counts = dict(release.read("counts").collect())
    assert (
        len(counts) == 4 and sum(counts.values()) == release.read("unmatched").count()
    )
