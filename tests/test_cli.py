"""End-to-end CLI tests that chain commands as a user would, from raw files to stored results."""

import gzip
import shutil
from itertools import groupby
from pathlib import Path

import pytest

from starsieve.cli import main
from starsieve.queries import images, labels, preparation
from starsieve.sources.releases import get_latest_release
from starsieve.streaming.sinks import read_appended
from tests.support.compare import assert_rows, collect_rows
from tests.support.datasets import CATALOG_HEADER, make_catalog_line, read_rows


@pytest.fixture
def source(data_folders) -> str:
    return data_folders["sf0.001"]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def write_csv_files(source_dir: str, table_name: str, output_dir: Path) -> Path:
    output_dir.mkdir()
    lines = sorted(read_rows(source_dir, table_name), key=lambda row: row["line_id"])
    for file_name, rows in groupby(lines, lambda row: row["file_name"]):
        (output_dir / file_name).write_text("".join(row["line"] + "\n" for row in rows))
    return output_dir


def test_catalog_commands(spark, run, source, tmp_path, capsys):
    csv_dir = write_csv_files(source, "catalog_lines", tmp_path / "csv")
    run("prepare", csv_dir, tmp_path / "prepared", "--test-size", 0.2, "--seed", 42)
    captured = capsys.readouterr()
    assert "scaler\t" in captured.out and "quarantined as bad_shape" in captured.err
    prepared_df = get_latest_release(spark, f"{tmp_path}/prepared").read("prepared")
    assert_rows(prepared_df, collect_rows(preparation.redshift_prepare(spark, source)))

    run("scale", csv_dir, tmp_path / "prepared", tmp_path / "scaled")
    assert (
        get_latest_release(spark, f"{tmp_path}/scaled").read("scaled").count()
        == prepared_df.count()
    )

    run("discover-columns", csv_dir, tmp_path / "columns", "--missing=,NA,NaN,--")
    columns_df = get_latest_release(spark, f"{tmp_path}/columns").read("columns")
    assert_rows(
        columns_df, collect_rows(preparation.csv_feature_discovery(spark, source))
    )

    run("ingest-catalog", csv_dir, tmp_path / "typed")
    run(
        "clean-catalog",
        f"{tmp_path}/typed#catalog",
        tmp_path / "clean",
        "--bands",
        "u,g,z",
    )
    assert (
        get_latest_release(spark, f"{tmp_path}/clean").read("clean").count()
        == prepared_df.count()
    )

    run("train-photometric", f"{source}/photometry.parquet", tmp_path / "model")
    run("score", csv_dir, tmp_path / "model", tmp_path / "scored")
    run("show", f"{tmp_path}/scored#scored", "--rows", 2)
    assert "prediction" in capsys.readouterr().out


def test_image_and_label_commands(spark, run, source, tmp_path):
    for row in read_rows(source, "image_files"):
        (tmp_path / "tree" / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / row["path"]).write_bytes(row["content"])

    run("profile-images", tmp_path / "tree", tmp_path / "profile")
    profile_df = get_latest_release(spark, f"{tmp_path}/profile").read("profile")
    assert_rows(profile_df, collect_rows(images.image_corpus_profile(spark, source)))

    run("clean-images", tmp_path / "tree", tmp_path / "cleaned", "--factor", 1.5)
    cleaned_df = (
        get_latest_release(spark, f"{tmp_path}/cleaned").read("images").drop("channels")
    )
    assert_rows(cleaned_df, collect_rows(images.image_folder_clean(spark, source)))

    run("store-labels", f"{source}/morphology.parquet", tmp_path / "store")
    updates_dir = write_csv_files(source, "label_lines", tmp_path / "csv")
    run("merge-labels", updates_dir, tmp_path / "store")
    merged_df = get_latest_release(spark, f"{tmp_path}/store").read("labels")
    assert_rows(merged_df, collect_rows(labels.label_release_merge(spark, source)))

    shutil.copytree(
        shutil.copytree(tmp_path / "tree", tmp_path / "copy"), tmp_path / "tree/_again"
    )
    run("ingest-images", tmp_path / "tree", tmp_path / "decoded")
    asset_map_path = f"{source}/asset_map.parquet"
    lookup_paths = [asset_map_path, f"{tmp_path}/store#labels"]
    with pytest.raises(SystemExit, match="1"):
        run(
            "crop-dataset",
            f"{tmp_path}/decoded#images",
            *lookup_paths,
            tmp_path / "crops",
        )

    run("newest-images", f"{tmp_path}/tree,{tmp_path}/tree/_again", tmp_path / "newest")
    input_paths = [f"{tmp_path}/newest#images", *lookup_paths]
    run("crop-dataset", *input_paths, tmp_path / "crops")
    asset_ids = [
        row.asset_id
        for row in get_latest_release(spark, f"{tmp_path}/crops")
        .read("crops")
        .collect()
    ]
    assert len(asset_ids) == len(set(asset_ids)) > 10
    run("train-classifier", "svm", *input_paths, tmp_path / "svm")
    run("classify", "svm", input_paths[0], tmp_path / "svm", tmp_path / "classes")
    assert (
        get_latest_release(spark, f"{tmp_path}/classes")
        .read("classes")
        .first()
        .predicted_class
    )


def test_exports_with_rounded_identifiers_or_hundreds_of_columns(spark, run, tmp_path):
    rounded_id_line = make_catalog_line(
        obj_id="1.2376609613303567e+18", spec_obj_id="6.5e+18"
    )
    (tmp_path / "catalog.csv").write_text(
        "\n".join([CATALOG_HEADER, *[rounded_id_line] * 5])
    )
    run(
        "prepare", tmp_path / "catalog.csv", tmp_path / "prepared", "--text-identifiers"
    )
    assert (
        get_latest_release(spark, f"{tmp_path}/prepared").read("prepared").count() == 5
    )

    header = ["dr7objid", "gz2_class", *(f"vote_{i}" for i in range(229))]
    rows = [header, ["1", "Er", *"0" * 229], ["2", "Sb", *"1" * 229]]
    csv_text = "\n".join(map(",".join, rows))
    (tmp_path / "labels.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    run("describe-labels", tmp_path / "labels.csv.gz", tmp_path / "labels")
    assert get_latest_release(spark, f"{tmp_path}/labels").read("families").count() == 2
    assert (
        get_latest_release(spark, f"{tmp_path}/labels").read("columns").count() == 231
    )


def test_stream_and_query_commands(spark, run, source, tmp_path, capsys):
    run("stream", "crops", source, tmp_path / "crops")
    assert read_appended(spark, f"{tmp_path}/crops", "crops").count() > 10
    run("queries")
    assert "class_balance" in capsys.readouterr().out
    run("query", "class_balance", source)
    assert "features_or_disk" in capsys.readouterr().out


def test_user_errors_exit_with_message_instead_of_traceback(
    run, source, tmp_path, capsys
):
    for args, message in [
        (("query", "no_such_query", source), "No query"),
        (("show", f"{tmp_path}#clean"), "No finished release"),
    ]:
        with pytest.raises(SystemExit, match="1"):
            run(*args)
        assert message in capsys.readouterr().err
