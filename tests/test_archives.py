"""Tests for reading ZIP archives in place. All are synthetic, and some are deliberately corrupt."""

import gzip
import io
import random
import zipfile
from collections.abc import Mapping
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from starsieve.plans.images import ingest_downloads
from starsieve.sources.archives import list_members, read_archives, read_members
from tests.support.compare import assert_rows
from tests.support.datasets import BASE_OBJECT_ID, blocks
from tests.support.files import write_files
from tests.support.png import encode_png

ARCHIVE_TIMESTAMP = datetime(2024, 11, 30, 23, 59, 58, tzinfo=UTC)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"made up PK\x05\x06 for a test of the directory search"
        for path, content in members.items():
            archive.writestr(
                zipfile.ZipInfo(path, ARCHIVE_TIMESTAMP.timetuple()[:6]),
                content,
                compression,
            )
    return buffer.getvalue()


def test_members_round_trip_across_zip_formats(spark, tmp_path, monkeypatch):
    members = {
        "_a/1.jpg": b"x" * 9999,
        ".b/é 𝑆": random.Random(0).randbytes(999),
        "empty": b"",
    }
    archives = {
        "deflated.zip": make_zip(members | {"folder/": b""}),
        "_stored": make_zip(members, zipfile.ZIP_STORED),
        "sub/bzip2.zip": make_zip(members, zipfile.ZIP_BZIP2),
        "with_preamble.zip": b"#!/bin/sh\n" + make_zip(members),
    }
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    archives["zip64.zip"] = make_zip(members)
    folder = write_files(
        tmp_path, archives | {"nothing.zip": make_zip({}), "_SUCCESS": b""}
    )
    expected = [
        {"path": p, "modified_at": ARCHIVE_TIMESTAMP, "content": c}
        for p, c in members.items()
    ]
    assert_rows(read_archives(spark, folder), expected * len(archives))


def test_single_archive_is_partitioned_into_contiguous_member_ranges(spark, tmp_path):
    members = {str(i): b"%d" % i for i in range(2**16 + 10)}
    folder = write_files(tmp_path, {"all.zip": make_zip(members, zipfile.ZIP_STORED)})
    files_df = read_archives(spark, folder).withColumn("task", spark_partition_id())
    aggs = map(
        expr,
        ["count_if(string(content) = path)", "max(int(path)) - min(int(path)) + 1"],
    )
    stats = files_df.groupBy("task").agg(*aggs).collect()
    assert len(stats) == spark.sparkContext.defaultParallelism
    assert all(n == span for _, n, span in stats) and sum(
        n for _, n, _ in stats
    ) == len(members)


def test_corruption_is_isolated_to_affected_member_or_archive(spark, tmp_path):
    deflated = make_zip({"bad stream": bytes(range(200)) * 9, "after": b"two"})
    archives = {
        "a.zip": make_zip({"bad sum": b"abcdef", "next": b"one"}, 0).replace(
            b"abcdef", b"abcxef"
        ),
        "b.zip": deflated[:45] + b"\xff" * 20 + deflated[65:],
        "c.zip": make_zip({"other method": b"three"}, zipfile.ZIP_LZMA),
        "cut.zip": deflated[:150],
        "empty.zip": b"",
    }
    folder = write_files(tmp_path, archives)
    members_df = read_members(list_members(spark, folder)).select(
        "archive", "path", "content"
    )
    assert set(members_df.collect()) == {
        *[("a.zip", "bad sum", None), ("a.zip", "next", b"one")],
        *[("b.zip", "bad stream", None), ("b.zip", "after", b"two")],
        *[
            ("c.zip", "other method", None),
            ("cut.zip", None, None),
            ("empty.zip", None, None),
        ],
    }
    with pytest.raises(ValueError, match="not a whole ZIP archive"):
        read_archives(spark, f"{folder}/cut.zip")


def test_ingest_downloads_publishes_labelled_images_and_quarantines_rejects(
    spark, tmp_path
):
    image = blocks((2, 9, 3, 12))
    members = {
        f"images/{name}.jpg": encode_png(image) for name in ("1", "01", "2", "3", "x")
    }
    labels = [
        ("Er", BASE_OBJECT_ID + 1),
        ("Sb", BASE_OBJECT_ID + 2),
        ("Ei", BASE_OBJECT_ID + 2),
        ("Sc", BASE_OBJECT_ID + 4),
    ]
    labels_csv = "gz2_class,votes,DR7OBJID\n" + "".join(
        f"{c},9,{o}\n" for c, o in labels
    )
    mapping_csv = "".join(
        f"{BASE_OBJECT_ID + asset_id},original,{asset_id}\n"
        for asset_id in (1, 2, 3, 4)
    )
    files = {
        "zips/images.zip": make_zip(members | {"images/4.jpg": b"<html>"}),
        "zips/notes.txt": "no archive",
        "labels.csv.gz": gzip.compress(labels_csv.encode()),
        "mapping.csv": "objid,sample,asset_id\n" + mapping_csv,
    }
    folder = write_files(tmp_path, files)
    paths = (
        f"{folder}/{name}" for name in ("zips", "labels.csv.gz", "mapping.csv", "out")
    )
    release = ingest_downloads(spark, *paths)
    images_df = release.read("images").select("asset_id", "coarse_class", "pixels")
    assert images_df.collect() == [(1, "smooth", image.tobytes())] * 2
    assert set(
        release.read("quarantine").select("path", "coarse_class", "reason").collect()
    ) == {
        ("images/2.jpg", None, "conflicting"),
        ("images/3.jpg", None, "unlabelled"),
        ("images/x.jpg", None, "unlabelled"),
        ("images/4.jpg", "features_or_disk", "unreadable"),
        (None, None, "damaged_archive"),
    }
