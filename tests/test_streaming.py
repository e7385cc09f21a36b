"""Streaming output is independent of batch boundaries, arrival order, restarts and replays."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from starsieve.domain import FILE_SCHEMA, IMAGE_SCHEMA, LINE_SCHEMA, OBSERVATION_SCHEMA
from starsieve.queries import discover_queries
from starsieve.sources.tables import read_tables, stream_table
from starsieve.streaming import catalog, images, sinks
from tests.support.compare import assert_rows, collect_rows


@dataclass
class StreamingJobCase:
    table: str
    schema: StructType
    start: Callable
    read: Callable
    static: tuple[str, ...] = ()

    def catch_up(self, spark, input_dir: str, static_dir: str, output: str) -> None:
        stream_df = stream_table(
            spark, input_dir, self.table, self.schema, files_per_batch=1
        )
        static_dfs = read_tables(spark, static_dir, *self.static)
        self.start(stream_df, *static_dfs, output).awaitTermination()


JOBS = {
    "stream_catalog_clean": StreamingJobCase(
        "catalog_lines",
        LINE_SCHEMA,
        catalog.start_catalog_cleaning,
        partial(sinks.read_appended, name="clean"),
    ),
    "stream_feature_moments": StreamingJobCase(
        "photometry",
        OBSERVATION_SCHEMA,
        catalog.start_feature_moments,
        sinks.read_snapshot,
    ),
    "stream_nightly_quality": StreamingJobCase(
        "photometry",
        OBSERVATION_SCHEMA,
        catalog.start_nightly_quality,
        partial(sinks.read_upserted, keys=["mjd"]),
    ),
    "stream_corpus_intensity": StreamingJobCase(
        "galaxy_images",
        IMAGE_SCHEMA,
        images.start_corpus_intensity,
        sinks.read_snapshot,
    ),
    "stream_image_crops": StreamingJobCase(
        "galaxy_images",
        IMAGE_SCHEMA,
        images.start_cropping,
        partial(sinks.read_appended, name="crops"),
    ),
    "stream_labelled_file_upsert": StreamingJobCase(
        "image_files",
        FILE_SCHEMA,
        images.start_file_index,
        partial(sinks.read_upserted, keys=["asset_id"]),
        static=("asset_map", "morphology"),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_single_batch_result(
    spark, data_folders, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    job = JOBS[name]
    source = data_folders["awkward"]
    output = tmp_path / "output"
    table = pq.read_table(f"{source}/{job.table}.parquet")
    row_indices = np.array_split(np.random.default_rng(9).permutation(len(table)), 4)
    input_dir = tmp_path / f"{job.table}.parquet"
    input_dir.mkdir()

    def ingest_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                table.take(row_indices[batch_id]), input_dir / f"{batch_id}.parquet"
            )
        job.catch_up(spark, str(tmp_path), source, str(output))

    ingest_batches(0, 1)
    # Delete the second batch's commit file to force a replay, simulating a crash before commit.
    for commit_file in (output / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    ingest_batches(2, 3)
    ingest_batches()

    expected = discover_queries()[name](spark, source)
    assert_rows(
        job.read(spark, str(output)).select(expected.columns), collect_rows(expected)
    )


@pytest.mark.parametrize(
    ("name", "reasons"),
    [
        ("stream_catalog_clean", {"bad_shape", "bad_value", "sentinel"}),
        ("stream_image_crops", {"unreadable", "not_colour"}),
    ],
)
def test_rejected_rows_are_quarantined_with_a_reason(
    spark, data_folders, tmp_path, name, reasons
):
    source = data_folders["awkward"]
    JOBS[name].catch_up(spark, source, source, str(tmp_path))
    quarantine_df = sinks.read_appended(spark, str(tmp_path), "quarantine")
    assert {row["reason"] for row in collect_rows(quarantine_df)} == reasons


def test_class_lookup_prunes_buckets_by_batch_asset_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(images, "CLASSES_PER_BUCKET", 50)
    classes_df = spark.range(1000).selectExpr(
        "id AS asset_id", "string(id % 3) AS coarse_class"
    )
    join_classes = images.build_class_lookup(classes_df, str(tmp_path))
    files = list(tmp_path.glob("*/*/bucket=*/*.parquet"))
    assert len(files) == 20
    # Corrupt the buckets that should be pruned, so that reading any of them fails.
    for file in files:
        if not {7, 8} & set(pq.ParquetFile(file).read()["asset_id"].to_pylist()):
            file.write_bytes(bytes(file.stat().st_size))
    batch_df = spark.range(7, 9).toDF("asset_id")
    assert sorted(join_classes(batch_df).collect()) == [(7, "1"), (8, "2")]
