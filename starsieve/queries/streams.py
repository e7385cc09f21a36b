"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import FILE_SCHEMA, IMAGE_SCHEMA, LINE_SCHEMA, OBSERVATION_SCHEMA
from starsieve.session import make_scratch_path
from starsieve.sources.tables import read_tables, stream_table
from starsieve.streaming import catalog, images
from starsieve.streaming.sinks import read_appended, read_snapshot, read_upserted


def stream_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean a stream of CSV lines, and return the output table."""
    output_path = make_scratch_path(spark, "clean-stream")
    lines = stream_table(spark, data_dir, "catalog_lines", LINE_SCHEMA)
    catalog.start_catalog_cleaning(lines, output_path).awaitTermination()
    return read_appended(spark, output_path, "clean")


def stream_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running measurement statistics per class and return the latest snapshot."""
    output_path = make_scratch_path(spark, "moments-stream")
    observations = stream_table(spark, data_dir, "photometry", OBSERVATION_SCHEMA)
    catalog.start_feature_moments(observations, output_path).awaitTermination()
    return read_snapshot(spark, output_path)


def stream_nightly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain defect counts per observing night and return the output table."""
    output_path = make_scratch_path(spark, "nights-stream")
    observations = stream_table(spark, data_dir, "photometry", OBSERVATION_SCHEMA)
    catalog.start_nightly_quality(observations, output_path).awaitTermination()
    return read_upserted(spark, output_path, ["mjd"])


def stream_corpus_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running intensity statistics for the corpus and return the latest snapshot."""
    output_path = make_scratch_path(spark, "intensity-stream")
    image_stream = stream_table(spark, data_dir, "galaxy_images", IMAGE_SCHEMA)
    images.start_corpus_intensity(image_stream, output_path).awaitTermination()
    return read_snapshot(spark, output_path).drop("n_unreadable")


def stream_image_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop a stream of images and return the output table."""
    output_path = make_scratch_path(spark, "crops-stream")
    image_stream = stream_table(spark, data_dir, "galaxy_images", IMAGE_SCHEMA)
    images.start_cropping(image_stream, output_path).awaitTermination()
    return read_appended(spark, output_path, "crops")


def stream_labelled_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each asset's latest file and its class, and return the output table."""
    output_path = make_scratch_path(spark, "files-stream")
    files = stream_table(spark, data_dir, "image_files", FILE_SCHEMA)
    label_tables = read_tables(spark, data_dir, "asset_map", "morphology")
    images.start_file_index(files, *label_tables, output_path).awaitTermination()
    return read_upserted(spark, output_path, ["asset_id"])
