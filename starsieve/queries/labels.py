"""Queries for morphology labels and their associated images."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators import gallery, labels
from starsieve.operators.profile import schema_info
from starsieve.plans import labels as jobs
from starsieve.plans.images import publish_labelled_crops, publish_latest_images
from starsieve.session import make_scratch_path
from starsieve.sources.tables import read_table, read_tables


def label_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of each column in the label table."""
    return schema_info(read_table(spark, data_dir, "morphology")).drop("n_null")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct label."""
    return labels.label_counts(read_table(spark, data_dir, "morphology"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance across the coarse classes."""
    return labels.class_balance(read_table(spark, data_dir, "morphology"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identifiers with conflicting mappings or labels."""
    return labels.label_conflicts(
        *read_tables(spark, data_dir, "asset_map", "morphology")
    )


def label_csv_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the label CSV files and group their distinct labels by first character."""
    lines = read_table(spark, data_dir, "label_lines")
    return jobs.describe_label_files(
        lines, make_scratch_path(spark, "label-files")
    ).read("families")


def label_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer label CSV files into a published copy of the label table."""
    morphology, lines = read_tables(spark, data_dir, "morphology", "label_lines")
    labels_path = make_scratch_path(spark, "labels")
    jobs.publish_labels(morphology, labels_path)
    return jobs.merge_label_files(lines, labels_path).read("labels")


def image_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join image files to their labels through the asset map."""
    tables = read_tables(spark, data_dir, "image_files", "asset_map", "morphology")
    return labels.join_file_labels(*tables)


def unmatched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List images without a label and labels without an image."""
    tables = read_tables(spark, data_dir, "image_files", "asset_map", "morphology")
    return jobs.reconcile_assets(*tables, make_scratch_path(spark, "reconciled")).read(
        "unmatched"
    )


def missing_picture_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping objects with no usable image shifts each subsample's class balance."""
    tables = read_tables(spark, data_dir, "galaxy_images", "asset_map", "morphology")
    return labels.missing_picture_bias(*tables)


def label_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample eight images per class for manual review of the label mapping."""
    images, *label_tables = read_tables(
        spark, data_dir, "galaxy_images", "asset_map", "morphology"
    )
    return gallery.sample_images_by_class(images, labels.asset_classes(*label_tables))


def object_size_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare main object size and foreground region count across classes."""
    images, *label_tables = read_tables(
        spark, data_dir, "galaxy_images", "asset_map", "morphology"
    )
    return labels.object_size_by_class(
        images.where("channels = 3"), labels.asset_classes(*label_tables)
    )


def labelled_crop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the classification dataset: each image's crop with its coarse class."""
    tables = read_tables(spark, data_dir, "galaxy_images", "asset_map", "morphology")
    return publish_labelled_crops(*tables, make_scratch_path(spark, "crops")).read(
        "crops"
    )


def delivered_crop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled crop of each asset's latest file without shuffling pixel data."""
    deliveries = read_tables(spark, data_dir, "image_files", "image_redeliveries")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    release = publish_latest_images(
        deliveries, make_scratch_path(spark, "assets"), n_buckets
    )
    tables = release.read("images"), *read_tables(
        spark, data_dir, "asset_map", "morphology"
    )
    return publish_labelled_crops(*tables, make_scratch_path(spark, "crops")).read(
        "crops"
    )
