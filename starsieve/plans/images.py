"""Jobs that profile, decode, clean and label image files."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when
from pyspark.sql.types import StructType

from starsieve.domain import CROP_FACTOR, IMAGE_SCHEMA, PICTURE_SCHEMA
from starsieve.functions import paths
from starsieve.functions.decoding import decode_picture
from starsieve.operators.intensity import grey_sums, intensity_aggregates
from starsieve.operators.joins import join_with_salted_nulls, skew_join
from starsieve.operators.labels import resolve_asset_classes
from starsieve.operators.pictures import (
    colour_rejection_reason,
    decode_files,
    shape_aggregates,
)
from starsieve.operators.profile import value_counts
from starsieve.operators.segmentation import CROP_COLUMNS, clean_images, crop_to_object
from starsieve.session import run_concurrently, stage
from starsieve.sources.archives import list_members, read_archives, read_members
from starsieve.sources.buckets import Buckets
from starsieve.sources.csv_schema import read_csv
from starsieve.sources.files import read_files
from starsieve.sources.quarantine import QUARANTINE, Screened
from starsieve.sources.releases import Release, publish


def _validate_decoded_images(
    images: DataFrame, quarantine_columns: list[str]
) -> Screened:
    flagged = images.withColumn(
        "reason", expr("if(height IS NULL, 'unreadable', NULL)")
    )
    return Screened(flagged, images.columns, quarantine_columns)


def profile_corpus(files: DataFrame, output: str) -> Release:
    """Publish a one-row ``profile`` with the file count, image dimensions and overall intensity.

    ``pictures`` holds each image's shape and greyscale sums, and ``quarantine`` undecodable files.
    """
    intensity_sums = grey_sums(decode_files(files.select("path", "content")))
    with publish(files.sparkSession, output) as release:
        image_stats = release.write_screened(
            "pictures", _validate_decoded_images(intensity_sums, ["path"])
        )
        profile = image_stats.unionByName(
            release.read(QUARANTINE), allowMissingColumns=True
        ).agg(
            expr("count(*) AS n_files"),
            expr("count(height) AS n_images"),
            *shape_aggregates(),
            *intensity_aggregates(),
        )
        release.write("profile", profile)
    return release


def ingest_images(files: DataFrame, output: str) -> Release:
    """Publish each decodable file as a row of ``images`` and send the rest to ``quarantine``."""
    asset_id = paths.asset_id("path").alias("asset_id")
    decoded = decode_files(files.select("path", asset_id, "content"))
    with publish(files.sparkSession, output) as release:
        release.write_screened(
            "images", _validate_decoded_images(decoded, ["path", "asset_id"])
        )
    return release


def publish_latest_images(
    deliveries: Sequence[DataFrame], output: str, n_buckets: int | None = None
) -> Release:
    """Publish ``images`` deduplicated to the latest readable file per asset across all deliveries.

    Ties on modification time are broken by the greatest path, then the later delivery. Files that
    have no asset ID in their name or fail to decode go to ``quarantine``. Map-side aggregation
    keeps each task's latest file per asset, which is shuffled in compressed form and decoded again
    only if it is the latest overall.

    With ``n_buckets``, the deduplicated files are also bucketed by asset ID before decoding, so
    later joins with labels do not shuffle pixel data.
    """
    indexed_deliveries = (
        files.select("modified_at", "path", lit(index).alias("delivery"), "content")
        for index, files in enumerate(deliveries)
    )
    files = reduce(DataFrame.union, indexed_deliveries).withColumn(
        "asset_id", paths.asset_id("path")
    )
    spark = files.sparkSession
    reason = when(col("asset_id").isNull(), "no_asset_id").when(
        decode_picture(spark, "content").isNull(), "unreadable"
    )
    file_struct = "struct(modified_at, path, delivery, if(reason IS NULL, content, NULL) AS content)"
    latest_files = (
        files.withColumn("reason", explode(array(reason)))
        # Give each rejected file its own group so that it is not deduplicated.
        .groupBy(
            "asset_id", "reason", expr("nvl2(reason, struct(path, delivery), NULL)")
        )
        .agg(expr(f"max({file_struct}) AS file"))
        .select("asset_id", "reason", "file.*")
    )
    buckets = Buckets("asset_id", n_buckets) if n_buckets else None
    validated = Screened(
        decode_files(
            buckets.deal(latest_files, spread_by="path") if buckets else latest_files
        ),
        accepted=["asset_id", "path", "modified_at", *PICTURE_SCHEMA.names],
        evidence=["delivery", "path"],
    )
    with publish(spark, output) as release:
        release.write_screened("images", validated, buckets)
    return release


def publish_bucketed_images(images: DataFrame, output: str, n_buckets: int) -> Release:
    """Publish decoded ``images`` bucketed by asset ID, shuffling once instead of in every join.

    Images with a null asset ID have no join key and go to ``quarantine``.
    """
    buckets = Buckets("asset_id", n_buckets)
    bucketed = buckets.deal(
        images.withColumn("asset_id", expr("bigint(asset_id)")), "pixels"
    )
    flagged = bucketed.withColumn(
        "reason", expr("if(asset_id IS NULL, 'no_asset_id', NULL)")
    )
    with publish(images.sparkSession, output) as release:
        release.write_screened(
            "images", Screened(flagged, images.columns, images.columns), buckets
        )
    return release


def publish_labelled_members(
    members: DataFrame, asset_map: DataFrame, morphology: DataFrame, output: str
) -> Release:
    """Publish the listed archive members that decode and have a single coarse class as ``images``.

    The rest go to ``quarantine`` with the same columns, as ``unreadable``, ``unlabelled`` or
    ``conflicting``, along with a ``damaged_archive`` row for each archive without an intact central
    directory. ``dropped`` counts them by reason. Labels are joined to the archive listing before
    any member is read, so neither compressed bytes nor pixels are shuffled.
    """
    keyed_members = members.withColumn("asset_id", paths.asset_id("path"))
    resolved_classes = resolve_asset_classes(asset_map, morphology).withColumn(
        "labelled", lit(True)
    )
    labelled = stage(
        skew_join(keyed_members, resolved_classes, ["asset_id"], "left"), "members"
    )
    decoded = decode_files(read_members(labelled)).withColumnRenamed(
        "length", "n_bytes"
    )
    flagged = decoded.withColumn(
        "reason", expr("if(path IS NULL, 'damaged_archive', NULL)")
    )
    columns = [
        "archive",
        "path",
        "n_bytes",
        "asset_id",
        "coarse_class",
        *PICTURE_SCHEMA.names,
    ]
    validated = (
        Screened(flagged, accepted=columns, evidence=columns)
        .reject(expr("height IS NULL"), "unreadable")
        .reject(expr("labelled IS NULL"), "unlabelled")
        .reject(expr("coarse_class IS NULL"), "conflicting")
    )
    with publish(members.sparkSession, output) as release:
        release.write_screened("images", validated)
        release.write("dropped", value_counts(release.read(QUARANTINE), "reason"))
    return release


def ingest_downloads(
    spark: SparkSession,
    archives_path: str,
    labels_path: str,
    mapping_path: str,
    output: str,
) -> Release:
    """Run `publish_labelled_members` on ZIP archives and on plain or compressed CSV files.

    Each path is a file, a folder or a glob. The CSV files may have extra columns, in any order.
    """
    readers = [
        partial(list_members, spark, archives_path),
        partial(
            read_csv,
            spark,
            mapping_path,
            StructType.fromDDL("objid long, asset_id long"),
        ),
        partial(
            read_csv,
            spark,
            labels_path,
            StructType.fromDDL("dr7objid long, gz2_class string"),
        ),
    ]
    return publish_labelled_members(*run_concurrently(spark, readers), output)


def publish_clean_images(
    files: DataFrame, output: str, factor: float = CROP_FACTOR
) -> Release:
    """Publish ``images`` with the original, a background-masked version and a crop of each file.

    Files that are not colour images go to ``quarantine``.
    """
    decoded = decode_files(files.select("path", "content")).withColumn(
        "reason", colour_rejection_reason()
    )
    cleaned = clean_images(decoded, factor=factor, keep_unreadable=True)
    columns = ["path", *PICTURE_SCHEMA.names, "masked", *CROP_COLUMNS]
    with publish(files.sparkSession, output) as release:
        release.write_screened("images", Screened(cleaned, columns, ["path"]))
    return release


def profile_folder(
    spark: SparkSession, folder: str, output: str, pattern: str = "*.jpg"
) -> Release:
    """Run `profile_corpus` on the files in a directory tree whose names match a glob."""
    return profile_corpus(read_files(spark, folder, pattern), output)


def ingest_folder(spark: SparkSession, folder: str, output: str) -> Release:
    """Run `ingest_images` on every file in a directory tree."""
    return ingest_images(read_files(spark, folder), output)


def ingest_archives(spark: SparkSession, path: str, output: str) -> Release:
    """Run `ingest_images` on all ZIP archive members, as if they had been extracted."""
    return ingest_images(read_archives(spark, path), output)


def ingest_latest_images(
    spark: SparkSession,
    folders: Sequence[str],
    output: str,
    n_buckets: int | None = None,
) -> Release:
    """Run `publish_latest_images` on every file in the given directory trees."""
    deliveries = [read_files(spark, folder) for folder in folders]
    return publish_latest_images(deliveries, output, n_buckets)


def clean_folder(
    spark: SparkSession, folder: str, output: str, factor: float = CROP_FACTOR
) -> Release:
    """Run `publish_clean_images` on every file in a directory tree."""
    return publish_clean_images(read_files(spark, folder), output, factor)


def publish_labelled_crops(
    images: DataFrame,
    asset_map: DataFrame,
    morphology: DataFrame,
    output: str,
    factor: float = CROP_FACTOR,
) -> Release:
    """Publish ``crops``: each colour image cropped to its object, with its resolved coarse class.

    ``quarantine`` lists the rejected images and ``dropped`` counts them by reason.
    If the images are bucketed by asset ID, a bucketed join adds the labels without shuffling pixel
    data. Otherwise cropping runs before the join, so crops are shuffled instead of full images.
    """
    flagged = images.select(*IMAGE_SCHEMA.names).withColumn(
        "reason", colour_rejection_reason()
    )
    resolved_classes = resolve_asset_classes(asset_map, morphology).withColumn(
        "labelled", lit(True)
    )
    crop = partial(crop_to_object, factor=factor, keep_unreadable=True)
    if buckets := Buckets.of(flagged, "asset_id"):
        crops = crop(buckets.left_join(flagged, resolved_classes))
    else:
        crops = join_with_salted_nulls(
            crop(flagged), resolved_classes, "asset_id", "left"
        )
    validated = (
        Screened(
            crops,
            accepted=["asset_id", "coarse_class", "crop_height", "crop_width", "crop"],
            evidence=["asset_id"],
        )
        .reject(expr("asset_id IS NULL"), "no_asset_id")
        .reject(expr("labelled IS NULL"), "no_label")
        .reject(expr("coarse_class IS NULL"), "conflicting_labels")
        .reject(expr("status = 'no_foreground'"), "no_foreground")
        .reject(expr("status = 'empty_crop'"), "empty_crop")
    )
    with publish(images.sparkSession, output) as release:
        release.write_screened("crops", validated)
        release.write("dropped", value_counts(release.read(QUARANTINE), "reason"))
    return release
