"""Queries for image ingestion, intensity statistics and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import PICTURE_SCHEMA
from starsieve.operators import gallery, intensity, pictures, segmentation
from starsieve.plans import images as jobs
from starsieve.session import make_scratch_path
from starsieve.sources.quarantine import QUARANTINE
from starsieve.sources.tables import read_table, read_tables


def image_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's files and bytes by folder and extension."""
    return pictures.file_inventory(read_table(spark, data_dir, "image_files"))


def image_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ``.jpg`` files and return their count, dimensions and overall intensity."""
    files = read_table(spark, data_dir, "image_files").where("endswith(path, '.jpg')")
    return jobs.profile_corpus(files, make_scratch_path(spark, "corpus")).read(
        "profile"
    )


def image_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive as decoded images and return each file's status and pixels."""
    files = read_table(spark, data_dir, "image_files")
    release = jobs.ingest_images(files, make_scratch_path(spark, "images"))
    decoded_df = release.read("images").selectExpr(
        "path", "asset_id", "'ok' AS status", *PICTURE_SCHEMA.names
    )
    rejected_df = release.read(QUARANTINE).withColumnRenamed("reason", "status")
    return decoded_df.unionByName(rejected_df, allowMissingColumns=True)


def newest_asset_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest readable image per asset across the archive and redeliveries."""
    deliveries = read_tables(spark, data_dir, "image_files", "image_redeliveries")
    return jobs.publish_latest_images(
        deliveries, make_scratch_path(spark, "newest")
    ).read("images")


def image_folder_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a background-free version and a crop of every RGB image in the archive."""
    files = read_table(spark, data_dir, "image_files")
    release = jobs.publish_clean_images(files, make_scratch_path(spark, "clean-images"))
    return release.read("images").drop("channels")


def image_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by shape to check that their dimensions are consistent."""
    return pictures.shape_counts(read_table(spark, data_dir, "galaxy_images"))


def image_gallery_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gallery page of eight images, starting at offset 14."""
    return gallery.get_gallery_page(
        read_table(spark, data_dir, "galaxy_images"), offset=14, size=8
    )


def image_intensity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mean channel intensity for each image."""
    return intensity.intensity_histograms(read_table(spark, data_dir, "galaxy_images"))


def grey_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to 8-bit greyscale."""
    return intensity.to_greyscale(read_table(spark, data_dir, "galaxy_images"))


def image_luminance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to luminance values in [0, 1]."""
    return intensity.to_luminance(read_table(spark, data_dir, "galaxy_images"))


def image_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each image's grey levels."""
    return intensity.image_moments(read_table(spark, data_dir, "galaxy_images"))


def corpus_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of grey levels over all pixels in the corpus."""
    return intensity.corpus_intensity(read_table(spark, data_dir, "galaxy_images"))


def corpus_intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pixels by grey level to show how dark the corpus is."""
    return intensity.corpus_histogram(read_table(spark, data_dir, "galaxy_images"))


def otsu_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Otsu threshold separating foreground from background in each image."""
    return segmentation.otsu_thresholds(read_table(spark, data_dir, "galaxy_images"))


def foreground_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the foreground masks used for background removal and for cropping."""
    return segmentation.foreground_masks(read_table(spark, data_dir, "galaxy_images"))


def remove_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the background pixels of each image to black."""
    return segmentation.remove_background(read_table(spark, data_dir, "galaxy_images"))


def region_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-pixel label map of the connected foreground regions in each image."""
    return segmentation.region_label_maps(read_table(spark, data_dir, "galaxy_images"))


def region_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and bounding box of each foreground region."""
    return segmentation.region_properties(read_table(spark, data_dir, "galaxy_images"))


def largest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's largest region and whether it is the central object."""
    return segmentation.largest_regions(read_table(spark, data_dir, "galaxy_images"))


def crop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crop window for each image."""
    return segmentation.crop_windows(read_table(spark, data_dir, "galaxy_images"))


def crop_to_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each image to its largest object plus a margin."""
    return segmentation.crop_to_object(
        read_table(spark, data_dir, "galaxy_images")
    ).select("asset_id", "status", "crop_height", "crop_width", "channels", "crop")


def mask_then_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the background of each RGB image, then crop to its main object."""
    images = read_table(spark, data_dir, "galaxy_images")
    return segmentation.mask_then_crop(pictures.filter_rgb(images))


def cleaning_gallery_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four images, starting at offset 11, with their masked and cropped versions."""
    page = gallery.get_gallery_page(
        read_table(spark, data_dir, "galaxy_images"), offset=11, size=4
    )
    return segmentation.clean_images(page)


def crop_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the crop of each RGB image to a feature vector of 256 intensity values."""
    images = read_table(spark, data_dir, "galaxy_images")
    return segmentation.crop_feature_vectors(pictures.filter_rgb(images))
