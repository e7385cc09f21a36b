"""Streaming jobs that process incoming images."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starsieve.domain import CROP_FACTOR
from starsieve.operators.intensity import corpus_intensity
from starsieve.operators.labels import asset_classes, filter_image_files
from starsieve.operators.pictures import colour_rejection_reason
from starsieve.operators.segmentation import CROP_COLUMNS, crop_to_object
from starsieve.session import overridden, stage
from starsieve.sources.quarantine import Screened
from starsieve.sources.releases import publish
from starsieve.streaming.sinks import start_appending, start_snapshots, start_upserts
from starsieve.streaming.state import SMALL_STATE_CONF, LARGE_STATE_CONF

CLASSES_PER_BUCKET = 100_000
MAX_BUCKETS = 65_536


def start_corpus_intensity(
    images: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of corpus intensity statistics. The state is a few exact sums."""
    with overridden(images.sparkSession, SMALL_STATE_CONF):
        return start_snapshots(corpus_intensity(images), output, interval)


def start_cropping(
    images: DataFrame,
    output: str,
    interval: str | None = None,
    factor: float = CROP_FACTOR,
) -> StreamingQuery:
    """Append each colour image's crop to ``crops``, and quarantine all other rows."""
    flagged = images.withColumn("reason", colour_rejection_reason())
    crops = crop_to_object(flagged, factor, keep_unreadable=True)
    validated = Screened(crops, ["asset_id", *CROP_COLUMNS], ["asset_id"])
    return start_appending(validated, "crops", output, interval)


def build_class_lookup(
    classes: DataFrame, output: str
) -> Callable[[DataFrame], DataFrame]:
    """Write classes hash-partitioned by ``asset_id`` and return a function to join them to a batch.

    Partition pruning limits each lookup to the buckets that contain the batch's assets.
    """
    classes = stage(classes, "classes")
    n_buckets = min(math.ceil(classes.count() / CLASSES_PER_BUCKET), MAX_BUCKETS) or 1
    bucket = pmod(xxhash64(col("asset_id").cast("long")), lit(n_buckets))
    with publish(classes.sparkSession, output) as release:
        bucketed = classes.withColumn("bucket", bucket).repartition("bucket")
        lookup = release.write("classes", bucketed, partition_by="bucket")

    def join_classes(batch: DataFrame) -> DataFrame:
        batch_buckets = [row[0] for row in batch.select(bucket).distinct().collect()]
        pruned_lookup = lookup.where(col("bucket").isin(batch_buckets)).drop("bucket")
        return batch.join(pruned_lookup, "asset_id", "left")

    return join_classes


def start_file_index(
    files: DataFrame,
    asset_map: DataFrame,
    morphology: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each asset's latest image file and its class by ``asset_id``.

    The latest file is a running maximum, so an older file that arrives late never replaces it.
    Classes are resolved once at startup and stored alongside the table while the stream runs.
    """
    join_classes = build_class_lookup(
        asset_classes(asset_map, morphology), f"{output}/classes"
    )
    latest_files = (
        filter_image_files(files)
        .groupBy("asset_id")
        .agg(
            expr("max(struct(modified_at, path)).path AS path"),
            expr("count(*) AS n_files"),
        )
    )
    with overridden(files.sparkSession, LARGE_STATE_CONF):
        return start_upserts(
            latest_files, ["asset_id"], output, interval, enrich=join_classes
        )
