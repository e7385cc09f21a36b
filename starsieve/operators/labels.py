"""Morphology label summaries and the joins that link labels to images.

File names identify assets, the asset map links assets to objects, and the label table describes
objects. None of these join keys is unique in practice, so each side is deduplicated first and any
remaining hot keys are salted. Null identifiers never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, max_by, struct

from starsieve.domain import COARSE_CLASSES
from starsieve.functions import paths
from starsieve.functions.categories import (
    coarse_class,
    decode_category,
    encode_category,
    label_family,
)
from starsieve.functions.sql import quote, text
from starsieve.operators.joins import skew_join
from starsieve.operators.pictures import filter_readable
from starsieve.operators.quantiles import MEDIAN_PROBABILITY, quantiles
from starsieve.operators.segmentation import object_sizes
from starsieve.operators.series import require_columns, to_series
from starsieve.session import stage

CLASS_NUMBERS = {name: number for number, name in enumerate(COARSE_CLASSES.values())}


def _labelled(morphology: DataFrame) -> DataFrame:
    return morphology.where("gz2_class != ''")


def _select_object_labels(morphology: DataFrame) -> DataFrame:
    return _labelled(morphology).selectExpr("dr7objid AS objid", "gz2_class").dropna()


def _distinct_asset_links(asset_map: DataFrame) -> DataFrame:
    return asset_map.select("asset_id", "objid").dropna().distinct()


def filter_image_files(files: DataFrame) -> DataFrame:
    """Keep files matching the asset image naming pattern, and add their ``asset_id``."""
    parsed_files = files.drop("content").withColumn(
        "asset_id", paths.picture_asset_id("path")
    )
    return parsed_files.where("asset_id IS NOT NULL")


def _label_count_aggregates() -> list[Column]:
    return [expr("count(*) AS n_rows"), expr("count(DISTINCT dr7objid) AS n_objects")]


def distinct_labels(morphology: DataFrame) -> DataFrame:
    """Return the distinct non-empty labels."""
    return _labelled(morphology).select("gz2_class").distinct()


def label_counts(morphology: DataFrame) -> DataFrame:
    """Count rows and distinct objects per label."""
    return _labelled(morphology).groupBy("gz2_class").agg(*_label_count_aggregates())


def label_families(morphology: DataFrame) -> DataFrame:
    """Group the distinct labels by their first character. This counts labels, not galaxies."""
    return (
        distinct_labels(morphology)
        .groupBy(label_family("gz2_class").alias("family"))
        .agg(
            expr("count(*) AS n_labels"),
            expr("sort_array(collect_list(gz2_class)) AS labels"),
        )
    )


def class_balance(morphology: DataFrame) -> DataFrame:
    """Count rows and objects per coarse class, with ``unknown`` for all other labels."""
    class_column = coalesce(coarse_class("gz2_class"), lit("unknown")).alias(
        "coarse_class"
    )
    class_counts = morphology.groupBy(class_column).agg(*_label_count_aggregates())
    return class_counts.withColumn("share", expr("n_rows / sum(n_rows) OVER ()"))


def _stage_object_classes(morphology: DataFrame) -> DataFrame:
    """Stage each labelled object's ``lowest`` and ``highest`` class number for a skew join."""
    class_number = encode_category(coarse_class("gz2_class"), CLASS_NUMBERS).alias(
        "number"
    )
    encoded_labels = (
        _select_object_labels(morphology).select("objid", class_number).dropna()
    )
    min_max_exprs = F.min("number").alias("lowest"), F.max("number").alias("highest")
    return stage(encoded_labels.groupBy("objid").agg(*min_max_exprs), "objects")


def resolve_asset_classes(asset_map: DataFrame, morphology: DataFrame) -> DataFrame:
    """Return each labelled asset's ``coarse_class``, which is null if its labels conflict."""
    links = asset_map.select("asset_id", "objid").dropna()
    return (
        skew_join(links, _stage_object_classes(morphology), ["objid"])
        .groupBy("asset_id")
        .agg(expr("if(min(lowest) = max(highest), min(lowest), NULL) AS agreed"))
        .select(
            "asset_id", decode_category("agreed", CLASS_NUMBERS).alias("coarse_class")
        )
    )


def asset_classes(asset_map: DataFrame, morphology: DataFrame) -> DataFrame:
    """Return ``asset_id`` and ``coarse_class`` for assets whose labels all map to one class."""
    return resolve_asset_classes(asset_map, morphology).where(
        "coarse_class IS NOT NULL"
    )


def join_file_labels(
    files: DataFrame, asset_map: DataFrame, morphology: DataFrame
) -> DataFrame:
    """Join image files to their distinct objects and labels, without reading file content."""
    labels = skew_join(
        _distinct_asset_links(asset_map),
        _select_object_labels(morphology).distinct(),
        ["objid"],
    )
    # A skew join reads its inputs twice, so stage the labels to avoid recomputing the first join.
    joined = skew_join(
        filter_image_files(files.select("path")), stage(labels, "labels"), ["asset_id"]
    )
    return joined.select("path", "asset_id", "objid", "gz2_class")


def _find_unmatched_keys(
    sources: DataFrame,
    links: DataFrame,
    targets: DataFrame,
    no_link_reason: str,
    no_target_reason: str,
) -> DataFrame:
    """Return source keys that have no link, or whose links match none of the targets."""
    (key,) = sources.columns
    joined = skew_join(
        links, targets.withColumn("hit", lit(1)), targets.columns, "left"
    )
    return (
        joined.selectExpr(f"{key} AS id", "false AS is_source", "hit")
        .union(sources.selectExpr(key, "true", "NULL"))
        .groupBy("id")
        .agg(
            expr("any(is_source) AND count(hit) = 0 AS stuck"),
            expr(
                f"if(every(is_source), {text(no_link_reason)}, {text(no_target_reason)}) AS problem"
            ),
        )
        .where("stuck")
        .select("problem", "id")
    )


def unmatched_assets(
    files: DataFrame, asset_map: DataFrame, morphology: DataFrame
) -> DataFrame:
    """Return images without a label and labels without an image, with the reason for each."""
    links = _distinct_asset_links(asset_map)
    asset_ids = filter_image_files(files.select("path")).select("asset_id").distinct()
    object_ids = _select_object_labels(morphology).select("objid").distinct()
    unmatched_images = _find_unmatched_keys(
        asset_ids, links, object_ids, "image_without_mapping", "image_without_label"
    )
    unmatched_labels = _find_unmatched_keys(
        object_ids, links, asset_ids, "label_without_mapping", "label_without_image"
    )
    return unmatched_images.union(unmatched_labels)


def missing_picture_bias(
    images: DataFrame, asset_map: DataFrame, morphology: DataFrame
) -> DataFrame:
    """Return each subsample's class shares before and after dropping objects without an image.

    Only objects whose labels map to one class are counted, once per subsample, or under ``unknown``
    if they have none. An object has an image if any of its assets, in any subsample, is readable.
    """
    objects = (
        _stage_object_classes(morphology)
        .where("lowest = highest")
        .select("objid", "lowest")
    )
    readable_assets = filter_readable(images).select("asset_id").dropna().distinct()
    imaged_objects = skew_join(
        _distinct_asset_links(asset_map), stage(readable_assets, "usable"), ["asset_id"]
    )
    imaged_objects = imaged_objects.selectExpr(
        "objid", "true AS has_picture"
    ).distinct()
    objects = stage(objects.join(imaged_objects, "objid", "left"), "objects")
    samples = asset_map.selectExpr(
        "objid", "coalesce(sample, 'unknown') AS sample"
    ).dropna()
    return (
        skew_join(samples.distinct(), objects, ["objid"])
        .unionByName(
            objects.join(samples.select("objid").distinct(), "objid", "left_anti"),
            allowMissingColumns=True,
        )
        .groupBy(
            expr("coalesce(sample, 'unknown') AS sample"),
            decode_category("lowest", CLASS_NUMBERS).alias("coarse_class"),
        )
        .agg(expr("count(*) AS n_objects"), expr("count(has_picture) AS n_kept"))
        .selectExpr(
            "sample",
            "coarse_class",
            "n_objects",
            "n_objects - n_kept AS n_missing",
            "n_objects / sum(n_objects) OVER (PARTITION BY sample) AS share_before",
            "try_divide(n_kept, sum(n_kept) OVER (PARTITION BY sample)) AS share_after",
        )
    )


def label_conflicts(asset_map: DataFrame, morphology: DataFrame) -> DataFrame:
    """Return IDs that map to multiple objects, assets or labels, ignoring exact duplicates."""
    link_endpoints = _distinct_asset_links(asset_map).selectExpr(
        "stack(2, 'asset_with_many_objects', asset_id, 'object_with_many_assets', objid)"
    )
    labels = (
        _select_object_labels(morphology)
        .distinct()
        .selectExpr("'object_with_many_labels'", "objid")
    )
    return (
        link_endpoints.union(labels)
        .toDF("problem", "id")
        .groupBy("problem", "id")
        .agg(expr("count(*) AS n_partners"))
        .where("n_partners > 1")
    )


def object_size_by_class(images: DataFrame, classes: DataFrame) -> DataFrame:
    """Summarise the number of regions and the main object's area for each class.

    Images are reduced to these two metrics before the join, and are segmented only once.
    """
    sizes = stage(object_sizes(images).join(classes, "asset_id"), "object-sizes")
    areas = to_series(sizes.where("n_regions > 0"), ["area"], by=["coarse_class"])
    medians = quantiles(areas, MEDIAN_PROBABILITY).selectExpr(
        "coarse_class", "median AS median_area"
    )
    summary = sizes.groupBy("coarse_class").agg(
        expr("count(*) AS n_images"),
        expr("count_if(n_regions = 0) AS n_no_foreground"),
        expr("avg(nullif(n_regions, 0)) AS mean_regions"),
        expr("avg(nullif(area, 0)) AS mean_area"),
    )
    return summary.join(medians, "coarse_class", "left")


def upsert(target: DataFrame, updates: DataFrame, key: str, sequence: str) -> DataFrame:
    """Upsert the latest update per key, by ``sequence``, replacing all existing rows for that key.

    Adds ``outcome``: ``updated``, ``inserted`` or ``kept``. Updates with a null key are ignored.
    """
    require_columns(updates, [*target.columns, sequence])
    columns = [*map(quote, target.columns)]
    latest_updates = (
        updates.dropna(subset=[quote(key)])
        .groupBy(quote(key))
        .agg(max_by(struct(*columns), quote(sequence)).alias("_row"))
    )

    def flag_distinct_keys(df: DataFrame) -> DataFrame:
        return df.select(quote(key)).dropna().distinct().withColumn("_found", lit(True))

    upserted = latest_updates.join(flag_distinct_keys(target), key, "left").selectExpr(
        "_row.*", "if(_found, 'updated', 'inserted') AS outcome"
    )
    unchanged = skew_join(target, flag_distinct_keys(updates), [key], "left").where(
        "_found IS NULL"
    )
    return upserted.union(unchanged.selectExpr(*columns, "'kept'"))
