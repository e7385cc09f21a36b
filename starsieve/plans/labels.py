"""Jobs that load, upsert and reconcile morphology labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starsieve.domain import LABEL_SCHEMA
from starsieve.operators.labels import (
    distinct_labels,
    label_families,
    unmatched_assets,
    upsert,
)
from starsieve.operators.profile import schema_info, value_counts
from starsieve.sources.csv_lines import validate_lines
from starsieve.sources.releases import Release, get_latest_release, publish

N_EXAMPLES = 10


def describe_label_files(
    lines: DataFrame, output: str, schema: StructType = LABEL_SCHEMA
) -> Release:
    """Publish label CSV lines as typed ``records`` and profile them.

    ``columns`` holds data types and completeness, ``label_count`` the number of distinct labels,
    ``examples`` the first ten to appear, and ``families`` all labels grouped by first character.
    """
    with publish(lines.sparkSession, output) as release:
        records = release.write_screened("records", validate_lines(lines, schema))
        first_seen = records.groupBy("gz2_class").agg(
            expr("min(line_id) AS first_line_id")
        )
        release.write_all(
            families=label_families(records),
            columns=schema_info(records.drop("line_id")),
            label_count=distinct_labels(records).selectExpr("count(*) AS n_labels"),
            examples=first_seen.dropna().orderBy("first_line_id").limit(N_EXAMPLES),
        )
    return release


def publish_labels(morphology: DataFrame, store_path: str) -> Release:
    """Initialise a label store by publishing an existing table as ``labels``."""
    with publish(morphology.sparkSession, store_path) as release:
        release.write("labels", morphology)
    return release


def merge_label_files(
    lines: DataFrame, store_path: str, schema: StructType = LABEL_SCHEMA
) -> Release:
    """Upsert new label CSV lines into a label store, keeping the last line for each object.

    The merged ``labels`` are published atomically as a new release, so readers never see a partial
    merge. Each row's ``outcome`` records the result of this merge.
    """
    spark = lines.sparkSession
    current_labels = (
        get_latest_release(spark, store_path).read("labels").drop("outcome")
    )
    validated = validate_lines(lines, schema).reject(
        expr("dr7objid IS NULL"), "missing_id"
    )
    with publish(spark, store_path) as release:
        updates = release.write_screened("updates", validated)
        release.write(
            "labels",
            upsert(current_labels, updates, key="dr7objid", sequence="line_id"),
        )
    return release


def reconcile_assets(
    files: DataFrame, asset_map: DataFrame, morphology: DataFrame, output: str
) -> Release:
    """Publish the ``unmatched`` images and labels, and their ``counts`` by problem type."""
    with publish(files.sparkSession, output) as release:
        unmatched = release.write(
            "unmatched", unmatched_assets(files, asset_map, morphology)
        )
        release.write("counts", value_counts(unmatched, "problem"))
    return release
