"""Streaming jobs that clean and monitor incoming catalogue data.

Rows may arrive any time after their observation night, so no job sets a watermark and late rows
are never dropped. State is keyed by class or by night and does not grow with the number of rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsieve.domain import CATALOG_SCHEMA, MEASUREMENTS
from starsieve.operators.catalog_reports import filter_valid_known_classes
from starsieve.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_catalog,
    encode_class,
    has_sentinel,
)
from starsieve.operators.quality import nightly_quality
from starsieve.operators.series import to_series
from starsieve.session import overridden
from starsieve.sources.csv_lines import validate_lines
from starsieve.streaming.sinks import start_appending, start_snapshots, start_upserts
from starsieve.streaming.state import SMALL_STATE_CONF


def start_catalog_cleaning(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    schema: StructType = CATALOG_SCHEMA,
) -> StreamingQuery:
    """Append valid rows to ``clean``; quarantine malformed lines and rows with sentinel values."""
    validated = validate_lines(lines, schema)
    validated = validated.reject(has_sentinel(validated.rows, rules), "sentinel")
    cleaned = replace(
        validated,
        rows=encode_class(validated.rows, rules),
        accepted=clean_catalog(validated.accepted_rows(), rules).columns,
    )
    return start_appending(cleaned, "clean", output, interval)


def start_feature_moments(
    catalog: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of each measurement's count, mean, stddev, min and max per class."""
    moments = (
        to_series(filter_valid_known_classes(catalog), MEASUREMENTS, by=["class"])
        .groupBy("class", "column_name")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS std"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    with overridden(catalog.sparkSession, SMALL_STATE_CONF):
        return start_snapshots(moments, output, interval)


def start_nightly_quality(
    catalog: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert nightly defect counts by ``mjd``; late rows update the counts of earlier nights."""
    with overridden(catalog.sparkSession, SMALL_STATE_CONF):
        return start_upserts(nightly_quality(catalog), ["mjd"], output, interval)
