"""Generic jobs for tables with any schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsieve.domain import OBSERVATION_SCHEMA, SEED, TEST_SIZE
from starsieve.operators.splitting import split_report, train_test_split
from starsieve.sources.csv_lines import validate_lines
from starsieve.sources.csv_schema import read_delivery
from starsieve.sources.csv_syntax import NULL_MARKERS
from starsieve.sources.files import list_data_files
from starsieve.sources.releases import Release, publish


def merge_deliveries(
    spark: SparkSession,
    path: str,
    output: str,
    declared_schema: StructType = OBSERVATION_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
    pattern: str = "*",
) -> Release:
    """Publish CSV files whose columns differ in order, case and presence as one ``merged`` table.

    The schema is the union of all headers, with types taken from ``declared_schema`` or otherwise
    inferred. Columns missing from a file are null. Whitespace is not trimmed, and quoted fields
    keep their line breaks. Records that do not match their file's header go to ``quarantine``.
    """
    records, schema = read_delivery(
        list_data_files(spark, path, pattern), declared_schema, missing
    )
    validated = validate_lines(records, schema, key=None, missing=missing)
    with publish(spark, output) as release:
        release.write_screened("merged", validated)
    return release


def publish_split(
    table: DataFrame,
    output: str,
    target: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    key: str | None = None,
) -> Release:
    """Publish the `train_test_split` output as ``rows``, with a ``split_report`` on both splits."""
    split = train_test_split(table, target, test_size, seed, key)
    with publish(table.sparkSession, output) as release:
        rows = release.write("rows", split)
        release.write("split_report", split_report(rows, target, key))
    return release
