"""Data quality queries that identify catalogue defects and their sources."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import CATALOG_SCHEMA
from starsieve.operators import cleaning, quality
from starsieve.sources.csv_lines import parse_lines
from starsieve.sources.tables import read_table


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentinel values (failed measurements) in each checked band."""
    return cleaning.sentinel_counts(read_table(spark, data_dir, "photometry"))


def sentinel_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentinel co-occurrence across bands and which patterns cleaning does not remove."""
    return quality.sentinel_patterns(read_table(spark, data_dir, "photometry"))


def repeated_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate object IDs, which violate the expected uniqueness."""
    return quality.repeated_object_ids(read_table(spark, data_dir, "photometry"))


def spectrum_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spectra with conflicting class labels."""
    return quality.spectrum_class_conflicts(read_table(spark, data_dir, "photometry"))


def run_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defect counts and redshift statistics per scan run to identify bad runs."""
    return quality.run_quality(read_table(spark, data_dir, "photometry"))


def catalog_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line parsing outcomes for each delivered CSV file."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return quality.delivery_audit(parse_lines(lines, CATALOG_SCHEMA))
