"""Data profiling queries for the raw catalogue."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import COORDINATES, MEASUREMENTS, ROW_ID, TARGET
from starsieve.operators import catalog_reports as reports
from starsieve.operators import profile, sketches
from starsieve.operators.series import nan_to_null
from starsieve.plans.exploration import explore_catalog
from starsieve.session import make_scratch_path
from starsieve.sources.tables import read_table


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in ingestion order."""
    return nan_to_null(
        read_table(spark, data_dir, "photometry").orderBy(ROW_ID).limit(5)
    )


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and missing count, the single-scan subset of the full profile."""
    return profile.schema_info(read_table(spark, data_dir, "photometry").drop(ROW_ID))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, missing and distinct counts, and summary statistics."""
    return reports.column_profile(read_table(spark, data_dir, "photometry"))


def column_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by skewness, an early indicator of failed measurements."""
    return reports.column_skewness(read_table(spark, data_dir, "photometry"))


def column_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every column, excluding sentinels in the checked bands."""
    return reports.column_frequencies(read_table(spark, data_dir, "photometry"))


def band_range_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mode of each checked band, including sentinels."""
    return reports.band_range_and_mode(read_table(spark, data_dir, "photometry"))


def redshift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the regression target, including how often it is zero or negative."""
    return reports.redshift_summary(read_table(spark, data_dir, "photometry"))


def star_redshift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars by redshift sign and summarise those with a positive redshift."""
    return reports.star_redshift_summary(read_table(spark, data_dir, "photometry"))


def receding_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stars with a positive redshift, including their coordinates."""
    catalog = read_table(spark, data_dir, "photometry")
    stars = catalog.where(f"class = 'STAR' AND {TARGET} > 0 AND NOT isnan({TARGET})")
    return nan_to_null(stars.select(ROW_ID, "obj_id", *COORDINATES, TARGET))


def zero_redshift_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects with a redshift of exactly zero, by class."""
    return reports.zero_redshift_classes(read_table(spark, data_dir, "photometry"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw class value and class code to show the information lost in encoding."""
    return reports.class_counts(read_table(spark, data_dir, "photometry"))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's quartiles in one scan, with a relative rank error of 0.1%."""
    return sketches.approx_quartiles(
        read_table(spark, data_dir, "photometry"), MEASUREMENTS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in one scan, to detect ID and constant columns."""
    return sketches.approx_distinct_counts(
        read_table(spark, data_dir, "photometry").drop(ROW_ID)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurement values that occur in more than 0.1% of rows, such as sentinels."""
    return sketches.approx_frequent_values(
        read_table(spark, data_dir, "photometry"), MEASUREMENTS
    )


def catalog_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and publish the full exploratory analysis, and return its key findings."""
    catalog = read_table(spark, data_dir, "photometry")
    return explore_catalog(catalog, make_scratch_path(spark, "exploration")).read(
        "findings"
    )
