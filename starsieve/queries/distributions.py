"""Queries for the distributions of catalogue measurements and their correlation with redshift."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import BANDS, COORDINATES, FEATURES, ROW_ID, TARGET
from starsieve.operators import catalog_reports as reports
from starsieve.operators import distributions
from starsieve.operators.cleaning import clean_catalog, drop_sentinel_rows
from starsieve.operators.correlation import collinearity, target_correlations
from starsieve.operators.series import to_series
from starsieve.operators.trimming import trim_outliers
from starsieve.sources.tables import read_table


def band_histograms_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw histograms of the checked bands; sentinels force valid values into one bin."""
    return reports.band_histograms_raw(read_table(spark, data_dir, "photometry"))


def band_histograms_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the valid magnitudes in the checked bands."""
    return reports.band_histograms_valid(read_table(spark, data_dir, "photometry"))


def clean_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of every feature and the target after cleaning."""
    return reports.clean_column_histograms(read_table(spark, data_dir, "photometry"))


def column_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every numeric column before cleaning."""
    return reports.column_box_stats(read_table(spark, data_dir, "photometry"))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value outside the box plot whiskers of its column."""
    catalog = read_table(spark, data_dir, "photometry")
    series = to_series(catalog, reports.numeric_data_columns(catalog), by=[ROW_ID])
    return distributions.box_outliers(series, identity=[ROW_ID])


def redshift_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redshift box plot statistics for galaxies, stars and quasars."""
    return reports.redshift_box_by_class(read_table(spark, data_dir, "photometry"))


def run_band_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per band and scan run; offsets suggest calibration errors."""
    valid_df = drop_sentinel_rows(read_table(spark, data_dir, "photometry"))
    box_stats = distributions.box_stats(to_series(valid_df, BANDS, by=["run_id"]))
    return box_stats.withColumnRenamed("column_name", "band")


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust band and redshift ranges per class by trimming outliers until convergence."""
    catalog = reports.filter_valid_known_classes(
        read_table(spark, data_dir, "photometry")
    )
    return trim_outliers(to_series(catalog, [*BANDS, TARGET], by=["class"]))


def redshift_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redshift density curve, mean and median per class for a violin plot."""
    return reports.redshift_density_by_class(read_table(spark, data_dir, "photometry"))


def approx_redshift_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each class's redshift density to within 1% of its peak, in two scans."""
    return reports.approx_redshift_density(read_table(spark, data_dir, "photometry"))


def band_redshift_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of magnitude against redshift for each band."""
    return reports.band_redshift_grid(read_table(spark, data_dir, "photometry"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column correlations for the cleaned catalogue."""
    return reports.correlation_matrix(read_table(spark, data_dir, "photometry"))


def redshift_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned columns by their signed correlation with redshift."""
    return reports.redshift_correlations(read_table(spark, data_dir, "photometry"))


def class_redshift_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with redshift within each class, to remove class as a confounder."""
    catalog = reports.filter_valid_known_classes(
        read_table(spark, data_dir, "photometry")
    )
    correlations = target_correlations(
        catalog, [*COORDINATES, *BANDS], TARGET, by=["class"]
    )
    return correlations.withColumnRenamed("column_name", "feature")


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's collinearity with the others, which can rule out a linear model."""
    clean_df = clean_catalog(read_table(spark, data_dir, "photometry"))
    return collinearity(clean_df, FEATURES).withColumnRenamed("column_name", "feature")
