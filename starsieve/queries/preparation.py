"""Queries for loading, cleaning, splitting and standardising the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain import (
    BANDS,
    CATALOG_SCHEMA,
    FEATURES,
    LABEL_SCHEMA,
    ROW_ID,
    TARGET,
)
from starsieve.operators import cleaning, scaling, splitting
from starsieve.operators.profile import value_counts
from starsieve.operators.scaling import Scaler
from starsieve.operators.splitting import filter_train_rows
from starsieve.plans import catalog as jobs
from starsieve.plans.tables import publish_split
from starsieve.session import make_scratch_path
from starsieve.sources.csv_schema import discover_columns
from starsieve.sources.csv_syntax import NULL_MARKERS
from starsieve.sources.quarantine import QUARANTINE
from starsieve.sources.tables import read_table


def redshift_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish standardised training and test sets from the raw CSV deliveries."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return jobs.prepare_training_data(lines, make_scratch_path(spark, "prepared")).read(
        "prepared"
    )


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV deliveries into a typed table and return each line's status and values."""
    lines = read_table(spark, data_dir, "catalog_lines")
    release = jobs.ingest_catalog(lines, make_scratch_path(spark, "catalog"))
    valid_df = release.read("catalog").selectExpr(
        f"{ROW_ID} AS line_id", "'ok' AS status", *CATALOG_SCHEMA.names
    )
    rejected_df = release.read(QUARANTINE).selectExpr("line_id", "reason AS status")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def csv_feature_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file and identify its feature columns."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return cleaning.with_column_roles(
        discover_columns(lines, missing=(*NULL_MARKERS, "--"))
    )


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue with sentinel rows and ID columns dropped and the class encoded."""
    catalog = read_table(spark, data_dir, "photometry")
    return jobs.publish_clean_catalog(catalog, make_scratch_path(spark, "clean")).read(
        "clean"
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns before and after cleaning."""
    report = cleaning.cleaning_report(read_table(spark, data_dir, "photometry"))
    return report.drop("dropped_columns")


def encoded_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per class code, ordered by code."""
    clean_df = cleaning.clean_catalog(read_table(spark, data_dir, "photometry"))
    return value_counts(clean_df, "class_code").orderBy("class_code")


def catalog_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row to the training or test set."""
    return jobs.split_catalog(read_table(spark, data_dir, "photometry"))


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual row counts of the training and test sets."""
    return splitting.split_report(catalog_split(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test row, count training rows with the same object ID or identical features."""
    catalog = read_table(spark, data_dir, "photometry")
    clean_df = cleaning.clean_catalog(catalog.withColumnRenamed("obj_id", "object"))
    leakage_df = splitting.split_leakage(
        splitting.assign_split(clean_df), "object", FEATURES
    )
    return leakage_df.selectExpr(
        ROW_ID, "object obj_id", "n_same_object", "n_same_features", "leaked"
    )


def keyless_table_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an exact-size train/test split of the label table, which has duplicates and no key."""
    labels = read_table(spark, data_dir, "morphology")
    release = publish_split(
        labels, make_scratch_path(spark, "split"), target="gz2_class"
    )
    return release.read("rows").select(*LABEL_SCHEMA.names, "split")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feature's training mean and scale for downstream jobs."""
    catalog = read_table(spark, data_dir, "photometry")
    return jobs.publish_scaler(catalog, make_scratch_path(spark, "scaler")).read(
        "scaler"
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test sets with a scaler fitted on the training set."""
    split_df = catalog_split(spark, data_dir)
    scaler = Scaler.fit(filter_train_rows(split_df), FEATURES)
    return scaler.transform(split_df).select(
        ROW_ID, "split", *scaler.scaled_features, TARGET
    )


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scaled training features have mean 0 and a standard deviation near 1."""
    train_df = filter_train_rows(catalog_split(spark, data_dir))
    return scaling.scaling_report(train_df, Scaler.fit(train_df, FEATURES))


def band_box_before_after_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-band box plot statistics on the training set before and after standardisation."""
    train_df = filter_train_rows(catalog_split(spark, data_dir))
    box_stats = scaling.box_stats_before_and_after(
        train_df, Scaler.fit(train_df, BANDS)
    )
    return box_stats.withColumnRenamed("column_name", "band")


def scale_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue's scaler, then load it to standardise newly delivered records."""
    scaler_path = make_scratch_path(spark, "scaler")
    jobs.publish_scaler(read_table(spark, data_dir, "photometry"), scaler_path)
    return jobs.scale_delivery(
        read_table(spark, data_dir, "catalog_lines"), scaler_path
    )
