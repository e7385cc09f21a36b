"""Jobs that ingest, clean, split and standardise catalogue deliveries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starsieve.domain import CATALOG_SCHEMA, ROW_ID, SEED, TARGET, TEST_SIZE
from starsieve.functions.sql import quote
from starsieve.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    class_mapping,
    clean_catalog,
    cleaning_report,
    with_column_roles,
)
from starsieve.operators.profile import table_shape
from starsieve.operators.scaling import Scaler, scaling_report
from starsieve.operators.series import numeric_columns, require_columns
from starsieve.operators.splitting import (
    feature_columns,
    split_report,
    filter_train_rows,
    train_test_split,
)
from starsieve.plans.exploration import SUMMARY_REPORTS, write_reports
from starsieve.sources.csv_lines import parse_records, validate_lines
from starsieve.sources.csv_schema import read_delivery
from starsieve.sources.csv_syntax import NULL_MARKERS
from starsieve.sources.files import fingerprint_files, list_data_files
from starsieve.sources.quarantine import Screened
from starsieve.sources.releases import (
    Release,
    get_or_run_step,
    get_latest_release,
    publish,
)
from starsieve.sources.tables import create_small_table

_COLUMN_TYPES = "column_name string, data_type string"


def ingest_catalog(
    lines: DataFrame,
    output: str,
    schema: StructType = CATALOG_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
) -> Release:
    """Publish valid CSV lines as the typed ``catalog``, with ``shape`` and ``quarantine`` tables.

    Each record's ``row_id`` is the ``line_id`` of its source line.
    """
    with publish(lines.sparkSession, output) as release:
        catalog = release.write_screened(
            "catalog", validate_lines(lines, schema, ROW_ID, missing)
        )
        release.write("shape", table_shape(catalog.drop(ROW_ID)))
    return release


def publish_clean_catalog(
    catalog: DataFrame, output: str, rules: CleaningRules = DEFAULT_RULES
) -> Release:
    """Publish the ``clean`` catalogue with its ``class_mapping`` and a ``cleaning_report``."""
    spark = catalog.sparkSession
    with publish(spark, output) as release:
        release.write_all(
            clean=clean_catalog(catalog, rules),
            class_mapping=class_mapping(spark, rules),
            cleaning_report=cleaning_report(catalog, rules),
        )
    return release


def split_catalog(
    catalog: DataFrame,
    target: str = TARGET,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Clean a raw catalogue, keep numeric columns and apply the train/test split all models use."""
    cleaned = clean_catalog(catalog)
    text_columns = set(cleaned.columns) - {ROW_ID, *numeric_columns(cleaned)}
    return train_test_split(cleaned.drop(*text_columns), target, test_size, seed)


def _build_preprocessing_tables(
    spark: SparkSession, scaler: Scaler
) -> dict[str, DataFrame]:
    """Build the tables needed to apply the training-time preprocessing to new rows."""
    feature_names = create_small_table(
        spark, enumerate(scaler.features), "position int, feature string"
    )
    return {
        "scaler": scaler.to_table(spark),
        "class_mapping": class_mapping(spark),
        "feature_names": feature_names,
    }


def publish_scaler(
    catalog: DataFrame, output: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> Release:
    """Publish a ``scaler`` fit on training rows, with ``class_mapping`` and ``feature_names``."""
    split = split_catalog(catalog, test_size=test_size, seed=seed)
    scaler = Scaler.fit(filter_train_rows(split), feature_columns(split))
    with publish(catalog.sparkSession, output) as release:
        release.write_all(**_build_preprocessing_tables(catalog.sparkSession, scaler))
    return release


def scale_delivery(
    lines: DataFrame,
    fitted: str,
    schema: StructType = CATALOG_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Clean and standardise new CSV lines with the scaler and class codes stored in ``fitted``."""
    release = get_latest_release(lines.sparkSession, fitted)
    scaler = Scaler.from_table(release.read("scaler"))
    rules = CleaningRules(class_codes=dict(release.read("class_mapping").collect()))
    # Keep features numeric even if a malformed line caused them to be inferred as strings.
    fields = [
        (
            StructField(field.name, DoubleType())
            if field.name in scaler.features and field.dataType == StringType()
            else field
        )
        for field in schema
    ]
    cleaned = clean_catalog(parse_records(lines, StructType(fields), missing), rules)
    return scaler.transform(cleaned).select(
        "line_id", *map(quote, scaler.scaled_features)
    )


def _validate_training_lines(
    lines: DataFrame, schema: StructType, missing: Sequence[str]
) -> Screened:
    validated = validate_lines(lines, schema, ROW_ID, missing)
    require_columns(validated.accepted_rows(), ["class", TARGET])
    return validated


def _write_prepared(
    release: Release, catalog: DataFrame, test_size: float, seed: int
) -> None:
    """Write the split and scaled data. Takes the stored catalogue to avoid reparsing per scan."""
    split = split_catalog(catalog, test_size=test_size, seed=seed)
    scaler = Scaler.fit(filter_train_rows(split), feature_columns(split))
    output_columns = [
        ROW_ID,
        "split",
        *scaler.features,
        *scaler.scaled_features,
        TARGET,
    ]
    column_types = create_small_table(
        release.spark, catalog.drop(ROW_ID).dtypes, _COLUMN_TYPES
    )
    release.write_all(
        prepared=scaler.transform(split).select(*map(quote, output_columns)),
        column_roles=with_column_roles(column_types),
        **_build_preprocessing_tables(release.spark, scaler),
    )


def _write_split_reports(release: Release, fitted: Release) -> None:
    scaler = Scaler.from_table(fitted.read("scaler"))
    split = fitted.read("prepared").drop(*scaler.scaled_features)
    release.write_all(
        split_report=split_report(split),
        scaling_report=scaling_report(filter_train_rows(split), scaler),
    )


def prepare_training_data(
    lines: DataFrame,
    output: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    verbose: bool = False,
    schema: StructType = CATALOG_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
) -> Release:
    """Prepare training and test data for redshift regression from catalogue CSV lines.

    ``prepared`` holds the raw features, scaled features and target for both splits. The release
    also contains the typed ``catalog``, the ``quarantine``, the tables from `publish_scaler`, and
    ``column_roles``, which records how each column is used. ``verbose`` adds the profile,
    correlation, split and scaling reports.
    """
    validated = _validate_training_lines(lines, schema, missing)
    with publish(lines.sparkSession, output) as release:
        catalog = release.write_screened("catalog", validated)
        _write_prepared(release, catalog, test_size, seed)
        if verbose:
            write_reports(release, catalog, SUMMARY_REPORTS)
            _write_split_reports(release, release)
    return release


def prepare_from_files(
    spark: SparkSession,
    path: str,
    output: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    verbose: bool = False,
    declared: StructType = CATALOG_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
) -> Release:
    """Publish the `prepare_training_data` tables from CSV files, each parsed with its own header.

    A column missing from the ``declared`` schema becomes a feature if all its values are numeric.

    The job is resumable. Ingestion, preparation and the two report groups are separate steps, and a
    step reruns only if it did not finish or its inputs changed. Changing the seed therefore skips
    parsing, while a file that was added, removed, resized or touched invalidates every step.
    """

    def ingest(folder: str) -> Release:
        validated = _validate_training_lines(
            *read_delivery(files, declared, missing), missing
        )
        with publish(spark, folder) as release:
            release.write_screened("catalog", validated)
        return release

    def run_step(
        name: str, inputs: Sequence, write_fn: Callable[..., None], *args
    ) -> Release:
        def publish_step(folder: str) -> Release:
            with publish(spark, folder) as release:
                write_fn(release, *args)
            return release

        return get_or_run_step(spark, output, name, inputs, publish_step)

    files = list_data_files(spark, path)
    inputs = [fingerprint_files(files), declared.json(), missing]
    ingested = get_or_run_step(spark, output, "ingest", inputs, ingest)
    catalog = ingested.read("catalog")
    split_params = (test_size, seed)
    prepared = run_step(
        "prepare",
        [ingested.path, *split_params],
        _write_prepared,
        catalog,
        *split_params,
    )
    step_releases = [ingested, prepared]
    if verbose:
        step_releases.append(
            run_step(
                "profile", [ingested.path], write_reports, catalog, SUMMARY_REPORTS
            )
        )
        step_releases.append(
            run_step("verify", [prepared.path], _write_split_reports, prepared)
        )
    with publish(spark, output) as release:
        for step_release in step_releases:
            release.include(step_release)
    return release
