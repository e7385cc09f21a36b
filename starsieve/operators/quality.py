"""Data quality checks that validate the catalogue and trace defects to their source.

Every check aggregates in stages from the finest key to the coarsest, so a skewed key, such as an
identifier in a third of the rows, is pre-aggregated before it reaches a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, expr

from starsieve.domain import BANDS, MEASUREMENTS, ROW_ID, TARGET
from starsieve.functions.sql import number, quote, text
from starsieve.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    drop_sentinel_rows,
    has_sentinel,
)
from starsieve.operators.joins import join_null_safe
from starsieve.operators.profile import SAMPLE_STD_SQL
from starsieve.operators.quantiles import MEDIAN_PROBABILITY, quantiles
from starsieve.operators.series import nan_to_null, present_columns, to_series


def _is_incomplete() -> Column:
    null_checks = [f"nanvl({quote(name)}, NULL) IS NULL" for name in MEASUREMENTS]
    return expr(" OR ".join([*null_checks, "class IS NULL"]))


def sentinel_patterns(
    catalog: DataFrame,
    bands: Sequence[str] = BANDS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rows per combination of sentinel-valued bands and flag whether cleaning drops them."""
    failed_band_exprs = (
        f"if({quote(band)} = {number(rules.sentinel)}, {text(band)}, '')"
        for band in present_columns(catalog, bands)
    )
    return (
        catalog.withColumn(
            "failed_bands", expr(f"concat({', '.join(failed_band_exprs)})")
        )
        .where(has_sentinel(catalog, CleaningRules(bands, rules.sentinel)))
        .groupBy("failed_bands")
        .agg(
            expr("count(*) AS n_rows"),
            F.min(ROW_ID).alias("first_row_id"),
            bool_or(has_sentinel(catalog, rules)).alias("removed_by_cleaning"),
        )
    )


def repeated_object_ids(catalog: DataFrame) -> DataFrame:
    """Return duplicated object IDs with their counts of rows, distinct versions and spectra."""
    content_columns = map(quote, catalog.drop(ROW_ID).columns)
    common_aggs = [
        expr("sum(n_rows) AS n_rows"),
        expr("min(first_row_id) AS first_row_id"),
    ]
    return (
        nan_to_null(catalog.where("obj_id IS NOT NULL"))
        .groupBy(*content_columns)
        .agg(expr("count(*) AS n_rows"), F.min(ROW_ID).alias("first_row_id"))
        .groupBy("obj_id", "spec_obj_id")
        .agg(*common_aggs, expr("count(*) AS n_versions"))
        .groupBy("obj_id")
        .agg(
            *common_aggs,
            expr("sum(n_versions) AS n_versions"),
            expr("count(spec_obj_id) AS n_spectra"),
        )
        .where("n_rows > 1")
        .select("obj_id", "n_rows", "n_versions", "n_spectra", "first_row_id")
    )


def spectrum_class_conflicts(catalog: DataFrame) -> DataFrame:
    """Return spectra whose observations have conflicting class labels."""
    return (
        catalog.dropna(subset=["spec_obj_id", "class"])
        .groupBy("spec_obj_id", "class")
        .count()
        .groupBy("spec_obj_id")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_classes"),
            expr("sort_array(collect_list(class)) AS classes"),
        )
        .where("n_classes > 1")
    )


def run_quality(catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each scan run's size, defect counts and redshift statistics over its valid rows."""
    flagged = catalog.withColumn("failed", has_sentinel(catalog, rules))
    valid_target = f"if(failed, NULL, nanvl({TARGET}, NULL))"
    run_stats = flagged.groupBy("run_id").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(failed) AS n_sentinel_rows"),
        count_if(_is_incomplete()).alias("n_incomplete_rows"),
        expr(f"{SAMPLE_STD_SQL.format(x=valid_target)} AS std_redshift"),
    )
    # Count distinct objects separately so the shuffle carries two columns and no partial aggregates.
    object_counts = catalog.groupBy("run_id").agg(
        expr("count(DISTINCT obj_id) AS n_objects")
    )
    target_series = to_series(
        drop_sentinel_rows(catalog, rules), [TARGET], by=["run_id"]
    )
    medians = quantiles(target_series, MEDIAN_PROBABILITY).selectExpr(
        "run_id", "median AS median_redshift"
    )
    for metrics in (object_counts, medians):
        run_stats = join_null_safe(run_stats, metrics, ["run_id"], "left")
    return run_stats.select(
        *("run_id", "n_rows", "n_objects", "n_sentinel_rows", "n_incomplete_rows"),
        *("median_redshift", "std_redshift"),
    )


def nightly_quality(
    catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count sentinel, incomplete and zero-redshift rows per observing night. Supports streaming."""
    return (
        catalog.where("mjd IS NOT NULL")
        .groupBy("mjd")
        .agg(
            expr("count(*) AS n_rows"),
            count_if(has_sentinel(catalog, rules)).alias("n_sentinel_rows"),
            count_if(_is_incomplete()).alias("n_incomplete_rows"),
            expr(f"count_if({TARGET} = 0) AS n_zero_redshift"),
        )
    )


def delivery_audit(
    parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each CSV file's lines by parse status, plus sentinel rows, to detect corrupt files."""
    return parsed.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(status = 'ok') AS n_records"),
        expr("count_if(status = 'skipped') AS n_skipped"),
        expr("count_if(status = 'bad_shape') AS n_bad_shape"),
        expr("count_if(status = 'bad_value') AS n_bad_value"),
        count_if(has_sentinel(parsed, rules)).alias("n_sentinel"),
    )
