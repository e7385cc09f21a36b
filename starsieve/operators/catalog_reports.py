"""Standard exploratory data analysis reports, each computed from the raw catalogue.

To avoid repeated scans, per-column reports also accept the output of `count_values`, and sentinel,
class and redshift reports accept the output of `count_redshifts`. Reports that need moments or
quartiles also accept the matching `Descriptions` field to avoid recomputing them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from starsieve.domain import (
    BANDS,
    CHECKED_BANDS,
    CLASS_CODES,
    MIN_VALID_MAGNITUDE,
    IDENTIFIERS,
    ROW_ID,
    SENTINEL,
    TARGET,
)
from starsieve.functions.categories import decode_category, encode_category
from starsieve.operators import correlation, distributions, profile
from starsieve.operators.cleaning import (
    clean_catalog,
    drop_sentinel_rows,
    encode_class,
    has_sentinel,
)
from starsieve.operators.density import density
from starsieve.operators.descriptions import describe, compute_over_union
from starsieve.operators.frequencies import Frequencies, Source, source_to_series
from starsieve.operators.joins import Lookup
from starsieve.operators.quantiles import MEDIAN_PROBABILITY, quantiles
from starsieve.operators.series import (
    WEIGHT_COLUMN,
    deduplicate_with_weights,
    numeric_columns,
    present_columns,
    to_series,
)
from starsieve.session import stage


def numeric_data_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the row ID."""
    return numeric_columns(df.drop(ROW_ID))


def filter_valid_known_classes(catalog: DataFrame) -> DataFrame:
    """Keep rows with a known class and no sentinel in any checked band."""
    return drop_sentinel_rows(catalog).where(col("class").isin(*CLASS_CODES))


def count_values(catalog: DataFrame) -> Frequencies:
    """Stage per-column value counts, with the valid rows as the subset."""
    return Frequencies.of(catalog.drop(ROW_ID), subset=~has_sentinel(catalog)).staged()


def count_redshifts(catalog: DataFrame) -> DataFrame:
    """Stage a weighted catalogue of class, redshift and sentinels, with all other values null."""
    bands = present_columns(catalog, CHECKED_BANDS)
    sentinel_cols = [
        when(col(band) == SENTINEL, col(band)).alias(band) for band in bands
    ]
    selected_df = catalog.select(
        *present_columns(catalog, ["class", TARGET]), *sentinel_cols
    )
    weighted_df = stage(deduplicate_with_weights(selected_df), "redshifts")
    return catalog.limit(0).unionByName(weighted_df, allowMissingColumns=True)


def _drop_row_id(catalog: Source) -> Source:
    return catalog if isinstance(catalog, Frequencies) else catalog.drop(ROW_ID)


def _rename_to_band(report_df: DataFrame) -> DataFrame:
    return report_df.withColumnRenamed("column_name", "band")


def _checked_band_series(catalog: Source) -> DataFrame:
    return source_to_series(catalog, present_columns(catalog, CHECKED_BANDS))


def _valid_band_series(catalog: Source) -> DataFrame:
    return _checked_band_series(catalog).where(col("value") > MIN_VALID_MAGNITUDE)


def _filter_stars(catalog: DataFrame) -> DataFrame:
    return catalog.where("class = 'STAR'")


def _redshifts_by_class(catalog: DataFrame) -> DataFrame:
    encoded_df = clean_catalog(filter_valid_known_classes(catalog))
    return to_series(encoded_df, [TARGET], by=["class_code"]).drop("column_name")


def _with_class_name(report_df: DataFrame) -> DataFrame:
    return report_df.select(decode_category("class_code").alias("class_name"), "*")


class Descriptions(NamedTuple):
    """Precomputed moments and quartiles shared across reports."""

    columns: Lookup
    redshifts: Lookup
    receding_stars: Lookup
    classes: Lookup

    @classmethod
    def of(cls, value_counts: Frequencies, redshifts_df: DataFrame) -> "Descriptions":
        """Compute all statistics together from `count_values` and `count_redshifts` output."""
        series_dfs = (
            value_counts.series(numeric_columns(value_counts)),
            to_series(redshifts_df, [TARGET]),
            to_series(_filter_stars(redshifts_df), [TARGET]).where("value > 0"),
            _redshifts_by_class(redshifts_df),
        )
        return cls(*compute_over_union(describe, *series_dfs))


def column_profile(catalog: Source, described: Lookup | None = None) -> DataFrame:
    """Profile every column except the row ID."""
    return profile.profile_table(_drop_row_id(catalog), described)


def column_skewness(catalog: Source, described: Lookup | None = None) -> DataFrame:
    """Rank numeric columns by skewness, excluding the row ID."""
    return profile.column_skewness(_drop_row_id(catalog), described=described)


def column_frequencies(catalog: Source) -> DataFrame:
    """Count values per column, excluding checked-band sentinels but not the rest of their rows."""
    is_band = col("column_name").isin(present_columns(catalog, CHECKED_BANDS))
    is_sentinel = coalesce("double_value", "integer_value").eqNullSafe(SENTINEL)
    return (
        Frequencies.of(_drop_row_id(catalog))
        .present_values()
        .where(~(is_band & is_sentinel))
    )


def band_range_and_mode(catalog: Source) -> DataFrame:
    """Return the min, max and mode of each checked band, including sentinel values."""
    ranges_df = profile.range_and_mode(catalog, present_columns(catalog, CHECKED_BANDS))
    return _rename_to_band(ranges_df).drop("n_distinct")


def band_histograms_raw(catalog: Source) -> DataFrame:
    """Compute a histogram of each checked band, including sentinel values."""
    return _rename_to_band(distributions.histogram(_checked_band_series(catalog)))


def band_histograms_valid(catalog: Source) -> DataFrame:
    """Compute a histogram of the valid values in each checked band.

    Bands are filtered independently so that a failed measurement does not affect other bands.
    """
    return _rename_to_band(distributions.histogram(_valid_band_series(catalog)))


def column_box_stats(catalog: Source, described: Lookup | None = None) -> DataFrame:
    """Compute box plot statistics for every numeric column, without cleaning."""
    columns = numeric_columns(_drop_row_id(catalog))
    return distributions.column_box_stats(catalog, columns, described)


def redshift_summary(catalog: DataFrame, described: Lookup | None = None) -> DataFrame:
    """Summarise the redshifts of all rows, without cleaning."""
    return profile.target_summary(catalog, TARGET, described)


def star_redshift_summary(
    catalog: DataFrame, described: Lookup | None = None
) -> DataFrame:
    """Count stars by redshift sign and summarise the positive redshifts."""
    summary_df = profile.positive_target_summary(
        _filter_stars(catalog), TARGET, described
    )
    return summary_df.withColumnRenamed("n_rows", "n_stars")


def zero_redshift_classes(catalog: DataFrame) -> DataFrame:
    """Count zero-redshift rows by class."""
    # abs() prevents predicate pushdown to Parquet, whose filters distinguish -0.0 from 0.0.
    return profile.value_counts(catalog.where(F.abs(TARGET) == 0), "class")


def class_counts(catalog: DataFrame) -> DataFrame:
    """Count valid rows by raw class label and include each label's class code."""
    counts_df = profile.value_counts(drop_sentinel_rows(catalog), "class")
    return counts_df.select("class", encode_category("class").alias("class_code"), "n")


def _clean_numeric_series(catalog: Source) -> DataFrame:
    """Return the cleaned catalogue's numeric columns as a series table."""
    if not isinstance(catalog, Frequencies):
        clean_df = clean_catalog(catalog)
        return to_series(clean_df, numeric_data_columns(clean_df))
    valid_counts = catalog.in_subset()
    id_cols = present_columns(catalog, IDENTIFIERS)
    numeric_df = valid_counts.series(
        [name for name in numeric_columns(valid_counts) if name not in id_cols]
    )
    class_counts_df = valid_counts.present_values().where(
        "lower(column_name) = 'class'"
    )
    encoded_df = encode_class(
        class_counts_df.selectExpr("text_value AS class", f"n AS {WEIGHT_COLUMN}")
    )
    return numeric_df.unionByName(to_series(encoded_df, ["class_code"]))


def clean_column_histograms(catalog: Source) -> DataFrame:
    """Compute a histogram of each numeric column in the cleaned catalogue."""
    return distributions.histogram(_clean_numeric_series(catalog))


def all_histograms(catalog: Source) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute `band_histograms_raw`, `band_histograms_valid` and `clean_column_histograms` together."""
    series_dfs = (
        _checked_band_series(catalog),
        _valid_band_series(catalog),
        _clean_numeric_series(catalog),
    )
    raw, valid, clean = compute_over_union(distributions.histogram, *series_dfs)
    return _rename_to_band(raw.frame), _rename_to_band(valid.frame), clean.frame


def correlation_matrix(catalog: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the cleaned catalogue's numeric columns."""
    clean_df = clean_catalog(catalog)
    return correlation.correlation_matrix(clean_df, numeric_data_columns(clean_df))


def redshift_correlations(catalog: DataFrame) -> DataFrame:
    """Rank the cleaned catalogue's numeric columns by correlation with redshift."""
    clean_df = clean_catalog(catalog)
    correlations_df = correlation.target_correlations(
        clean_df, numeric_data_columns(clean_df), TARGET
    )
    return profile.rank_columns(correlations_df, by="corr")


def band_redshift_grid(catalog: DataFrame) -> DataFrame:
    """Compute a 2D histogram of each band against redshift over the valid rows."""
    bands = present_columns(catalog, BANDS)
    grid_df = distributions.scatter_density(drop_sentinel_rows(catalog), bands, TARGET)
    return grid_df.toDF("band", "band_bin", "redshift_bin", "n")


def redshift_box_by_class(
    catalog: DataFrame, described: Lookup | None = None
) -> DataFrame:
    """Compute redshift box plot statistics for each known class."""
    return _with_class_name(
        distributions.box_stats(_redshifts_by_class(catalog), described)
    )


def redshift_density_by_class(
    catalog: DataFrame, described: Lookup | None = None
) -> DataFrame:
    """Compute the exact redshift KDE, mean and median for each known class."""
    redshifts_df = _redshifts_by_class(catalog)
    stats_df = (
        described.frame if described else quantiles(redshifts_df, MEDIAN_PROBABILITY)
    )
    # Small enough to broadcast: one row per class code.
    medians_df = broadcast(stats_df.select("class_code", "median"))
    density_df = _with_class_name(
        density(redshifts_df, measured=described).join(medians_df, "class_code")
    )
    return density_df.selectExpr(
        "class_name", "point", f"value AS {TARGET}", "density", "n", "mean", "median"
    )


def approx_redshift_density(catalog: DataFrame) -> DataFrame:
    """Compute an approximate (binned) redshift KDE for each known class."""
    density_df = _with_class_name(density(_redshifts_by_class(catalog), exact=False))
    return density_df.selectExpr(
        "class_name", "point", "n", f"value AS {TARGET}", "density"
    )
