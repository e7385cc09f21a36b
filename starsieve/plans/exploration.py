"""The exploratory study of a catalogue: the numbers behind every chart, and the main findings.

The catalogue is condensed into two tables of counts, from which sixteen of the nineteen reports are
drawn, with one search for all their moments and quartiles and one count for all their histograms.
Only the correlations and the scatter grids need whole rows, and read it again.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from starsieve.domain import FEATURES, TARGET
from starsieve.functions.numeric import TIE_DECIMALS
from starsieve.operators import catalog_reports as reports
from starsieve.operators.cleaning import cleaning_report, sentinel_counts
from starsieve.operators.frequencies import Frequencies
from starsieve.operators.profile import rank_columns
from starsieve.operators.series import require_columns
from starsieve.session import run_concurrently
from starsieve.sources.releases import Release, publish

Report = Callable[..., DataFrame]

SUMMARY_REPORTS: tuple[Report, ...] = (
    reports.column_profile,
    reports.redshift_summary,
    reports.star_redshift_summary,
    reports.correlation_matrix,
    reports.column_skewness,
    reports.redshift_correlations,
    reports.class_counts,
    sentinel_counts,
    cleaning_report,
)

CHART_REPORTS: tuple[Report, ...] = (
    reports.column_box_stats,
    reports.redshift_density_by_class,
    reports.redshift_box_by_class,
    reports.column_frequencies,
    reports.clean_column_histograms,
    reports.band_redshift_grid,
    reports.band_histograms_raw,
    reports.band_histograms_valid,
    reports.band_range_and_mode,
    reports.zero_redshift_classes,
)

_ROW_REPORTS = (reports.band_redshift_grid, reports.correlation_matrix)

_FREQUENCY_REPORTS = (reports.column_frequencies, reports.band_range_and_mode)

_REDSHIFT_REPORTS = (
    reports.class_counts,
    reports.zero_redshift_classes,
    sentinel_counts,
    cleaning_report,
)

_HISTOGRAM_REPORTS = (
    reports.band_histograms_raw,
    reports.band_histograms_valid,
    reports.clean_column_histograms,
)


def write_reports(
    release: Release, catalog: DataFrame, chosen: Collection[Report]
) -> None:
    """Compute reports side by side from shared scans, and store each under its function's name."""

    def store(arguments: Mapping[Report, tuple]) -> None:
        def write(report: Report) -> None:
            release.write(report.__name__, report(*arguments[report]))

        run_concurrently(
            release.spark,
            [partial(write, each) for each in arguments if each in chosen],
        )

    def from_rows() -> None:
        store(dict.fromkeys(_ROW_REPORTS, (catalog,)))
        if reports.redshift_correlations in chosen:
            pairs = release.read("correlation_matrix").where(col("column_y") == TARGET)
            with_target = pairs.selectExpr("column_x AS column_name", "n", "corr")
            release.write("redshift_correlations", rank_columns(with_target, "corr"))

    def from_descriptions(values: Frequencies, redshifts: DataFrame) -> None:
        described = reports.Descriptions.of(values, redshifts)
        store(
            {
                reports.column_box_stats: (values, described.columns),
                reports.column_profile: (values, described.columns),
                reports.column_skewness: (values, described.columns),
                reports.redshift_summary: (redshifts, described.redshifts),
                reports.star_redshift_summary: (redshifts, described.receding_stars),
                reports.redshift_box_by_class: (redshifts, described.classes),
                reports.redshift_density_by_class: (redshifts, described.classes),
            }
        )

    def histograms(values: Frequencies) -> None:
        if any(report in chosen for report in _HISTOGRAM_REPORTS):
            tables = zip(
                _HISTOGRAM_REPORTS, reports.all_histograms(values), strict=True
            )
            release.write_all(
                **{each.__name__: table for each, table in tables if each in chosen}
            )

    def from_counts() -> None:
        counts = reports.count_values, reports.count_redshifts
        values, redshifts = run_concurrently(
            release.spark, [partial(each, catalog) for each in counts]
        )
        jobs = [
            partial(from_descriptions, values, redshifts),
            partial(histograms, values),
            partial(store, dict.fromkeys(_FREQUENCY_REPORTS, (values,))),
            partial(store, dict.fromkeys(_REDSHIFT_REPORTS, (redshifts,))),
        ]
        run_concurrently(release.spark, jobs)

    run_concurrently(release.spark, [from_counts, from_rows])


def _summarise_findings(release: Release) -> DataFrame:
    """Pick the headline figures from the stored reports, without scanning the catalogue again."""
    columns = release.read("column_profile").selectExpr(
        "sum(n_null) AS n_null_cells",
        "int(count_if(n_distinct = 1)) AS n_constant_columns",
    )
    best = (
        release.read("redshift_correlations")
        .where(f"corr IS NOT NULL AND column_name != '{TARGET}'")
        .orderBy(
            F.round("corr", TIE_DECIMALS).desc(),
            array_position(lit(list(FEATURES)), col("column_name")),
        )
        .limit(1)
    )
    figures = release.read("cleaning_report")
    for row in (
        columns,
        best.select("column_name", "corr"),
        release.read("redshift_summary").select("n_zero"),
        release.read("star_redshift_summary").select("pct_positive"),
    ):
        figures = figures.unionByName(row, allowMissingColumns=True)
    return figures.selectExpr(
        "max(rows_before) AS n_rows",
        "max(n_null_cells) AS n_null_cells",
        "max(n_constant_columns) AS n_constant_columns",
        "max(n_zero) AS n_zero_redshift",
        "max(pct_positive) AS pct_stars_positive",
        "max(rows_removed) AS n_sentinel_rows",
        "max(rows_after) AS n_clean_rows",
        "max(column_name) AS best_feature",
        "max(corr) AS best_corr",
    )


def explore_catalog(catalog: DataFrame, output: str) -> Release:
    """Publish all `CHARTS` and `SUMMARIES`, and one row of ``findings``."""
    require_columns(catalog, ["class", TARGET])
    with publish(catalog.sparkSession, output) as release:
        write_reports(release, catalog, CHART_REPORTS + SUMMARY_REPORTS)
        release.write("findings", _summarise_findings(release))
    return release
