"""Jobs that train, compare and apply redshift regressors."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise
from threading import Semaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.types import StructType

from starsieve.domain import BANDS, CATALOG_SCHEMA, FEATURES, ROW_ID, SEED, TARGET
from starsieve.functions.numeric import TIE_DECIMALS
from starsieve.functions.sql import number
from starsieve.models.forest import DEFAULT_SETTINGS, Forest, ForestSettings
from starsieve.models.linear import fit_univariate_regressions
from starsieve.models.metrics import regression_metrics, rmse
from starsieve.operators.cleaning import drop_sentinel_rows
from starsieve.operators.series import nan_to_null
from starsieve.operators.splitting import (
    assign_folds,
    filter_test_rows,
    filter_train_rows,
)
from starsieve.plans.catalog import split_catalog
from starsieve.session import run_concurrently, stage, workspace
from starsieve.sources.csv_lines import parse_records
from starsieve.sources.csv_syntax import NULL_MARKERS
from starsieve.sources.releases import Release, get_latest_release, publish
from starsieve.sources.tables import create_small_table

CANDIDATE_DEPTHS = (4, 8, 12)
CV_FOLDS = 3

# Differences between adjacent bands predict redshift, but trees cannot derive them on their own.
COLOUR_INDICES = {
    f"{blue}_minus_{red}": f"{blue} - {red}" for blue, red in pairwise(BANDS)
}


def split_and_drop_incomplete(catalog: DataFrame) -> DataFrame:
    """Split the catalogue before dropping incomplete rows, so all jobs share the same split."""
    return split_catalog(catalog).dropna(subset=[*FEATURES, TARGET])


def train_forest(
    catalog: DataFrame, output: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> Release:
    """Publish an all-feature forest with test ``predictions``, ``metrics`` and ``importances``."""
    with publish(catalog.sparkSession, output) as release:
        _fit_and_evaluate(release, split_and_drop_incomplete(catalog), settings)
    return release


def _fit_and_evaluate(
    release: Release, split: DataFrame, settings: ForestSettings
) -> None:
    forest = Forest.fit(filter_train_rows(split), FEATURES, TARGET, settings)
    predictions = forest.predict(filter_test_rows(split)).select(
        ROW_ID, TARGET, "prediction"
    )

    def evaluate() -> None:
        release.write_all(
            predictions=predictions, importances=forest.importances(release.spark)
        )
        release.write(
            "metrics", regression_metrics(release.read("predictions"), TARGET)
        )

    run_concurrently(release.spark, [lambda: forest.save(release), evaluate])


def _cv_squared_errors(
    train_rows: DataFrame, depths: Sequence[int], folds: int, settings: ForestSettings
) -> list[float]:
    """Return the sum of squared out-of-fold errors for each depth.

    One forest per fold, fitted at the maximum depth, provides predictions for every depth. Fitting
    can use all available memory, so fits run one at a time and overlap only with scoring.
    """
    spark = train_rows.sparkSession
    max_depth_settings = replace(settings, depth=max(depths))
    fit_lock = Semaphore()
    sse_exprs = [
        f"sum(pow(predictions[{index}] - {TARGET}, 2))" for index in range(len(depths))
    ]

    def score_fold(cv_rows: DataFrame, fold: int) -> Sequence[float]:
        with fit_lock:
            forest = Forest.fit(
                cv_rows.where(col("fold") != fold), FEATURES, TARGET, max_depth_settings
            )
        predictions = forest.predict_by_depth(
            cv_rows.where(col("fold") == fold), depths
        )
        return predictions.selectExpr(*sse_exprs).first()

    with workspace(spark):
        cv_rows = stage(assign_folds(train_rows, folds, seed=settings.seed), "folds")
        sse_by_fold = run_concurrently(
            spark, [partial(score_fold, cv_rows, fold) for fold in range(folds)]
        )
    return [sum(depth_errors) for depth_errors in zip(*sse_by_fold)]


def tune_forest(
    catalog: DataFrame,
    output: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = CV_FOLDS,
    seed: int = SEED,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> Release:
    """Select a depth by cross-validation on the training rows, then publish as `train_forest` does.

    ``tuning`` lists each depth's ``cv_rmse`` and marks the lowest as ``chosen``, breaking ties by
    the smallest depth. Only that row has a ``test_r2``. ``seed`` controls the folds and forests,
    not the train/test split. With fewer training rows than folds, only an empty ``tuning`` table is
    published.
    """
    spark, depths = catalog.sparkSession, sorted(set(depths))
    split = stage(split_and_drop_incomplete(catalog), "split")
    n_train = filter_train_rows(split).count()
    rows = []
    with publish(spark, output) as release:
        if n_train >= folds:
            seeded_settings = replace(settings, seed=seed)
            sse_totals = _cv_squared_errors(
                filter_train_rows(split), depths, folds, seeded_settings
            )
            rmse_by_depth = {
                depth: math.sqrt(sse / n_train)
                for depth, sse in zip(depths, sse_totals)
            }
            best_depth = min(depths, key=rmse_by_depth.get)
            _fit_and_evaluate(
                release, split, replace(seeded_settings, depth=best_depth)
            )
            r2 = release.read("metrics").first().r2
            rows = [
                (
                    d,
                    n_train,
                    rmse_by_depth[d],
                    d == best_depth,
                    r2 if d == best_depth else None,
                )
                for d in depths
            ]
        schema = "max_depth int, n_train bigint, cv_rmse double, chosen boolean, test_r2 double"
        release.write("tuning", create_small_table(spark, rows, schema))
    return release


def compare_models(
    catalog: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return per-class test RMSE for a mean baseline, the best single-band fit and a forest."""
    split = split_and_drop_incomplete(catalog)
    train_rows = filter_train_rows(split)
    forest, linear_fits, (mean,) = run_concurrently(
        catalog.sparkSession,
        [
            lambda: Forest.fit(train_rows, FEATURES, TARGET, settings),
            fit_univariate_regressions(train_rows, BANDS, TARGET).collect,
            train_rows.select(avg(TARGET)).first,
        ],
    )
    # Fits use the same rows, so the best R2 has the lowest error. Constant bands predict the mean.
    linear_fits.sort(key=lambda fit: BANDS.index(fit.column_name))
    best_fit = max(
        linear_fits, key=lambda fit: round(fit.r2_train or 0.0, TIE_DECIMALS)
    )
    slope, intercept = (
        (0.0, mean) if best_fit.slope is None else (best_fit.slope, best_fit.intercept)
    )
    return (
        forest.predict(filter_test_rows(split))
        .selectExpr(
            "*",
            f"{number(mean)} AS by_mean",
            f"{number(intercept)} + {number(slope)} * {best_fit.column_name} AS by_line",
        )
        .groupBy("class_code")
        .agg(
            F.expr("count(*) AS n_test"),
            lit(best_fit.column_name).alias("best_band"),
            rmse(TARGET, "by_mean").alias("rmse_mean"),
            rmse(TARGET, "by_line").alias("rmse_line"),
            rmse(TARGET, "prediction").alias("rmse_forest"),
        )
    )


def _with_colour_indices(catalog: DataFrame) -> DataFrame:
    colour_exprs = (f"{expr} AS {name}" for name, expr in COLOUR_INDICES.items())
    return nan_to_null(drop_sentinel_rows(catalog)).selectExpr("*", *colour_exprs)


def train_photometric_model(
    catalog: DataFrame, output: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> Release:
    """Publish a forest that needs only the five magnitudes, for objects without a spectrum."""
    forest = Forest.fit(
        _with_colour_indices(catalog), [*BANDS, *COLOUR_INDICES], TARGET, settings
    )
    with publish(catalog.sparkSession, output) as release:
        forest.save(release)
    return release


def score_delivery(
    lines: DataFrame,
    model_path: str,
    schema: StructType = CATALOG_SCHEMA,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Add a ``prediction`` to new, valid records using the photometric model at ``model_path``."""
    forest = Forest.load(get_latest_release(lines.sparkSession, model_path))
    return forest.predict(
        _with_colour_indices(parse_records(lines, schema, missing))
    ).drop(*COLOUR_INDICES)
