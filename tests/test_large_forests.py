"""Test that random forest optimizations for large datasets do not change predictions."""

import math
from dataclasses import replace

import numpy as np
import pytest

from starsieve.domain import FEATURES
from starsieve.models import forest
from starsieve.models.forest import Forest, ForestSettings
from starsieve.operators.splitting import assign_folds, filter_train_rows
from starsieve.plans import redshift
from starsieve.session import cache_memory
from tests.support.datasets import make_catalog

SETTINGS = ForestSettings(trees=2, depth=4)


def make_nonlinear_rows(spark, n_rows: int):
    df = spark.range(n_rows).selectExpr("id AS row_id", "id % 5 AS a", "id % 7 AS b")
    return df.selectExpr("*", "int(row_id % 3) AS c", "a * sin(b) + cos(row_id) AS y")


def record_calls(monkeypatch, target, name: str) -> list[tuple[tuple, int]]:
    """Record each call's arguments and the number of active calls on entry, including itself."""
    original = getattr(target, name)
    active_calls = []
    calls = []

    def spy(*args):
        active_calls.append(None)
        calls.append((args, len(active_calls)))
        try:
            return original(*args)
        finally:
            active_calls.pop()

    monkeypatch.setattr(target, name, spy)
    return calls


def test_tuning_fits_one_forest_per_fold_sequentially_and_matches_rmse_of_separate_fits(
    spark, tmp_path, monkeypatch
):
    values = np.random.default_rng(0).random((200, 3)).tolist()
    table = make_catalog(
        [{"u": u, "g": g, "r": r, "redshift": u * g + r} for u, g, r in values]
    )
    catalog_df = spark.createDataFrame(table)
    fit_calls = record_calls(monkeypatch, Forest, "fit")
    release = redshift.tune_forest(
        catalog_df, str(tmp_path), [1, 3], folds=2, settings=SETTINGS
    )
    assert [(args[3].depth, concurrency) for args, concurrency in fit_calls] == [
        (3, 1)
    ] * 3

    folds_df = assign_folds(
        filter_train_rows(redshift.split_and_drop_incomplete(catalog_df)), 2
    )
    for row in release.read("tuning").collect():
        settings = replace(SETTINGS, depth=row.max_depth)
        errors = []
        for fold in range(2):
            model = Forest.fit(
                folds_df.where(f"fold != {fold}"), FEATURES, "redshift", settings
            )
            scored_rows = model.predict(folds_df.where(f"fold = {fold}")).collect()
            errors += [
                scored_row.prediction - scored_row.redshift
                for scored_row in scored_rows
            ]
        assert row.cv_rmse == pytest.approx(
            math.sqrt(np.mean(np.square(errors))), rel=1e-12
        )


def test_truncated_deep_forest_matches_shallow_forest_predictions(spark):
    df = make_nonlinear_rows(spark, 300)
    depths = [2, 0, 4]
    deep_model = Forest.fit(df, ["a", "b", "c"], "y", SETTINGS)
    scored_rows = deep_model.predict_by_depth(df, depths).collect()
    for i, depth in enumerate(depths):
        shallow_model = Forest.fit(
            df, ["a", "b", "c"], "y", replace(SETTINGS, depth=depth)
        )
        expected = dict(
            shallow_model.predict(df).select("row_id", "prediction").collect()
        )
        assert {row.row_id: row.predictions[i] for row in scored_rows} == expected
    with pytest.raises(ValueError, match="between 0 and 4"):
        deep_model.predict_by_depth(df, [5])


def test_trees_train_sequentially_when_only_one_sample_fits_in_memory(
    spark, monkeypatch
):
    assert 0 < cache_memory(spark) < spark._jvm.Runtime.getRuntime().maxMemory()
    monkeypatch.setattr(forest, "cache_memory", lambda _spark: 150_000)
    grow_calls = record_calls(monkeypatch, forest, "_grow")
    Forest.fit(
        make_nonlinear_rows(spark, 1000), ["a", "b"], "y", replace(SETTINGS, trees=3)
    )
    assert [concurrency for _, concurrency in grow_calls] == [1, 1, 1]


@pytest.mark.parametrize(
    ("code", "skims"),
    [("c", True), ("int(row_id < 12)", False), ("int(row_id >= 12)", False)],
)
def test_repartitioning_and_sampled_binning_produce_identical_trees(
    spark, monkeypatch, code, skims
):
    n_rows = 19_000
    columns = ["row_id", "a", f"{code} AS x", f"y + 99 * {code} AS y"]
    df = make_nonlinear_rows(spark, n_rows).selectExpr(*columns)

    def fit_and_dump_trees() -> list[list[str]]:
        model = Forest.fit(df, ["a", "x"], "y", SETTINGS)
        return [tree.toDebugString.splitlines()[1:] for tree in model.trees]

    with monkeypatch.context() as patch:
        patch.setattr(forest, "_BIN_MARGIN", n_rows)
        expected = fit_and_dump_trees()
    monkeypatch.setattr(forest, "FEWEST_TASK_ROWS", 1000)
    monkeypatch.setattr(forest, "MOST_TASK_ROWS", 1000)
    grow_calls = record_calls(monkeypatch, forest, "_grow")
    assert fit_and_dump_trees() == expected and all(
        "feature 1" in tree[1] for tree in expected
    )
    for (train_df, _tree, _weight, max_bins, _settings), _ in grow_calls:
        assert (
            train_df.rdd.getNumPartitions() == 19
            and (max_bins**2 < n_rows / 2) == skims
        )
