"""Test model evaluation on held-out data and handling of empty or degenerate training sets."""

import hashlib
import itertools
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starsieve.domain import BANDS, COARSE_CLASSES, FEATURES
from starsieve.models import convnet
from starsieve.models.classes import CLASSES
from starsieve.models.components import Projection
from starsieve.models.convnet import ShapeConvnet
from starsieve.models.forest import (
    Forest,
    ForestSettings,
    compute_bin_edges,
    bootstrap_weight,
)
from starsieve.models.svm import ShapeSvm
from starsieve.operators.splitting import (
    assign_folds,
    filter_test_rows,
    filter_train_rows,
)
from starsieve.plans import morphology, redshift
from starsieve.queries import models, sql
from starsieve.session import overridden
from starsieve.sources.tables import read_table, read_tables, create_small_table
from tests.support.compare import assert_rows, connect_duckdb, collect_rows
from tests.support.datasets import make_catalog
from tests.support.slow_pictures import get_unambiguous_classes, readable_pictures

SMALL_FOREST = ForestSettings(trees=3, depth=3)


def split_complete_rows(data_dir: str):
    pdf = (
        connect_duckdb(data_dir).sql(sql.build_statement("catalog_split")).df().dropna()
    )
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def test_forest_scores_every_complete_test_row(answer, data_dir):
    train, test = split_complete_rows(data_dir)
    scored = answer("redshift_forest", data_dir).to_pandas()
    expected = zip(test.row_id, test.redshift) if len(train) else []
    assert sorted(zip(scored.row_id, scored.redshift)) == sorted(expected)
    assert scored.prediction.between(train.redshift.min(), train.redshift.max()).all()
    if len(train) >= 5000:
        assert (
            (scored.prediction - scored.redshift) ** 2
        ).mean() < 0.3 * scored.redshift.var()


def test_feature_importances_rank_class_and_bands_above_position(answer, data_dir):
    train, _ = split_complete_rows(data_dir)
    rows = collect_rows(answer("redshift_forest_importances", data_dir))
    importances = {row["feature"]: row["importance"] for row in rows}
    assert list(importances) == list(FEATURES) and {row["n_train"] for row in rows} == {
        len(train)
    }
    assert min(importances.values()) >= 0 and sum(
        importances.values()
    ) == pytest.approx(min(len(train), 1))
    if len(train) >= 5000:
        position_total = importances["alpha"] + importances["delta"]
        assert (
            importances["class_code"] > position_total
            and sum(importances[band] for band in BANDS) > position_total
        )


def test_comparison_fits_best_band_and_forest_beats_mean_baseline(answer, data_dir):
    train, test = split_complete_rows(data_dir)
    rows = collect_rows(answer("redshift_model_comparison", data_dir))
    assert len(rows) == (test.class_code.nunique() if len(train) else 0)
    for row in rows:
        best_band = max(BANDS, key=lambda band: abs(train[band].corr(train.redshift)))
        class_rows = test[test.class_code == row["class_code"]]
        linear_pred = np.polyval(
            np.polyfit(train[best_band], train.redshift, 1), class_rows[best_band]
        )
        assert (row["best_band"], row["n_test"]) == (best_band, len(class_rows))
        for metric, pred in (
            ("rmse_mean", train.redshift.mean()),
            ("rmse_line", linear_pred),
        ):
            assert row[metric] == pytest.approx(
                np.sqrt(((class_rows.redshift - pred) ** 2).mean())
            )
        assert len(train) < 5000 or row["rmse_forest"] < row["rmse_mean"]


def test_photometric_model_scores_new_records_from_magnitudes(answer, data_dir):
    conn = connect_duckdb(data_dir)
    train = (
        conn.sql(sql.build_statement("catalog_clean"))
        .df()
        .dropna(subset=[*BANDS, "redshift"])
    )
    new_records = (
        conn.sql(sql.build_statement("stream_catalog_clean"))
        .df()
        .dropna(subset=list(BANDS))
    )
    scored = answer("photometric_redshift_scoring", data_dir).to_pandas()
    assert sorted(scored.line_id) == (sorted(new_records.line_id) if len(train) else [])
    assert np.isfinite(scored.prediction).all()
    if len(train) >= 5000:
        baseline_mae = (scored.redshift - train.redshift.mean()).abs().mean()
        assert (scored.redshift - scored.prediction).abs().mean() < 0.75 * baseline_mae


def test_forest_ignores_test_targets_and_reproduces_predictions_after_reload(
    spark, data_folders, tmp_path
):
    catalog_df = read_table(spark, data_folders["sf0.001"], "photometry")
    release = redshift.train_forest(catalog_df, str(tmp_path), SMALL_FOREST)
    expected = collect_rows(release.read("predictions").drop("redshift"))
    assert release.read("metrics").first().n == len(expected)

    is_test_row = col("row_id").isin([row["row_id"] for row in expected])
    modified_df = catalog_df.withColumn(
        "redshift", when(is_test_row, 99.0).otherwise(col("redshift"))
    )
    retrained_release = redshift.train_forest(
        modified_df.repartition(3), str(tmp_path), SMALL_FOREST
    )
    assert_rows(retrained_release.read("predictions").drop("redshift"), expected)

    rescored_df = Forest.load(release).predict(
        redshift.split_and_drop_incomplete(catalog_df).where(is_test_row)
    )
    assert_rows(rescored_df.select("row_id", "prediction"), expected)


def test_tuning_selects_lowest_cv_rmse_and_scores_only_best_model(answer, data_dir):
    train, _ = split_complete_rows(data_dir)
    rows = collect_rows(answer("redshift_forest_tuning", data_dir).sort_by("max_depth"))
    assert [row["max_depth"] for row in rows] == ([4, 8, 12] if len(train) >= 3 else [])
    for row in rows:
        assert row["n_train"] == len(train)
        assert row["chosen"] == (
            row is min(rows, key=lambda candidate: candidate["cv_rmse"])
        )
        assert (row["test_r2"] is not None) == row["chosen"]
        if len(train) >= 5000 and row["chosen"]:
            assert (
                row["test_r2"] > 0.7
                and row["cv_rmse"] ** 2 < 0.3 * train.redshift.var()
            )


def test_tuning_uses_out_of_fold_predictions_and_saves_settings(spark, tmp_path):
    table = make_catalog([{"redshift": float(2**exponent)} for exponent in range(4)])
    catalog_df = spark.createDataFrame(table)
    settings = ForestSettings(trees=3)
    release = redshift.tune_forest(
        catalog_df, str(tmp_path), [2, 1], seed=5, settings=settings
    )
    shallow, deep = release.read("tuning").orderBy("max_depth").collect()
    assert shallow.chosen and not deep.chosen and shallow.cv_rmse == deep.cv_rmse
    assert Forest.load(release).settings == replace(settings, depth=1, seed=5)

    # Two rows are too few to split, so each tree predicts their bootstrap-weighted mean.
    weight_cols = [bootstrap_weight("row_id", tree, seed=5) for tree in range(3)]
    train_df = filter_train_rows(redshift.split_and_drop_incomplete(catalog_df)).select(
        "redshift", *weight_cols
    )
    rows, errors = np.array(train_df.collect()), []
    for holdout_index in range(3):
        targets, *tree_weights = np.delete(rows, holdout_index, axis=0).T
        means = [
            np.average(targets, weights=w if w.any() else None) for w in tree_weights
        ]
        errors.append(np.mean(means) - rows[holdout_index, 0])
    assert shallow.cv_rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


def test_forest_is_independent_of_partitioning(spark, data_folders):
    split_df = redshift.split_and_drop_incomplete(
        read_table(spark, data_folders["sf0.01"], "photometry")
    )
    train_df = filter_train_rows(split_df)
    settings = ForestSettings(trees=2)

    def fit_and_predict(df) -> dict[int, float]:
        scored_df = Forest.fit(df, FEATURES, "redshift", settings).predict(
            filter_test_rows(split_df)
        )
        return dict(scored_df.select("row_id", "prediction").collect())

    expected = fit_and_predict(train_df.repartition(3, "u"))
    assert (
        len(set(expected.values())) > 300
        and fit_and_predict(train_df.repartition(64, "row_id")) == expected
    )


def test_bootstrap_weights_are_independent_poisson_draws(spark):
    weight_cols = (
        bootstrap_weight("id", tree, 42).alias(str(tree)) for tree in range(3)
    )
    samples = spark.range(100_000).select(*weight_cols).toArrow().to_pandas().to_numpy()
    np.testing.assert_allclose(samples.mean(0), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(samples.T), np.eye(3), atol=0.03)
    np.testing.assert_allclose((samples == 0).mean(0), math.exp(-1), atol=0.01)


def test_bin_edges_are_equal_frequency_and_separate_rare_and_dominant_values():
    assert compute_bin_edges(np.arange(100.0), 4) == [24.5, 49.5, 74.5]
    assert compute_bin_edges(np.array([0.0] * 999 + [1, 2]), 4) == [0.5, 1.5]
    assert compute_bin_edges(np.array([0.0] * 900 + [*range(1, 101)]), 4) == [0.5]
    assert compute_bin_edges(np.ones(5), 4) == []


@pytest.mark.parametrize(("rows", "folds"), [(3, 3), (1000, 3), (11, 4)])
def test_fold_sizes_differ_by_at_most_one_row(spark, rows, folds):
    sizes = Counter(
        row.fold for row in assign_folds(spark.range(rows), folds, "id").collect()
    )
    assert (
        set(sizes) == set(range(folds))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


@pytest.mark.parametrize(("rows", "feature"), [(1, "id"), (40, "id"), (40, "5")])
def test_forest_predicts_constant_target_with_zero_importance(spark, rows, feature):
    train_df = spark.range(rows).selectExpr(
        "id AS row_id", f"{feature} AS x", "0.1D AS y"
    )
    forest = Forest.fit(train_df, ["x"], "y", SMALL_FOREST)
    assert {row.prediction for row in forest.predict(train_df).collect()} == {0.1}
    assert forest.importances(spark).first().importance == 0


def test_principal_components_are_covariance_eigenvectors(answer, data_dir):
    features_by_asset = {
        asset_id: image.features()
        for asset_id, image in readable_pictures(data_dir).items()
        if image.channels == 3 and image.window()["status"] == "ok"
    }
    rows = collect_rows(
        answer("crop_principal_components", data_dir).sort_by("component")
    )
    scores = dict(
        row.values() for row in collect_rows(answer("crop_component_scores", data_dir))
    )
    assert set(scores) == set(features_by_asset)
    if len(features_by_asset) < 2:
        assert rows == [] and not any(scores.values())
        return
    covariance = np.cov(list(features_by_asset.values()), rowvar=False)
    variances = np.linalg.eigvalsh(covariance)[::-1][:16]
    loadings = np.array([row["loadings"] for row in rows])
    assert [row["component"] for row in rows] == list(range(1, 17))
    assert [row["variance"] for row in rows] == pytest.approx(variances)
    assert [row["share"] for row in rows] == pytest.approx(
        variances / covariance.trace()
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(16), atol=1e-9)
    np.testing.assert_allclose(
        loadings @ covariance, variances[:, None] * loadings, atol=1e-9
    )
    np.testing.assert_allclose(np.mean(list(scores.values()), axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(
        np.var(list(scores.values()), axis=0, ddof=1), variances, atol=1e-9
    )


def test_pca_variances_are_correct_with_fewer_samples_than_dimensions(spark):
    vectors = np.random.default_rng(0).random((143, 100)).repeat(3, axis=1) + 1e6
    df = spark.createDataFrame(pa.table({"x": vectors.tolist()})).repartition(3)
    projection = Projection.fit(df, "x")
    expected = np.linalg.eigvalsh(np.cov(vectors.T))[::-1][:16]
    assert projection.variances == pytest.approx(expected)
    assert (vectors @ projection.loadings.T).var(0, ddof=1) == pytest.approx(expected)


def split_image_labels(data_dir: str) -> tuple[dict[int, str], dict[int, str]]:
    classes = get_unambiguous_classes(data_dir)
    asset_ids = sorted(
        set(classes) & set(readable_pictures(data_dir)),
        key=lambda asset_id: hashlib.md5(f"42:{asset_id}".encode()).digest(),
    )
    n_test = math.ceil(len(asset_ids) / 5)
    return {a: classes[a] for a in asset_ids[n_test:]}, {
        a: classes[a] for a in asset_ids[:n_test]
    }


def galaxy_macro_recall(rows: list[dict]) -> float:
    def recall(label: str) -> float:
        class_rows = [row for row in rows if row["coarse_class"] == label]
        return np.mean([row["predicted_class"] == label for row in class_rows])

    return (recall("smooth") + recall("features_or_disk")) / 2


def test_svm_classifies_every_test_image_and_metrics_match_predictions(
    answer, data_dir
):
    train_labels, test_labels = split_image_labels(data_dir)
    rows = collect_rows(answer("morphology_svm", data_dir))
    assert {row["asset_id"]: row["coarse_class"] for row in rows} == test_labels
    assert {row["predicted_class"] for row in rows} <= (
        set(train_labels.values()) or {None}
    )
    assert len(train_labels) <= 150 or galaxy_macro_recall(rows) >= 0.7

    train_counts = Counter(train_labels.values())
    test_counts = Counter(test_labels.values())
    pred_counts = Counter(row["predicted_class"] for row in rows)
    correct_counts = Counter(
        r["coarse_class"] for r in rows if r["coarse_class"] == r["predicted_class"]
    )
    expected = [
        {
            "coarse_class": label,
            "n_train": train_counts[label],
            "n_test": test_counts[label],
            "n_predicted": pred_counts[label],
            "n_correct": correct_counts[label],
            "precision": (
                correct_counts[label] / pred_counts[label]
                if pred_counts[label]
                else None
            ),
            "recall": (
                correct_counts[label] / test_counts[label]
                if test_counts[label]
                else None
            ),
        }
        for label in CLASSES
    ]
    assert_rows(answer("morphology_svm_metrics", data_dir), expected)


def test_convnet_returns_probabilities_for_every_test_image(answer, data_dir):
    _, test_labels = split_image_labels(data_dir)
    rows = collect_rows(answer("morphology_convnet", data_dir))
    assert {row["asset_id"]: row["coarse_class"] for row in rows} == test_labels
    for row in rows:
        probabilities = [row[f"p_{label}"] for label in CLASSES]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-12
        )
        assert row["predicted_class"] == CLASSES[np.argmax(probabilities)]


def test_confusion_matrix_matches_predictions_of_both_classifiers(answer, data_dir):
    test_counts = Counter(split_image_labels(data_dir)[1].values())
    expected = []
    for model, actual, predicted in itertools.product(
        ["svm", "convnet"], CLASSES, CLASSES
    ):
        rows = collect_rows(answer(f"morphology_{model}", data_dir))
        n = sum(
            (row["coarse_class"], row["predicted_class"]) == (actual, predicted)
            for row in rows
        )
        expected.append(
            {
                "model": model,
                "coarse_class": actual,
                "predicted_class": predicted,
                "n": n,
            }
            | {
                "n_test": test_counts[actual],
                "share": n / test_counts[actual] if test_counts[actual] else None,
            }
        )
    assert_rows(answer("morphology_confusion", data_dir), expected)


@pytest.mark.parametrize(
    ("model", "kind"), [("svm", ShapeSvm), ("convnet", ShapeConvnet)]
)
def test_predictions_ignore_test_labels(
    spark, answer, data_folders, tmp_path, model, kind
):
    data_dir = data_folders["sf0.01"]
    train_labels, test_labels = split_image_labels(data_dir)
    class_codes = {label: code for code, label in COARSE_CLASSES.items()}
    labels = {
        asset_id: class_codes[label] for asset_id, label in train_labels.items()
    } | dict.fromkeys(test_labels, "A")
    relabelled_df = spark.createDataFrame(
        pa.table({"dr7objid": [*labels], "gz2_class": labels.values()})
    )
    asset_map_df = relabelled_df.selectExpr("dr7objid AS objid", "dr7objid AS asset_id")
    images_df = read_table(spark, data_dir, "galaxy_images")
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        release = morphology.train_shape_classifier(
            kind, images_df, asset_map_df, relabelled_df, str(tmp_path)
        )
    expected = answer(f"morphology_{model}", data_dir).drop_columns("coarse_class")
    assert_rows(
        release.read("predictions").drop("coarse_class"), collect_rows(expected)
    )


def test_convnet_weights_ignore_test_labels_and_predictions_ignore_batching(
    spark, data_folders, tmp_path
):
    data_dir = data_folders["sf0.001"]
    images_df, asset_map_df, labels_df = read_tables(
        spark, data_dir, "galaxy_images", "asset_map", "morphology"
    )
    train_labels, test_labels = split_image_labels(data_dir)
    class_codes = {label: code for code, label in COARSE_CLASSES.items()}
    rows = [
        (asset_id, class_codes[label]) for asset_id, label in train_labels.items()
    ] + [(a, "A") for a in test_labels]
    relabelled_df = create_small_table(spark, rows, "dr7objid long, gz2_class string")
    identity_map_df = relabelled_df.selectExpr(
        "dr7objid AS objid", "dr7objid AS asset_id"
    )
    model, relabelled_model = (
        ShapeConvnet.load(
            morphology.train_shape_classifier(ShapeConvnet, *tables, str(tmp_path))
        )
        for tables in [
            (images_df, asset_map_df, labels_df),
            (images_df, identity_map_df, relabelled_df),
        ]
    )
    assert model.weights.tobytes() == relabelled_model.weights.tobytes()

    thumbnails = np.random.default_rng(0).integers(
        0, 99, (70, convnet.IMAGE_SIZE**2 * 3), np.uint8
    )
    thumbnails_df = create_small_table(
        spark, enumerate(map(bytes, thumbnails)), "asset_id long, thumbnail binary"
    )
    expected = collect_rows(model.predict(thumbnails_df))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(model.predict(thumbnails_df.repartition(5)), expected)


@pytest.mark.parametrize("size", [1, 50, 128, 1000])
def test_shard_batches_sample_every_image_equally_often(size):
    settings = convnet.TrainingSettings(passes=3)
    batches = convnet.make_shard_batches(size, settings, np.random.default_rng(0))
    assert np.bincount(np.concatenate(batches)).tolist() == [3] * size
    assert max(map(len, batches)) <= settings.batch_rows


def test_proposed_labels_cover_images_without_an_unambiguous_class(spark, data_folders):
    data_dir = data_folders["awkward"]
    proposed_ids = [
        row["asset_id"]
        for row in collect_rows(models.unlabelled_image_classes(spark, data_dir))
    ]
    assert sorted(proposed_ids) == sorted(
        set(readable_pictures(data_dir)) - set(get_unambiguous_classes(data_dir))
    )


@pytest.mark.parametrize("kind", [ShapeSvm, ShapeConvnet])
def test_classifiers_generalise_and_match_after_reload(
    spark, data_folders, tmp_path, kind
):
    tables = read_tables(
        spark, data_folders["sf0.1"], "galaxy_images", "asset_map", "morphology"
    )
    release = morphology.train_shape_classifier(kind, *tables, str(tmp_path))
    predictions_df = release.read("predictions")
    assert galaxy_macro_recall(collect_rows(predictions_df)) >= 0.85
    classified_df = morphology.classify_images(kind, tables[0], str(tmp_path))
    columns = ["asset_id", "predicted_class"]
    assert set(predictions_df.select(columns).collect()) < set(
        classified_df.select(columns).collect()
    )

    test_labels_df = predictions_df.select("asset_id", "coarse_class")
    filtered_map_df = tables[1].join(test_labels_df, "asset_id", "left_anti")
    proposed_df = morphology.propose_labels(
        kind, tables[0], filtered_map_df, tables[2], str(tmp_path)
    )
    matched_rows = collect_rows(proposed_df.join(test_labels_df, "asset_id"))
    assert (
        len(matched_rows) == test_labels_df.count()
        and galaxy_macro_recall(matched_rows) >= 0.85
    )


@pytest.mark.parametrize(
    "classes", [["smooth"] * 3, ["smooth", "smooth", "star_or_artifact"]]
)
def test_svm_trained_on_blank_images_predicts_majority_class(spark, classes):
    blank = bytes(ShapeSvm.THUMBNAIL_SIZE**2 * 3)
    columns = {"asset_id": [1, 2, 3], "thumbnail": [blank] * 3, "coarse_class": classes}
    train_df = spark.createDataFrame(pa.table(columns))
    scored_df = ShapeSvm.fit(train_df).predict(train_df)
    assert {row.predicted_class for row in scored_df.collect()} == {"smooth"}


def test_convnet_gradient_matches_finite_differences():
    rng = np.random.default_rng(8)
    weights = rng.normal(0, 0.1, len(convnet.initialize_weights(0)))
    images = rng.integers(
        0, 256, (4, convnet.IMAGE_SIZE, convnet.IMAGE_SIZE, 3), np.uint8
    )
    labels = np.array([0, 1, 2, 1])
    sample_weights = np.array([1.0, 0.5, 3.0, 0.5])

    def loss(params: np.ndarray) -> float:
        return -np.mean(
            sample_weights
            * np.log(convnet.forward(params, images)[0][range(4), labels])
        )

    gradient = convnet.compute_gradient(weights, images, labels, sample_weights)
    for step in rng.normal(0, 1e-7, (5, len(weights))):
        central_diff = (loss(weights + step) - loss(weights - step)) / 2
        assert central_diff == pytest.approx(gradient @ step, 1e-4)
