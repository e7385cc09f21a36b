"""Queries that train redshift and galaxy morphology models and evaluate them on held-out data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsieve.domain import BANDS, FEATURES, TARGET
from starsieve.models.convnet import ShapeConvnet
from starsieve.models.forest import Forest
from starsieve.models.linear import evaluate_univariate_regressions
from starsieve.models.svm import ShapeSvm
from starsieve.operators.splitting import filter_train_rows
from starsieve.plans import morphology, redshift
from starsieve.plans.catalog import split_catalog
from starsieve.session import run_concurrently, make_scratch_path
from starsieve.sources.releases import Release
from starsieve.sources.tables import read_table, read_tables


def band_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate linear regression of redshift on each band and return its test error."""
    split_df = split_catalog(read_table(spark, data_dir, "photometry"))
    return evaluate_univariate_regressions(split_df, BANDS, TARGET).withColumnRenamed(
        "column_name", "band"
    )


def redshift_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, and return predictions for all complete test rows."""
    catalog = read_table(spark, data_dir, "photometry")
    return redshift.train_forest(catalog, make_scratch_path(spark, "forest")).read(
        "predictions"
    )


def redshift_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest depth by cross-validation, save the best model and return its test score."""
    catalog = read_table(spark, data_dir, "photometry")
    return redshift.tune_forest(catalog, make_scratch_path(spark, "tuned")).read(
        "tuning"
    )


def redshift_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the redshift random forest."""
    train_df = filter_train_rows(
        redshift.split_and_drop_incomplete(read_table(spark, data_dir, "photometry"))
    )
    return Forest.fit(train_df, FEATURES, TARGET).importances(spark)


def redshift_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a constant baseline, the best linear fit and the forest per class on one test set."""
    return redshift.compare_models(read_table(spark, data_dir, "photometry"))


def photometric_redshift_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a redshift model on magnitudes only, then load it to score new records."""
    catalog, lines = read_tables(spark, data_dir, "photometry", "catalog_lines")
    model_path = make_scratch_path(spark, "photometric")
    redshift.train_photometric_model(catalog, model_path)
    return redshift.score_delivery(lines, model_path).select(
        "line_id", TARGET, "prediction"
    )


def crop_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the principal components of the crops with their explained variance."""
    images = read_table(spark, data_dir, "galaxy_images")
    release = morphology.publish_crop_components(
        images, make_scratch_path(spark, "components")
    )
    return release.read("components")


def crop_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the crops' principal components, then load them to compute PCA scores per image."""
    images = read_table(spark, data_dir, "galaxy_images")
    model_path = make_scratch_path(spark, "components")
    morphology.publish_crop_components(images, model_path)
    return morphology.project_crops(images, model_path)


def _train(
    kind: morphology.Classifier, spark: SparkSession, data_dir: str, output: str
) -> Release:
    tables = read_tables(spark, data_dir, "galaxy_images", "asset_map", "morphology")
    return morphology.train_shape_classifier(kind, *tables, output)


def morphology_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the SVM morphology classifier, and return predictions for held-out images."""
    return _train(ShapeSvm, spark, data_dir, make_scratch_path(spark, "svm")).read(
        "predictions"
    )


def morphology_svm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision and recall for the SVM morphology classifier."""
    return _train(ShapeSvm, spark, data_dir, make_scratch_path(spark, "svm")).read(
        "metrics"
    )


def morphology_convnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the convnet, and return class probabilities for held-out images."""
    return _train(
        ShapeConvnet, spark, data_dir, make_scratch_path(spark, "convnet")
    ).read("predictions")


def morphology_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices on held-out images for both morphology classifiers."""

    def train_and_evaluate(model_name: str, kind: morphology.Classifier) -> DataFrame:
        release = _train(kind, spark, data_dir, make_scratch_path(spark, model_name))
        return release.read("confusion").select(lit(model_name).alias("model"), "*")

    jobs = [
        partial(train_and_evaluate, "svm", ShapeSvm),
        partial(train_and_evaluate, "convnet", ShapeConvnet),
    ]
    svm_confusion, convnet_confusion = run_concurrently(spark, jobs)
    return svm_confusion.union(convnet_confusion)


def unlabelled_image_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the convnet, then classify images with missing or conflicting labels."""
    model_path = make_scratch_path(spark, "convnet")
    _train(ShapeConvnet, spark, data_dir, model_path)
    tables = read_tables(spark, data_dir, "galaxy_images", "asset_map", "morphology")
    return morphology.propose_labels(ShapeConvnet, *tables, model_path)
