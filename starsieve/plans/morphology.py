"""Jobs for principal component analysis and morphology classification of galaxy images."""

from pyspark.sql import DataFrame

from starsieve.domain import SEED, TEST_SIZE
from starsieve.models.classes import CLASSES
from starsieve.models.components import N_COMPONENTS, Projection
from starsieve.models.convnet import ShapeConvnet
from starsieve.models.metrics import class_metrics, confusion_matrix
from starsieve.models.svm import ShapeSvm
from starsieve.operators.joins import join_with_salted_nulls
from starsieve.operators.labels import asset_classes
from starsieve.operators.pictures import filter_rgb
from starsieve.operators.segmentation import crop_feature_vectors, make_thumbnails
from starsieve.operators.splitting import (
    assign_split,
    filter_test_rows,
    filter_train_rows,
)
from starsieve.session import stage
from starsieve.sources.releases import Release, get_latest_release, publish

Classifier = type[ShapeSvm] | type[ShapeConvnet]


def publish_crop_components(
    images: DataFrame, output: str, n_components: int = N_COMPONENTS
) -> Release:
    """Publish the principal ``components`` and the ``mean_vector`` of the colour crops."""
    projection = Projection.fit(
        crop_feature_vectors(filter_rgb(images)), "features", n_components
    )
    with publish(images.sparkSession, output) as release:
        release.write_all(**projection.tables(images.sparkSession))
    return release


def project_crops(images: DataFrame, model_path: str) -> DataFrame:
    """Compute each colour image's PCA ``scores`` using the components stored at ``model_path``."""
    projection = Projection.load(get_latest_release(images.sparkSession, model_path))
    vectors = crop_feature_vectors(filter_rgb(images))
    return vectors.withColumn("scores", projection.scores("features")).drop("features")


def train_shape_classifier(
    classifier_cls: Classifier,
    images: DataFrame,
    asset_map: DataFrame,
    morphology: DataFrame,
    output: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> Release:
    """Train and publish a classifier with test-set ``predictions``, ``metrics`` and ``confusion``.

    Images are downscaled to thumbnails before the label join, and are segmented only once.
    """
    classes = asset_classes(asset_map, morphology)
    examples = stage(
        make_thumbnails(images, classifier_cls.THUMBNAIL_SIZE).join(
            classes, "asset_id"
        ),
        "examples",
    )
    split = assign_split(examples, "asset_id", test_size, seed)
    classifier = classifier_cls.fit(filter_train_rows(split))
    test_rows = filter_test_rows(split).drop("split")
    with publish(images.sparkSession, output) as release:
        classifier.save(release)
        predictions = release.write("predictions", classifier.predict(test_rows))
        release.write_all(
            metrics=class_metrics(filter_train_rows(split), predictions, CLASSES),
            confusion=confusion_matrix(predictions, CLASSES),
        )
    return release


def classify_images(
    classifier_cls: Classifier, images: DataFrame, model_path: str
) -> DataFrame:
    """Assign each readable image a ``predicted_class`` using the model stored at ``model_path``."""
    classifier = classifier_cls.load(
        get_latest_release(images.sparkSession, model_path)
    )
    return classifier.predict(make_thumbnails(images, classifier_cls.THUMBNAIL_SIZE))


def propose_labels(
    classifier_cls: Classifier,
    images: DataFrame,
    asset_map: DataFrame,
    morphology: DataFrame,
    model_path: str,
) -> DataFrame:
    """Classify the images whose labels are missing or conflicting.

    All images are classified and the labelled ones are then removed with an anti join, which is
    cheaper than shuffling pixel data to filter them out first.
    """
    predictions = classify_images(classifier_cls, images, model_path)
    classes = asset_classes(asset_map, morphology)
    return join_with_salted_nulls(predictions, classes, "asset_id", "left_anti")
