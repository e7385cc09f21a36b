"""A small convolutional shape classifier, trained with federated averaging.

The training rows are hash-partitioned into small shards. In each epoch, every shard is trained
independently from the current weights, and Spark averages the results (McMahan et al., 2017).
Images stay local to their task, and the result does not depend on how shards are assigned to tasks.
"""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from starsieve.domain import SEED
from starsieve.functions.arrays import from_binary, to_lists
from starsieve.functions.categories import encode_category
from starsieve.functions.sql import text
from starsieve.models.classes import CLASSES, count_rows_by_class, compute_class_weights
from starsieve.session import cached
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

IMAGE_SIZE = 24

# Kernel size, stride, input and output channels. The last layer is average-pooled into logits.
LAYERS = ((4, 2, 3, 16), (3, 2, 16, 24), (3, 1, 24, 24), (1, 1, 24, len(CLASSES)))

PREDICTION_BATCH_SIZE = 32

# Weights are quantized to multiples of this, so their average is independent of summation order.
WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each image is used ``epochs * passes`` times, at any dataset size.

    Each epoch makes ``passes`` passes over every shard of about ``rows_per_shard`` images.
    """

    epochs: int = 6
    passes: int = 6
    rows_per_shard: int = 128
    batch_rows: int = 16
    learning_rate: float = 0.008
    seed: int = SEED


DEFAULT_SETTINGS = TrainingSettings()


def _unflatten_weights(weights: np.ndarray) -> list[np.ndarray]:
    """View the flat weights as one matrix per layer, whose last row is the bias."""
    sizes = [(kernel * kernel * n_in + 1) * n_out for kernel, _, n_in, n_out in LAYERS]
    parts = np.split(weights, np.cumsum(sizes)[:-1])
    return [part.reshape(-1, layer[-1]) for part, layer in zip(parts, LAYERS)]


def initialize_weights(seed: int) -> np.ndarray:
    """He-initialize the hidden layers. Zero the last layer, so all classes start equally likely."""
    rng = np.random.default_rng(seed)
    shapes = [(kernel * kernel * n_in + 1, n_out) for kernel, _, n_in, n_out in LAYERS]
    parts = [
        rng.normal(0, math.sqrt(2 / n_rows), n_rows * n_cols)
        for n_rows, n_cols in shapes
    ]
    return np.concatenate([*parts[:-1], np.zeros_like(parts[-1])]).astype(np.float32)


def forward(weights: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, list]:
    """Return class probabilities, and each layer's input and im2col patches for backpropagation."""
    activations = np.sqrt(images.astype(weights.dtype)) / 4 - 1.5
    cache = []
    for (kernel, stride, _, _), matrix in zip(LAYERS, _unflatten_weights(weights)):
        activations = np.maximum(activations, 0) if cache else activations
        windows = sliding_window_view(activations, (kernel, kernel), (1, 2))[
            :, ::stride, ::stride
        ]
        patches = np.moveaxis(windows, 3, 5).reshape(-1, len(matrix) - 1)
        cache.append((activations, patches))
        activations = (patches @ matrix[:-1] + matrix[-1]).reshape(
            *windows.shape[:3], -1
        )
    logits = activations.mean((1, 2), dtype=float)
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True), cache


def compute_gradient(
    weights: np.ndarray,
    images: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the mean weighted cross-entropy with respect to the weights."""
    probabilities, cache = forward(weights, images)
    grad_logits = (probabilities - np.eye(len(CLASSES))[labels]) * sample_weights[
        :, None
    ]
    n_outputs = len(cache[-1][1])
    grad = (
        (grad_logits / n_outputs)
        .astype(weights.dtype)
        .repeat(n_outputs // len(labels), axis=0)
    )
    layer_grads = []
    for index, matrix in reversed(list(enumerate(_unflatten_weights(weights)))):
        (kernel, stride, n_in, _), (activations, patches) = LAYERS[index], cache[index]
        layer_grads.append(np.vstack([patches.T @ grad, grad.sum(0)]).ravel())
        if index:
            out_size = (activations.shape[1] - kernel) // stride + 1
            grad_patches = (grad @ matrix[:-1].T).reshape(
                -1, out_size, out_size, kernel, kernel, n_in
            )
            grad_input = np.zeros_like(activations)
            for y, x in np.ndindex(kernel, kernel):
                grad_input[:, y::stride, x::stride][
                    :, :out_size, :out_size
                ] += grad_patches[:, :, :, y, x]
            grad = (grad_input * (activations > 0)).reshape(-1, n_in)
    return np.concatenate(layer_grads[::-1])


def _decode_thumbnails(thumbnails: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(thumbnails).reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 3)


def make_shard_batches(
    n_rows: int, settings: TrainingSettings, rng: np.random.Generator
) -> list:
    """Return the row indices of one epoch's mini-batches, covering every row once per pass."""
    indices = np.concatenate([rng.permutation(n_rows) for _ in range(settings.passes)])
    return np.array_split(indices, math.ceil(len(indices) / settings.batch_rows))


def _train_shard(
    shard: pa.Table, initial_weights: np.ndarray, epoch: int, settings: TrainingSettings
) -> np.ndarray:
    """Run Adam on one shard, with a learning rate that decays linearly by epoch."""
    shard = shard.sort_by("asset_id")
    images = _decode_thumbnails(shard["thumbnail"])
    labels = shard["label"].to_numpy()
    sample_weights = shard["weight"].to_numpy()
    rng = np.random.default_rng([settings.seed, epoch, shard["shard"][0].as_py()])
    learning_rate = settings.learning_rate * (1 - epoch / settings.epochs)
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step, indices in enumerate(make_shard_batches(len(shard), settings, rng), 1):
        # Galaxy orientation is arbitrary, so augment with random rotations and flips.
        augmented = np.rot90(images[indices], rng.integers(4), (1, 2))[
            :, :: rng.choice([1, -1])
        ]
        grad = compute_gradient(
            weights, augmented, labels[indices], sample_weights[indices]
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        weights -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-7)
        )
    return weights


def _train_epoch(
    examples: DataFrame,
    initial_weights: np.ndarray,
    epoch: int,
    settings: TrainingSettings,
) -> np.ndarray:
    """Train every shard from the same weights and average the results, weighted by shard size."""

    def train_and_quantize(shard: pa.Table) -> pa.Table:
        quantized = np.rint(
            _train_shard(shard, initial_weights, epoch, settings) / WEIGHT_UNIT
        ).astype(np.int64)
        sizes = np.full(len(quantized), len(shard))
        return pa.table(
            {"position": np.arange(len(quantized)), "units": quantized, "n": sizes}
        )

    shard_weights = examples.groupBy("shard").applyInArrow(
        train_and_quantize, "position long, units long, n long"
    )
    weighted_avg = (
        expr("double(sum(CAST(units * n AS decimal(20, 0)))) / sum(n)") * WEIGHT_UNIT
    )
    return _collect_weights(
        shard_weights.groupBy("position").agg(weighted_avg.alias("weight"))
    )


def _collect_weights(weights_df: DataFrame) -> np.ndarray:
    """Collect one row per weight to the driver; the row count is fixed by the architecture."""
    return (
        weights_df.toArrow().sort_by("position")["weight"].to_numpy().astype(np.float32)
    )


@dataclass(frozen=True)
class ShapeConvnet:
    """A convolutional network that predicts coarse class probabilities from a ``thumbnail``."""

    THUMBNAIL_SIZE: ClassVar[int] = IMAGE_SIZE

    weights: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
    ) -> "ShapeConvnet":
        """Fit on a DataFrame with ``asset_id``, ``thumbnail`` and ``coarse_class`` columns."""
        weights = initialize_weights(settings.seed)
        class_counts = count_rows_by_class(train_df)
        if not class_counts:
            return cls(weights)

        n_shards = math.ceil(sum(class_counts.values()) / settings.rows_per_shard)
        class_indices = {name: CLASSES.index(name) for name in class_counts}
        examples = train_df.select(
            "asset_id",
            "thumbnail",
            pmod(xxhash64("asset_id"), lit(n_shards)).alias("shard"),
            encode_category("coarse_class", class_indices).alias("label"),
            encode_category("coarse_class", compute_class_weights(class_counts)).alias(
                "weight"
            ),
        )
        # An explicit count stops AQE from coalescing partitions that are small but slow to process.
        n_partitions = min(
            n_shards,
            int(train_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        with cached(examples.dropna().repartition(n_partitions, "shard")) as examples:
            for epoch in range(settings.epochs):
                weights = _train_epoch(examples, weights, epoch, settings)
        return cls(weights)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``thumbnail`` with ``predicted_class`` and a ``p_<class>`` column per class."""
        # In single precision, matmul rounding would depend on the other images in the batch.
        weights = self.weights.astype(float)

        def classify(batch: pa.Array) -> pa.Array:
            chunks = np.array_split(
                _decode_thumbnails(batch), math.ceil(len(batch) / PREDICTION_BATCH_SIZE)
            )
            return to_lists(
                np.concatenate([forward(weights, chunk)[0] for chunk in chunks])
            )

        class_literals = ", ".join(map(text, CLASSES))
        return (
            df.withColumn("_p", arrow_udf(classify, "array<double>")("thumbnail"))
            .selectExpr(
                "*",
                f"elt(int(array_position(_p, array_max(_p))), {class_literals}) AS predicted_class",
                *(f"_p[{index}] AS p_{name}" for index, name in enumerate(CLASSES)),
            )
            .drop("thumbnail", "_p")
        )

    def save(self, release: Release) -> None:
        """Write the weights to the ``network`` table."""
        rows = enumerate(self.weights.tolist())
        release.write(
            "network",
            create_small_table(release.spark, rows, "position bigint, weight float"),
        )

    @classmethod
    def load(cls, release: Release) -> "ShapeConvnet":
        """Load a model written by `save`."""
        return cls(_collect_weights(release.read("network")))
