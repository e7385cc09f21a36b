"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Spark counts the n-grams of all labelled texts. An n-gram is selected as a feature if its log-count
ratio shows it is clearly more frequent in toxic texts, and is scaled by that ratio. Weights are
constrained to be non-negative, so benign words cannot offset toxic ones.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, shiftrightunsigned, xxhash64

from starsieve.llm import logistic, ragged
from starsieve.llm.batches import (
    arrow_schema,
    rebatch_by_bytes,
    select_id_and_text,
    text_or_empty,
    to_batch,
)
from starsieve.llm.joins import with_join_hint
from starsieve.session import stage
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

THRESHOLD = 0.7

BATCH_BYTES = 2**18
CHARACTERS_PER_STEP = 2**19

# Counts are normalised to a typical text length. The smoothing term prevents one chance n-gram in
# a very short text from getting too much weight.
TYPICAL_CHARACTERS = 2000
SMOOTHING_CHARACTERS = 500

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for feature extraction, feature selection and training.

    The n-grams of lowercased texts are hashed into ``2 ** hash_bits`` buckets. ``smoothing`` is a
    pseudocount added to each bucket, split in proportion to the class sizes. Every bucket with a
    log-count ratio of at least ``min_ratio`` that occurs in at least ``min_toxic_texts`` toxic
    texts becomes a feature.

    Counts use all labelled texts. Only the regression is fitted on a bounded sample: texts are
    sampled by hash, at a rate that yields at most about ``max_sample_values`` non-zero feature
    values.
    """

    shortest: int = 3
    longest: int = 5
    hash_bits: int = 22
    smoothing: float = 4.0
    min_ratio: float = 0.7
    min_toxic_texts: int = 3
    max_sample_values: int = 3_000_000
    penalty: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram ``buckets`` with their log-count ``ratios`` and regression ``weights``."""

    settings: ToxicitySettings
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def featuriser(self) -> Callable[[pa.Array], logistic.SparseRows]:
        """Return a function that maps texts to scaled features. Build it once per task."""
        bucket_to_feature = np.full(2**self.settings.hash_bits, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))

        def featurise(texts: pa.Array) -> logistic.SparseRows:
            row, feature, count = count_ngrams(texts, self.settings, bucket_to_feature)
            length = pc.utf8_length(texts).to_numpy()[row] + SMOOTHING_CHARACTERS
            value = self.ratios[feature] * np.sqrt(count * TYPICAL_CHARACTERS / length)
            return logistic.SparseRows(
                row, feature, value, (len(texts), len(self.buckets))
            )

        return featurise

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score lowest."""

        def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurise = self.featuriser()
            batches = (pa.record_batch({"text": texts}) for texts in arrays)
            for batch in rebatch_by_bytes(batches, BATCH_BYTES):
                margin = featurise(batch["text"]).times(self.weights) + self.bias
                yield pa.array(logistic.sigmoid(margin))

        return arrow_udf(score, "double")(text_or_empty(column))

    def save(self, release: Release) -> None:
        """Write the model to the single-row table ``toxicity_model``."""
        arrays = (arr.tolist() for arr in (self.buckets, self.ratios, self.weights))
        schema = (
            "settings string, buckets array<long>, ratios array<double>, weights array<double>,"
            " bias double"
        )
        row = json.dumps(asdict(self.settings)), *arrays, self.bias
        release.write(
            "toxicity_model", create_small_table(release.spark, [row], schema)
        )

    @classmethod
    def load(cls, release: Release) -> "ToxicityModel":
        """Load a model written by `save`."""
        settings, buckets, ratios, weights, bias = release.read(
            "toxicity_model"
        ).first()
        arrays = np.array(buckets, int), np.array(ratios), np.array(weights)
        saved_settings = json.loads(settings)
        known_settings = {
            name: saved_settings[name] for name in asdict(ToxicitySettings())
        }
        return cls(ToxicitySettings(**known_settings), *arrays, bias)


def count_ngrams(
    texts: pa.Array,
    settings: ToxicitySettings,
    bucket_to_feature: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per text and return (text index, bucket, count) arrays, sorted in that order.

    If given, ``bucket_to_feature`` maps buckets to feature indices. Those mapped to -1 are skipped.
    """
    raw = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
    offsets = ragged.offsets(np.array([len(text) for text in padded]))
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    keys, counts = np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(chars), CHARACTERS_PER_STEP):
        end = start + CHARACTERS_PER_STEP + settings.longest - 1
        text_indices = ragged.parent_indices(np.diff(np.clip(offsets, start, end)))
        chunk_keys = np.concatenate(
            [*_ngram_keys(chars[start:end], text_indices, settings, bucket_to_feature)]
        )
        new_keys, new_counts = np.unique(chunk_keys, return_counts=True)
        if start:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    return keys >> settings.hash_bits, keys & (2**settings.hash_bits - 1), counts


def _ngram_keys(
    chars: np.ndarray,
    text_indices: np.ndarray,
    settings: ToxicitySettings,
    bucket_to_feature: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """Yield packed (text index, bucket) integer keys for the n-grams that start in one chunk."""
    hashes = np.ones(len(chars) + 1, np.uint64)
    for size in range(1, settings.longest + 1):
        hashes = (hashes[:-1] ^ chars[size - 1 :]) * _MULTIPLIER
        if size < settings.shortest:
            continue
        bucket = (hashes[:CHARACTERS_PER_STEP] >> (64 - settings.hash_bits)).view(
            np.int64
        )
        row = text_indices[: len(bucket)]
        is_valid = row == text_indices[size - 1 :][: len(bucket)]
        if bucket_to_feature is not None:
            bucket = bucket_to_feature[bucket]
            is_valid &= bucket >= 0
        yield row[is_valid] << settings.hash_bits | bucket[is_valid]


def _count_texts_per_bucket(
    examples: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Count the clean and toxic texts containing each bucket, pre-aggregating within each task."""
    schema = "bucket long, clean long, toxic long"
    fields = arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2**settings.hash_bits), np.int32)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            row, bucket, _ = count_ngrams(batch["text"], settings)
            label = batch["toxic"].to_numpy()[row]
            np.add.at(totals.ravel(), label << settings.hash_bits | bucket, np.int32(1))
        seen_buckets = np.flatnonzero(totals.any(0))
        yield to_batch([seen_buckets, *totals[:, seen_buckets]], fields)

    agg_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    return (
        examples.mapInArrow(count_partition, schema).groupBy("bucket").agg(*agg_exprs)
    )


def _select_features(
    examples: DataFrame, n_clean: int, n_toxic: int, settings: ToxicitySettings
) -> pa.Table:
    """Collect selected buckets with ``ratio`` and counts. The hash space bounds the result size."""
    prior = settings.smoothing / (n_clean + n_toxic)
    ratio = log((col("toxic") / n_toxic + prior) / (col("clean") / n_clean + prior))
    return (
        _count_texts_per_bucket(examples, settings)
        .withColumn("ratio", ratio)
        .where(col("ratio") >= settings.min_ratio)
        .where(col("toxic") >= settings.min_toxic_texts)
        .toArrow()
        .sort_by("bucket")
    )


def _collect_training_sample(
    examples: DataFrame, model: ToxicityModel, fraction: float
) -> tuple[logistic.SparseRows, np.ndarray]:
    """Collect features and labels for a fraction of the examples, in deterministic hash order."""
    schema = "draw long, toxic long, features array<int>, values array<float>"
    fields = arrow_schema(schema)

    def featurise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        featurise = model.featuriser()
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            features = featurise(batch["text"])
            offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
            lists = [
                pa.ListArray.from_arrays(offsets, arr)
                for arr in (features.column, features.value)
            ]
            yield to_batch([batch["draw"], batch["toxic"], *lists], fields)

    hashed = examples.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", "toxic"), 1)
    )
    sample = hashed.where(col("draw") <= fraction * 2.0**63).mapInArrow(
        featurise_partition, schema
    )
    table = sample.toArrow().sort_by("draw")
    feature_matrix = logistic.SparseRows(
        ragged.parent_indices(pc.list_value_length(table["features"]).to_numpy()),
        pc.list_flatten(table["features"]).to_numpy().astype(np.intp),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(model.buckets)),
    )
    return feature_matrix, table["toxic"].to_numpy()


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the documents joined to ``labels`` on ``doc_id``, where ``toxic`` is 0 or 1.

    Other labels and null ids are ignored. Examples are deduplicated by text and label, so a heavily
    duplicated text cannot dominate. If either class is missing, the model has no features and
    always predicts the smoothed fraction of toxic examples, which is 0.5 if there are no examples.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("long")).where(
        "toxic IN (0, 1)"
    )
    labelled = select_id_and_text(documents).join(
        with_join_hint(valid_labels), "doc_id"
    )
    examples = stage(labelled.select("text", "toxic").distinct(), "examples")
    n_clean, n_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()

    empty = np.zeros(0, int)
    prior_log_odds = math.log((n_toxic + 1) / (n_clean + 1))
    model = ToxicityModel(settings, empty, empty, empty, prior_log_odds)
    if not (n_clean and n_toxic):
        return model

    selected_features = _select_features(examples, n_clean, n_toxic, settings)
    bucket, clean, toxic, ratio = (
        column.to_numpy() for column in selected_features.columns
    )
    model = replace(model, buckets=bucket, ratios=ratio)
    n_values = n_clean + n_toxic + int(clean.sum() + toxic.sum())
    features, targets = _collect_training_sample(
        examples, model, min(settings.max_sample_values / n_values, 1.0)
    )
    weights, bias = logistic.fit_non_negative(
        features, targets, settings.penalty, prior_log_odds
    )
    return replace(model, weights=weights, bias=bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the full text, so duplicate rows and null ids are scored normally and
    other columns are ignored. Null and empty texts get the lowest score. Empty input returns no
    rows.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns, without a shuffle."""
    return documents.where(model.score() < threshold)
