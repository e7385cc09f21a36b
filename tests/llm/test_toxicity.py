import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starsieve.llm import logistic, queries, toxicity
from starsieve.llm.toxicity import (
    ToxicitySettings,
    count_ngrams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from starsieve.sources.releases import publish
from starsieve.sources.tables import read_table, create_small_table
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_columns,
    collect_tuples,
)

# Synthetic insults used as toxic tokens.
INSULTS = ("grobnix", "SCHMURX", "yöxtwerp")


def insert_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(20 + seed % 90, seed) for seed in range(400)]
    rows = [
        (i, text if i % 5 else insert_insults(text, i)) for i, text in enumerate(texts)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(400)]
    label_rows += [(9001, 0), (9004, None), (None, 1), (1, 7)]
    return documents(spark, rows + make_edge_case_rows()[:-1]), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


@pytest.mark.parametrize("step", [7, 2**19])
def test_character_ngrams_do_not_cross_text_boundaries(step, monkeypatch):
    monkeypatch.setattr(toxicity, "CHARACTERS_PER_STEP", step)
    texts = ["Banana bandana ÉÉÉÉéé", "", "a", "😀😀😀😀😀😀"]
    row_indices, _, counts = count_ngrams(pa.array(texts), ToxicitySettings())
    for index, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[row_indices == index]) == sorted(ngrams.values())


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 8)) * (rng.random((300, 8)) < 0.4)
    targets = rng.random(300) < logistic.sigmoid(matrix @ [6, 3, 0, 0, -4, 0, 1, 0] - 1)
    rows = logistic.SparseRows(*matrix.nonzero(), matrix[matrix > 0], matrix.shape)
    weights, bias = logistic.fit_non_negative(rows, targets, 0.1)
    errors = logistic.sigmoid(matrix @ weights + bias) - targets
    gradient = errors @ matrix + 0.1 * (1 + weights)
    assert weights[4] == 0 and abs(errors.sum()) < 0.1
    assert np.abs(gradient[weights > 0]).max() < 0.1 and gradient.min() > -0.1


def test_features_are_scaled_by_log_count_ratio_of_distinct_texts(spark):
    rows = [(i, f"xyz {i}") for i in range(3)] + [(i, f"abc {i}") for i in range(3, 10)]
    rows += [(i, "abc 3") for i in range(10, 50)]
    labels_df = labels(spark, [(i, int(i < 3)) for i in range(50)])
    ratios = train_toxicity(documents(spark, rows), labels_df).ratios
    assert ratios == pytest.approx([np.log((3 / 3 + 0.4) / (0 / 7 + 0.4))] * 6)


def reference_buckets(text: str | None) -> Counter:
    padded = f" {(text or '').lower()} "
    buckets = Counter()
    for start in range(len(padded)):
        hash_value = 1
        for size, character in enumerate(padded[start : start + 5], 1):
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            buckets[hash_value >> 42] += size >= 3
    return +buckets


def test_scores_match_reference_ngram_sum(spark, model):
    rows = make_edge_case_rows()[:6] + [
        (i, insert_insults(generate_text(5 * i, i), i)) for i in range(1, 30)
    ]
    coefs = dict(zip(model.buckets, model.ratios * model.weights))
    expected = {}
    for doc_id, text in rows:
        counts, length = reference_buckets(text).items(), len(text or "") + 500
        margin = sum(
            coefs.get(bucket, 0) * (n * 2000 / length) ** 0.5 for bucket, n in counts
        )
        expected[doc_id] = 1 / (1 + np.exp(-margin - model.bias))
    scores_df = score_toxicity(documents(spark, rows), model).drop("predicted")
    assert dict(collect_tuples(scores_df)) == pytest.approx(expected, rel=1e-9)


def test_all_qualifying_ngrams_in_long_labelled_texts_become_features(spark):
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    rows = [(i, f"{text}{text}{i}") for i in range(3)] + [
        (i, str(i)) for i in range(3, 10)
    ]
    model = train_toxicity(
        documents(spark, rows), labels(spark, enumerate([1] * 3 + [0] * 7))
    )
    shared_buckets = (
        reference_buckets(text + text[:5]).keys() - reference_buckets(text[:5]).keys()
    )
    assert len(shared_buckets) > 400_000 and shared_buckets <= set(model.buckets)


def test_drops_unseen_toxic_texts_and_keeps_edge_case_rows(spark, model):
    clean_rows = [
        *make_edge_case_rows(),
        *((i, generate_text(60, i)) for i in range(1000, 1040)),
    ]
    toxic_rows = [
        (i, insert_insults(generate_text(60, i), i)) for i in range(2000, 2040)
    ]
    toxic_rows.append((3000, generate_text(120_000, 1) + " grobnix" * 4000))
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_null_and_empty_texts_get_min_score_and_threshold_is_inclusive(spark, model):
    min_score = float(logistic.sigmoid(np.array([model.bias]))[0])
    scores_df = score_toxicity(
        documents(spark, [(1, None), (None, "")]), model, threshold=min_score
    )
    assert_same_rows(scores_df, [(1, min_score, 1), (None, min_score, 1)])
    assert_same_rows(score_toxicity(documents(spark, []), model), [])


def test_model_round_trip_preserves_scores(spark, training, model, tmp_path):
    with publish(spark, str(tmp_path)) as release:
        model.save(release)
    loaded = toxicity.ToxicityModel.load(release)
    assert_same_rows(
        score_toxicity(training[0], loaded),
        collect_tuples(score_toxicity(training[0], model)),
    )


def test_subsampling_changes_weights_but_not_count_ratios(training, model):
    sampled = train_toxicity(*training, ToxicitySettings(max_sample_values=1500))
    assert np.array_equal(sampled.ratios, model.ratios)
    assert sampled.weights.any() and not np.array_equal(sampled.weights, model.weights)


@pytest.mark.parametrize("marks, score", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    scores_df = score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, marks)))
    assert [row[1:] for row in collect_tuples(scores_df)] == [
        (pytest.approx(score), 0)
    ] * 2


def test_scores_equal_base_rate_when_no_feature_has_enough_examples(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    model = train_toxicity(docs_df, labels(spark, [(1, 0), (2, 1)]))
    assert_same_rows(score_toxicity(docs_df, model), [(1, 0.5, 0), (2, 0.5, 0)])


def test_held_out_recall_and_false_positive_rate_on_supplied_labels(
    spark, data_folders
):
    y_true = dict(read_columns(data_folders["sf0.1"], "labels", "doc_id", "toxic"))
    scores = collect_tuples(queries.toxicity_scores(spark, data_folders["sf0.1"]))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, held_out, _, _ in scores
    )
    confusion = Counter(
        (y_true[i], pred) for i, held_out, _, pred in scores if held_out and i in y_true
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.88
    assert confusion[0, 1] / (confusion[0, 1] + confusion[0, 0]) < 0.005


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, training, tmp_path
):
    docs_df, labels_df = training
    original_dir = write_data_dir(
        tmp_path / "first", documents=docs_df, labels=labels_df
    )
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_dir = write_data_dir(
        tmp_path / "second", labels=labels_df.withColumn("toxic", flipped)
    )
    coalesced_df = read_table(spark, original_dir, "documents").coalesce(1)
    rescored_df = score_toxicity(
        coalesced_df, queries.fit_toxicity_model(spark, coalesced_df, flipped_dir)
    )
    assert_same_rows(
        rescored_df,
        collect_tuples(queries.toxicity_scores(spark, original_dir).drop("held_out")),
    )
