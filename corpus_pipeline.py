"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage processes the
full output of the previous one and is materialised as Parquet before the next one reads it, so losing
an executor only reruns that executor's tasks. A stage's intermediate data is deleted once its output
is written, and unredacted text is deleted when the run ends.

Every stage processes text without truncation and returns an empty result for empty input.
All stages but the last preserve their input columns, regardless of column names or nulls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from starsieve.llm import queries
from starsieve.llm.decontamination import drop_contaminated
from starsieve.llm.pii import redact_personal_data
from starsieve.llm.simhash import drop_near_duplicates
from starsieve.llm.toxicity import drop_toxic
from starsieve.session import get_session, make_scratch_path, workspace
from starsieve.sources.releases import Release, publish
from starsieve.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Rows are scored on their full text only (null as empty), so duplicates get the same result. A score
    equal to the threshold is toxic. Null labels are ignored; with no labels, all rows are kept.
    """
    return drop_toxic(docs, queries.fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest id.

    Identical rows are duplicates, as are all null, empty or blank texts. Null ids sort last, and
    dissimilar texts are kept even if they share an id.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Each row is checked on its own text, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars`` for redacted rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    with_original_df = docs.select(struct("*").alias("original"), "text")
    text, original = col("text"), col("original")
    updated = original.withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(text != original["text"], updated).otherwise(original)
    return redact_personal_data(with_original_df).select(inline(array(row)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each a position in a training sequence.

    Null or empty text yields a single EOS token, and long text yields several chunks. Duplicate rows
    and rows with null ids are packed once per occurrence. Other columns are ignored.
    """
    return queries.build_packing_layout(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]

PUBLISHED_STAGES = ("personal_data", "packing")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in the session's shared scratch directory and return the packed chunks."""
    return run_and_publish(spark, sf_dir, make_scratch_path(spark, "corpus"))


def run_stages(
    spark: SparkSession, sf_dir: str, release: Release
) -> dict[str, DataFrame]:
    """Return each stage's materialised output. Unredacted text is excluded from the release."""
    docs = queries.read_documents(spark, sf_dir)
    results = {}
    staging = Release(spark, make_scratch_path(spark, "drafts"))
    for name, stage_fn in STAGES:
        target = release if name in PUBLISHED_STAGES else staging
        with workspace(spark):
            results[name] = docs = target.write(name, stage_fn(spark, docs, sf_dir))
    return results


def run_and_publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, publish the redacted documents and packed chunks, and return the chunks."""
    with publish(spark, output) as release, workspace(spark):
        return run_stages(spark, sf_dir, release)["packing"]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Filter, redact and pack a corpus.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder that receives a new release")
    arguments = parser.parse_args()
    run_and_publish(get_session(), arguments.data_dir, arguments.output)
