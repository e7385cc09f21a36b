"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, min_by, struct, to_json, xxhash64

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, select_id_and_text, map_texts
from starsieve.llm.components import with_component_ids
from starsieve.llm.hamming import BITS, link_similar_fingerprints
from starsieve.llm.joins import text_hash, with_rows, anti_join_documents
from starsieve.llm.words import WHITESPACE_TABLE, hash_values, split_words
from starsieve.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

BATCH_BYTES = 2**19
SHINGLES_PER_STEP = 2**17

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _count_set_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count how many of each text's hashes have each bit set, using per-byte histograms."""
    histograms = [
        np.bincount(text_indices * 256 + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash fingerprint as a signed integer."""
    words, n_words = split_words(texts, WHITESPACE_TABLE)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words, n_words - widths + 1, 0)
    shingle_starts = ragged.concat_ranges(ragged.offsets(n_words)[:-1], n_shingles)
    text_indices = ragged.parent_indices(n_shingles)

    bit_counts = np.zeros((len(texts), BITS))
    for i in range(0, len(shingle_starts), SHINGLES_PER_STEP):
        starts, indices = (
            arr[i : i + SHINGLES_PER_STEP] for arr in (shingle_starts, text_indices)
        )
        flat_words = words.take(ragged.concat_ranges(starts, widths[indices]))
        word_lists = pa.LargeListArray.from_arrays(
            ragged.offsets(widths[indices]), flat_words
        )
        shingles = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
        bit_counts += _count_set_bits(hash_values(shingles), indices, len(texts))
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint_rows(texts: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Map (key, ``text``) rows to (key, ``fingerprint``) rows."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch[key], compute_fingerprints(batch["text"], shingle_words)

    schema = f"{key} {texts.schema[key].dataType.simpleString()}, fingerprint long"
    return map_texts(texts, fingerprint_batch, schema, BATCH_BYTES)


def _assign_components(
    fingerprints: DataFrame, key: str, max_distance: int
) -> DataFrame:
    """Add ``component_id``, the smallest key in each connected component of near-duplicates."""
    nodes = stage(fingerprints.toDF(key, "node"), "fingerprints")
    memberships = link_similar_fingerprints(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    components = with_component_ids(nodes, key, memberships)
    return components.select(key, col("node").alias("fingerprint"), "component_id")


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of every document.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including repeats, so a tie gives 0.
    A text shorter than a shingle forms one shingle, and a text with no words has fingerprint 0.
    """
    return _fingerprint_rows(select_id_and_text(documents), "doc_id", shingle_words)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and the
    search finds every such pair. ``component_id`` is the smallest id in the connected component, or
    null if all its ids are null. Texts with no words, including nulls, are duplicates of each
    other. Each distinct fingerprint is searched only once, however many rows share it. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        fingerprint_documents(documents, shingle_words), "doc_id", max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of near-duplicates, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a row hash, so
    the result does not depend on input order. Dissimilar texts are all kept, even if their ids are
    duplicated or null.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", text_hash().alias("text_hash")
    )
    texts = select_id_and_text(documents).select(row_key.alias("identity"), "text")
    keep_flags = (
        _assign_components(
            _fingerprint_rows(texts, "identity", shingle_words),
            "identity",
            max_distance,
        )
        .selectExpr("identity.*", "identity <=> component_id AS stays")
        .groupBy("doc_id", "text_hash", "stays")
        .agg(count("*").alias("n_rows"))
    )
    duplicate_keys = stage(keep_flags.where("NOT stays OR n_rows > 1"), "duplicates")
    unique_documents = anti_join_documents(documents, duplicate_keys)
    tied_keys = duplicate_keys.where("stays")
    if tied_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        _deduplicate_by_id_and_text(with_rows(documents, tied_keys))
    )


def _deduplicate_by_id_and_text(documents: DataFrame) -> DataFrame:
    rows = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return rows.groupBy("doc_id", "text_hash").agg(canonical_row).select("row.*")
