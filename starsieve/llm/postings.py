"""A positional inverted index of a corpus, stored as a single Parquet table.

The index is partitioned by document. A *segment* holds a few megabytes of whole documents, with
word positions numbered consecutively across them. Each term has one row per segment, so posting
lists stay short even for frequent words, the build needs no shuffle, and a phrase never spans
segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starsieve.llm import ragged
from starsieve.llm.batches import (
    arrow_schema,
    rebatch_by_bytes,
    select_id_and_text,
    to_batch,
)
from starsieve.llm.joins import text_hash
from starsieve.llm.words import PUNCTUATION_TABLE, split_words

SEGMENT_BYTES = 8 * 2**20

# A row describes either a document (identified by ordinal) or a term. Term positions are
# delta-encoded from 0 because small integers compress well. Each segment stores its document rows,
# then its term rows, then an end marker row with a null ordinal and term.
SCHEMA = (
    "segment long, ordinal int, doc_id long, text_hash long, n_words long, term string,"
    " gaps array<int>"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index, reusable across searches."""

    rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """One row per indexed input row, keyed by ``segment`` and ``ordinal``."""
        return self.rows.where("ordinal IS NOT NULL").drop("term", "gaps")

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``."""
        return self.rows.where("term IS NOT NULL").select("segment", "term", "gaps")


def _build_postings(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and their delta-encoded positions."""
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    offsets = ragged.offsets(np.bincount(term_ids))
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return encoded.dictionary.view(pa.large_string()), pa.ListArray.from_arrays(
        offsets, gaps
    )


def build_index(
    documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word of every row and write the index to a new directory.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased.
    """
    pa_schema = arrow_schema(SCHEMA)

    def make_batch(segment: int, n_rows: int, **columns) -> pa.RecordBatch:
        columns["segment"] = np.full(n_rows, segment)
        return to_batch(
            [columns.get(name, pa.nulls(n_rows)) for name in pa_schema.names], pa_schema
        )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            rebatch_by_bytes(batches, segment_bytes), first_segment
        ):
            words, n_words = split_words(batch["text"], PUNCTUATION_TABLE)
            keys = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield make_batch(
                segment,
                len(batch),
                ordinal=np.arange(len(batch)),
                n_words=n_words,
                **keys
            )
            terms, gaps = _build_postings(words)
            yield make_batch(segment, len(terms), term=terms, gaps=gaps)
            yield make_batch(segment, 1)

    texts = select_id_and_text(documents).withColumn("text_hash", text_hash())
    texts.mapInArrow(build_segments, SCHEMA).write.parquet(path, compression="zstd")
    return PositionalIndex.load(documents.sparkSession, path)
