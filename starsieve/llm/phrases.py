"""Batch phrase and proximity search for benchmark item passages in a `PositionalIndex`.

Spark filters the postings to the items' terms, and each segment is searched by the task that reads
it, which avoids shuffling postings. A window's rarest term generates candidate start positions. The
remaining terms, rarest first, prune candidates where they do not occur at the expected offset.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from starsieve.llm import ragged
from starsieve.llm.batches import arrow_schema, text_or_empty
from starsieve.llm.joins import with_join_hint
from starsieve.llm.postings import PositionalIndex
from starsieve.llm.words import PUNCTUATION_TABLE, split_words
from starsieve.session import stage

WINDOW_WORDS = 10

# Approximate text size of each block of query items. Only one block is broadcast at a time.
BLOCK_BYTES = 8 * 2**20
ITEM_BYTES = 32

CANDIDATES_PER_STEP = 2**20

MATCHES_SCHEMA = "segment long, ordinal int, doc_id long, item_id string, first_word long, end_word long"

_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Windows:
    """The distinct word windows (n-grams) in a block of items.

    Each row of ``terms`` holds a window's words as indices into ``vocabulary``, padded with -1. The
    items containing window w are ``items[item_bounds[w]:item_bounds[w + 1]]``.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, size: int) -> "Windows":
        words, n_words = split_words(block["text"].combine_chunks(), PUNCTUATION_TABLE)
        encoded = words.dictionary_encode()
        width = np.minimum(n_words, size)
        n_windows = np.where(n_words, n_words - width + 1, 0)
        item_indices = ragged.parent_indices(n_windows)
        positions = ragged.concat_ranges(ragged.offsets(n_words)[:-1], n_windows)[
            :, None
        ] + np.arange(size)
        positions[np.arange(size) >= width[item_indices, None]] = -1
        terms = np.append(encoded.indices.to_numpy(), np.int32(-1))[positions]
        terms, window_indices = np.unique(terms, axis=0, return_inverse=True)
        pairs = np.unique(window_indices.ravel() << 32 | item_indices)
        return cls(
            encoded.dictionary,
            terms,
            np.searchsorted(pairs >> 32, np.arange(len(terms) + 1)),
            pairs & _POSITION_MASK,
            block["item_id"].combine_chunks(),
        )


class _Postings:
    """A segment's posting lists, concatenated into sorted, packed (list id, position) keys."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        self.sizes = pc.list_value_length(rows["gaps"]).to_numpy()
        self.starts = ragged.offsets(self.sizes)[:-1]
        gap_sums = ragged.offsets(pc.list_flatten(rows["gaps"]).to_numpy())
        bases = (np.arange(len(rows)) << 32) - gap_sums[self.starts]
        self.keys = np.append(
            gap_sums[1:] + np.repeat(bases, self.sizes), np.iinfo(np.int64).max
        )
        # The extra entry is a sentinel for the -1 padding in short windows.
        self.list_of = np.full(len(vocabulary) + 1, -1, np.int32)
        term_ids = pc.index_in(
            rows["term"].cast(pa.large_binary()), vocabulary
        ).to_numpy()
        self.list_of[term_ids] = np.arange(len(rows))

    def distance_to_next(
        self, list_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each position to the first posting at or after it in its list.

        The distance is very large if there is no such posting.
        """
        search_keys = list_ids.astype(np.int64) << 32 | positions
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the window index, start and end of each occurrence in a segment, in bounded batches."""
    present = np.flatnonzero(((postings.list_of[terms] >= 0) | (terms < 0)).all(1))
    list_ids = postings.list_of[terms[present]]
    width = (list_ids >= 0).sum(1)
    by_rarity = np.where(
        list_ids >= 0, postings.sizes[list_ids], np.iinfo(np.int32).max
    ).argsort(1)
    rarest = list_ids[np.arange(len(list_ids)), by_rarity[:, 0]]

    for batch in ragged.batch_slices(postings.sizes[rarest], CANDIDATES_PER_STEP):
        sizes = postings.sizes[rarest[batch]]
        window = batch.start + ragged.parent_indices(sizes)
        anchor = (
            postings.keys[ragged.concat_ranges(postings.starts[rarest[batch]], sizes)]
            & _POSITION_MASK
        )
        start = ((anchor - by_rarity[window, 0])[:, None] - np.arange(slop + 1)).ravel()
        window = window.repeat(slop + 1)[start >= 0]
        start = start[start >= 0]
        for rank in range(1, terms.shape[1]):
            offset = by_rarity[window, np.minimum(rank, width[window] - 1)]
            in_range = (
                postings.distance_to_next(list_ids[window, offset], start + offset)
                <= slop
            )
            window, start = window[in_range], start[in_range]

        # With slop, proximity to the expected offset is not enough: terms must also be in order.
        skipped = np.zeros(len(start), np.int64)
        for offset in range(terms.shape[1] if slop else 0):
            active = np.flatnonzero((offset < width[window]) & (skipped <= slop))
            position = start[active] + offset + skipped[active]
            distance = postings.distance_to_next(
                list_ids[window[active], offset], position
            )
            skipped[active] += (
                np.minimum(distance, slop + 1)
                if offset
                else (distance > 0) * (slop + 1)
            )
        end = start + width[window] + skipped
        yield np.stack([present[window], start, end])[:, skipped <= slop]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group. The array's rows are group id, start and end."""
    starts = np.sort(spans[0] << 32 | spans[1])
    ends = np.sort(spans[0] << 32 | spans[2])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK])


def _search_segment(segment: pa.Table, windows: Windows, slop: int) -> pa.Table:
    """Search one segment and return its matches as `MATCHES_SCHEMA` rows."""
    term_rows = segment.filter(segment["term"].is_valid())
    documents = segment.filter(segment["ordinal"].is_valid()).sort_by("ordinal")
    doc_offsets = ragged.offsets(documents["n_words"].to_numpy())
    spans = np.zeros((3, 0), np.int64)
    for hits in _find_occurrences(
        _Postings(term_rows, windows.vocabulary), windows.terms, slop
    ):
        in_one_document = (
            hits[2] <= doc_offsets[np.searchsorted(doc_offsets, hits[1], "right")]
        )
        hits = _merge_spans(hits[:, in_one_document])
        first_item = windows.item_bounds[hits[0]]
        n_items = windows.item_bounds[hits[0] + 1] - first_item
        hits = hits.repeat(n_items, axis=1)
        hits[0] = windows.items[ragged.concat_ranges(first_item, n_items)]
        spans = _merge_spans(np.hstack([spans, hits]))

    item_indices, start, end = spans
    doc_indices = np.searchsorted(doc_offsets, start, "right") - 1
    matches = documents.select(["segment", "ordinal", "doc_id"]).take(doc_indices)
    return (
        matches.append_column("item_id", windows.item_ids.take(item_indices))
        .append_column("first_word", pa.array(start - doc_offsets[doc_indices]))
        .append_column("end_word", pa.array(end - doc_offsets[doc_indices]))
    )


def _iter_segment_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive scanned rows by segment and file ``split``."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["segment"], batch["split"]])
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in pairwise([0, *ends.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for _, run in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.Table.from_batches(batch_slice for _, batch_slice in run)


def _is_complete_segment(run: pa.Table) -> bool:
    """Check whether a run covers a whole segment, from its first document to its end marker."""
    ordinal, term = run["ordinal"], run["term"]
    return ordinal[0].as_py() == 0 and not (ordinal[-1].is_valid or term[-1].is_valid)


def _search_block(index: PositionalIndex, windows: Windows, slop: int) -> DataFrame:
    """Search segments during the scan, shuffling only those that are split across tasks."""
    spark = index.rows.sparkSession
    pa_schema = arrow_schema(MATCHES_SCHEMA)
    # Words are never empty, so the empty string is a safe join key for rows with a null term.
    join_keys = [
        windows.vocabulary.view(pa.large_string()),
        pa.array([""], pa.large_string()),
    ]
    terms = spark.createDataFrame(
        pa.table({"wanted": pa.concat_arrays(join_keys)}), "wanted string"
    )
    rows = index.rows.withColumn("split", col("_metadata.file_block_start")).drop(
        "text_hash"
    )
    rows = rows.join(broadcast(terms), expr("coalesce(term, '') = wanted"), "left_semi")
    broadcast_windows = spark.sparkContext.broadcast(vars(windows))

    def search(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, Windows(**broadcast_windows.value), slop).cast(
            pa_schema
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_segment_runs(batches):
            placeholder = pa.Table.from_pylist(
                [{"segment": run["segment"][0].as_py()}], pa_schema
            )
            yield from (
                search(run) if _is_complete_segment(run) else placeholder
            ).to_batches()

    results = stage(rows.mapInArrow(search_partition, MATCHES_SCHEMA), "matches")
    matches = results.where("ordinal IS NOT NULL")
    deferred = results.where("ordinal IS NULL")
    if not deferred.isEmpty():
        deferred_rows = rows.join(
            with_join_hint(deferred.select("segment")), "segment", "left_semi"
        )
        deferred_matches = deferred_rows.groupBy("segment").applyInArrow(
            search, MATCHES_SCHEMA
        )
        matches = matches.union(stage(deferred_matches, "matches"))
    broadcast_windows.destroy()
    return matches


def find_passages(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document passages that match windows of ``items`` (columns ``item_id`` and ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where its words appear in order with at most ``slop`` intervening words in total.
    Overlapping matches for the same item are merged into one row, with zero-based offsets
    ``first_word`` (inclusive) and ``end_word`` (exclusive). ``item_id`` is returned as a string.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop must not be negative")
    items = items.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + ITEM_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
    matches = [
        _search_block(index, Windows.of(block, window_words), slop) for block in blocks
    ]
    return reduce(DataFrame.union, matches)
