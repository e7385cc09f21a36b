"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each document is split into full-length chunks and one remainder. The packing plan needs only a
histogram of chunk lengths, so its size depends on the capacity rather than the corpus. The n-th
chunk of a given length is then assigned to the plan's n-th slot for that length.

Some lengths cannot be packed well: chunks of just over half the capacity leave a bin nearly half
empty. Such underfilled bins are concatenated, at the cost of at most one extra split per sequence.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, select_id_and_text, map_texts
from starsieve.llm.tokens import BATCH_BYTES, broadcast_encoder
from starsieve.llm.words import from_byte_buffers
from starsieve.session import stage
from starsieve.sources.tables import create_small_table

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

# Bins with more than this fraction of their capacity unused are concatenated instead of padded.
MAX_PADDING = 0.02


class Placement(NamedTuple):
    """The slots assigned to chunks of one length with ranks in ``[first_rank, end_rank)``.

    Positions are global token offsets across all sequences. Each bin holds ``copies`` chunks, bins
    are ``stride`` positions apart, and the first chunk starts at ``first_position``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_position: int
    stride: int


def chunk_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of up to ``capacity`` ids.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text produces one chunk containing only ``end_id``.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, counts = encoder().ids(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype(ID_TYPE)
        counts = counts + 1
        n_chunks = -(-counts // capacity)
        doc_idx = ragged.parent_indices(n_chunks)
        start = ragged.concat_ranges(0, n_chunks) * capacity
        length = np.minimum(counts[doc_idx] - start, capacity)
        chunks = from_byte_buffers(
            ids.view(np.uint8), ragged.offsets(length) * ID_TYPE.itemsize
        )
        return batch["doc_id"].take(doc_idx), start, length, counts[doc_idx], chunks

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(select_id_and_text(documents), chunk_batch, schema, BATCH_BYTES)


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Choose how many chunks of each available length best fill ``capacity``.

    ``sums`` is a bitset: bit s is set if a subset of the chunks seen so far sums to s. Each length
    is added in groups of 1, 2, 4, ... (binary splitting), which can form any count. The search stops
    at the first exact fit, so it prefers the lengths that come first in ``counts``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, available in counts.items():
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, sums))
            sums |= (sums << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break

    selected = Counter()
    target = sums.bit_length() - 1
    for length, group_size, prev_sums in reversed(steps):
        if not prev_sums >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def plan_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths for one sequence) with their repeat counts.

    Each pattern starts with the longest remaining chunk, which is the hardest to place, and saves
    short chunks to fill gaps in later patterns. It repeats until one of its lengths is exhausted,
    so there are at most a few patterns per length.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _places(
    counts: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[Placement]:
    """Yield placements for well-filled bins, one per sequence, then for the rest, concatenated."""

    def get_stride(pattern: Counter) -> int:
        n_tokens = sum(length * copies for length, copies in pattern.items())
        return capacity if capacity - n_tokens <= max_padding * capacity else n_tokens

    plan = sorted(
        plan_patterns(counts, capacity), key=lambda entry: -get_stride(entry[0])
    )
    placed, first_position = Counter(), 0
    for pattern, repeats in plan:
        position = first_position
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = placed[length]
            placed[length] += copies * repeats
            yield Placement(
                length,
                first_rank,
                placed[length],
                copies,
                position,
                get_stride(pattern),
            )
            position += length * copies
        first_position += repeats * get_stride(pattern)


def _with_rank(chunks: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    The n chunks of each length are salted into sqrt(n) buckets. For 10^10 chunks, this limits both
    the per-bucket window and the cumulative sum over bucket sizes to about 100,000 rows.
    """
    salt_counts = ((length, math.isqrt(count)) for length, count in counts.items())
    salts = broadcast(
        create_small_table(
            chunks.sparkSession, salt_counts, "length long, n_salts long"
        )
    )
    salted = chunks.join(salts, "length").withColumn("salt", pmod("draw", "n_salts"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = salted.groupBy("length", "salt").count()
    buckets = buckets.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    window = Window.partitionBy("length", "salt").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    rank = col("before") + row_number().over(window) - 1
    return salted.join(buckets, ["length", "salt"]).withColumn("rank", rank)


def _with_position(
    ranked: DataFrame, placements: list[Placement], capacity: int
) -> DataFrame:
    """Add ``position``, splitting any chunk that crosses a sequence boundary into two rows.

    Each row covers ``size`` ids, starting at offset ``skipped`` within the chunk.
    """
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    position = "first_position + nth div copies * stride + nth % copies * length"
    head_size = least("length", capacity - col("position") % capacity)
    head = struct(lit(0).cast("long").alias("skipped"), head_size.alias("size"))
    tail = struct(head_size.alias("skipped"), (col("length") - head_size).alias("size"))
    parts = when(head_size < col("length"), array(head, tail)).otherwise(array(head))
    return (
        ranked.join(
            broadcast(create_small_table(ranked.sparkSession, placements, schema)),
            "length",
        )
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn("nth", col("rank") - col("first_rank"))
        .withColumn("position", expr(position))
        .select("*", inline(parts))
    )


def place_pieces(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the chunks from `chunk_documents`.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0.
    The padding fraction is at most ``max_padding`` in all but the last sequence, which may require
    splitting some chunks in two; at 1, none are split. Chunks of equal length are assigned in a
    deterministic order based on their contents.

    If ``digest`` is given, each chunk's ``ids`` are replaced by their digest. This avoids shuffling
    the ids for lengths that are never split.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError(f"max_padding must be from 0 to 1, not {max_padding}")
    chunks = stage(
        chunks.withColumn("draw", xxhash64("doc_id", "start", "ids")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = list(_places(counts, capacity, max_padding))

    ids = expr(
        f"substring(ids, skipped * {ID_TYPE.itemsize} + 1, size * {ID_TYPE.itemsize})"
    )
    if digest:
        may_split = col("length").isin(
            {p.length for p in placements if p.stride < capacity}
        )
        full_ids = col("ids")
        chunks = chunks.withColumns(
            {"digest": digest(full_ids), "ids": when(may_split, full_ids)}
        )
        ids = when(col("size") < col("length"), digest(ids)).otherwise(col("digest"))
    return _with_position(_with_rank(chunks, counts), placements, capacity).select(
        "doc_id",
        expr("start + skipped AS start"),
        col("size").alias("length"),
        "doc_tokens",
        ids.alias("ids"),
        expr(f"(position + skipped) div {capacity} AS sequence_id"),
        expr(f"(position + skipped) % {capacity} AS offset"),
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed chunks into one row per sequence.

    Each row has ``sequence_id``, ``n_tokens``, ``ids`` padded to the capacity, and ``pieces``,
    which records each document's span in the sequence.
    """
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    pad_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Chunk and pack a corpus so that each token of each row appears in exactly one sequence.

    Null and empty texts produce only ``end_id``, and long texts span multiple sequences. Duplicate
    rows and null ids are packed once per occurrence. Other columns are ignored, and empty input
    returns no sequences.
    """
    chunks = chunk_documents(documents, tokenizer, end_id, capacity)
    return assemble_sequences(
        place_pieces(chunks, capacity, max_padding), capacity, pad_id
    )
