"""Split a corpus into equal-sized shards by sampled range partitioning, using Spark built-ins.

A record's key is a hash of its text followed by a hash of its id, so sorting by key randomises the
corpus while keeping identical texts adjacent. Splitters from a size-weighted sample partition the
key space into many more ranges than there are shards. Each range is measured exactly, oversized
ranges are resampled and split again, and the ranges are then assigned to shards in order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from starsieve.llm.batches import text_or_empty
from starsieve.session import stage

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 12

# A range is oversized if it exceeds this multiple of the target byte count or row count.
MAX_RANGE_SKEW = 2

# The low bits of a key come from the id. The high bits come from the text and identify its group.
ID_BITS = 23
KEY_BITS = 62


class KeyRange(NamedTuple):
    """Statistics for the records between two splitters: min and max key, byte and row counts."""

    first: int
    last: int
    n_bytes: int
    n_rows: int


def _lookup_table(values: Sequence[int]) -> Column:
    """Build a constant array from one string, which is much faster than one literal per value."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _find_range_index(starts: Sequence[int]) -> Column:
    """Binary-search the ascending ``starts`` for the index of the last one at or below ``key``."""
    depth = len(starts).bit_length()
    table = _lookup_table([*starts, *[2**KEY_BITS] * (2**depth - len(starts))])

    def advance(low: Column, step: Column) -> Column:
        return when(table[low + step] <= col("key"), low + step).otherwise(low)

    steps = array(*(lit(2**power) for power in reversed(range(depth))))
    return aggregate(steps, lit(0), advance)


def _collect_range_stats(records: DataFrame, starts: Sequence[int]) -> list[KeyRange]:
    """Collect statistics for the non-empty ranges that begin at ``starts``."""
    agg_exprs = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    stats = (
        records.groupBy(_find_range_index(starts).alias("range"))
        .agg(*agg_exprs)
        .drop("range")
    )
    return sorted(KeyRange(*row) for row in stats.collect())


def _sample_splitters(
    records: DataFrame,
    oversized: Sequence[KeyRange],
    target_bytes: float,
    target_rows: float,
) -> Iterator[int]:
    """Yield splitters for oversized ranges at the quantiles of a size-weighted key sample.

    Each record's weight is at least ``1 / target_rows``. Otherwise, a large number of empty texts
    would end up in a single range.
    """
    weight = greatest(col("size") / target_bytes, lit(1 / target_rows))
    uniform = shiftrightunsigned(xxhash64("key", lit(len(oversized))), 11) / 2**53
    min_keys = [r.first for r in oversized]
    max_keys = [r.last for r in oversized]
    sample = (
        records.where(uniform < weight * SAMPLES_PER_RANGE)
        .withColumn("range", _find_range_index(min_keys))
        .where(col("key").between(min_keys[0], _lookup_table(max_keys)[col("range")]))
        .groupBy("range", "key")
        .agg(F.sum(greatest(weight, lit(1 / SAMPLES_PER_RANGE))))
    )

    def get_enclosing_splitters(range_index: int, key: int) -> tuple[int, int]:
        """Return the splitters around a key's group, or around the key in a single-group range."""
        single_group = (
            oversized[range_index].first >> ID_BITS
            == oversized[range_index].last >> ID_BITS
        )
        granularity = 1 if single_group else 2**ID_BITS
        return key - key % granularity, key - key % granularity + granularity

    cumulative_weight = 0.0
    for range_index, key, estimated_weight in sorted(sample.collect()):
        if estimated_weight >= 1:
            yield get_enclosing_splitters(range_index, key)[0]
        cumulative_weight += estimated_weight
        if cumulative_weight >= 1:
            yield get_enclosing_splitters(range_index, key)[1]
            cumulative_weight = 0.0
    # Split the last group off every oversized range to guarantee termination for any sample.
    for range_index, key_range in enumerate(oversized):
        yield get_enclosing_splitters(range_index, key_range.last)[0]


def _build_balanced_ranges(records: DataFrame, n_ranges: int) -> list[KeyRange]:
    """Subdivide the key space until only single-key ranges can be oversized."""
    ranges = _collect_range_stats(records, [0])
    target_bytes = sum(r.n_bytes for r in ranges) / n_ranges
    target_rows = sum(r.n_rows for r in ranges) / n_ranges

    def needs_split(key_range: KeyRange) -> bool:
        skew = max(key_range.n_bytes / target_bytes, key_range.n_rows / target_rows)
        return skew > MAX_RANGE_SKEW and key_range.first < key_range.last

    while oversized := list(filter(needs_split, ranges)):
        splitters = _sample_splitters(records, oversized, target_bytes, target_rows)
        ranges = _collect_range_stats(
            records, sorted({*(r.first for r in ranges), *splitters})
        )
    return ranges


def _assign_ranges_to_shards(
    ranges: Sequence[KeyRange], n_shards: int, n_ranges: int
) -> dict[KeyRange, int]:
    """Assign each range to a shard.

    A group of identical texts too large for one range would cause skew at a shard boundary. These
    groups are assigned first, each to the least-loaded shard, and are split only if they do not
    fit there. The remaining ranges then fill the shards in key order.
    """
    total_bytes = sum(r.n_bytes for r in ranges)
    max_range_bytes = MAX_RANGE_SKEW * total_bytes / n_ranges
    groups = [list(group) for _, group in groupby(ranges, lambda r: r.first >> ID_BITS)]
    sized_groups = [(sum(r.n_bytes for r in group), group) for group in groups]

    shard_by_range, loads = {}, [0] * n_shards
    for size, group in sorted(sized_groups, reverse=True):
        if size <= max_range_bytes:
            break
        least_loaded = loads.index(min(loads))
        if (
            len(group) == 1
            or loads[least_loaded] + size <= total_bytes / n_shards + max_range_bytes
        ):
            shard_by_range |= dict.fromkeys(group, least_loaded)
            loads[least_loaded] += size

    unassigned = [r for r in ranges if r not in shard_by_range]
    target_load = _compute_target_load(loads, sum(r.n_bytes for r in unassigned))
    shard = 0
    free_bytes = max(target_load - loads[0], 0)
    for key_range in unassigned:
        while free_bytes < key_range.n_bytes / 2 and shard < n_shards - 1:
            shard += 1
            free_bytes += max(target_load - loads[shard], 0)
        shard_by_range[key_range] = shard
        free_bytes -= key_range.n_bytes
    return shard_by_range


def _compute_target_load(loads: Sequence[int], extra_bytes: int) -> float:
    """Return the load reached by spreading ``extra_bytes`` over the least-loaded shards."""
    target_load = math.inf
    cumulative_bytes = extra_bytes
    for count, load in enumerate(sorted(loads), 1):
        cumulative_bytes += load
        target_load = min(target_load, cumulative_bytes / count)
    return target_load


def to_sized_records(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``key`` and ``extra_cols``."""
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - KEY_BITS + ID_BITS)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - ID_BITS)
    return documents.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        shiftleft(text_hash, ID_BITS).bitwiseOR(id_hash).alias("key"),
        *extra_cols,
    )


@dataclass(frozen=True)
class ShardPlan:
    """The start key, assigned shard and first slot in that shard for each range, in key order."""

    starts: Sequence[int] = (0,)
    shards: Sequence[int] = (0,)
    first_slots: Sequence[int] = (0,)

    def place(self, records: DataFrame) -> DataFrame:
        """Range-partition the planned records and replace ``key`` with ``shard`` and ``slot``."""
        range_index = col("range")
        row_number = F.row_number().over(
            Window.partitionBy("range").orderBy("key", "doc_id")
        )
        return (
            records.withColumn("range", _find_range_index(self.starts))
            .withColumn("shard", _lookup_table(self.shards)[range_index].cast("int"))
            .withColumn(
                "slot", _lookup_table(self.first_slots)[range_index] + row_number - 1
            )
            .drop("range", "key")
        )


def plan_shards(
    records: DataFrame, n_shards: int, ranges_per_shard: int = RANGES_PER_SHARD
) -> ShardPlan:
    """Build a shard plan from the materialised output of `to_sized_records`.

    The sample and the plan scale with the number of ranges, not rows. Shard sizes deviate from the
    mean by at most a fraction of about ``MAX_RANGE_SKEW / ranges_per_shard``, unless a single
    record is larger than that mean.
    """
    if n_shards < 1 or ranges_per_shard < 1:
        raise ValueError("n_shards and ranges_per_shard must be positive")
    ranges = _build_balanced_ranges(records, n_shards * ranges_per_shard)
    shard_by_range = _assign_ranges_to_shards(
        ranges, n_shards, n_shards * ranges_per_shard
    )
    entries, next_slot = [], [0] * n_shards
    for r in ranges:
        entries.append((r.first, shard_by_range[r], next_slot[shard_by_range[r]]))
        next_slot[shard_by_range[r]] += r.n_rows
    return ShardPlan(*zip(*entries))


def shard_documents(
    documents: DataFrame, n_shards: int, ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, to every row.

    Identical texts share a shard unless there are too many to fit. A null text is treated as empty,
    with size 1, and a text larger than a shard gets its own shard. Rows with the same text and id,
    including nulls, always share a shard and get distinct slots. Existing ``shard`` and ``slot``
    columns are replaced, and all other columns are preserved. Empty input returns no rows.
    """
    documents = documents.drop("shard", "slot")
    plan = plan_shards(
        stage(to_sized_records(documents), "sizes"), n_shards, ranges_per_shard
    )
    sharded = plan.place(to_sized_records(documents, struct("*").alias("document")))
    return sharded.select("document.*", "shard", "slot")


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> None:
    """Write `shard_documents` output to a new directory as Parquet, partitioned by ``shard``."""
    shard_documents(documents, n_shards, ranges_per_shard).write.partitionBy(
        "shard"
    ).parquet(path)
