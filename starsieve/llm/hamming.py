"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign partition i a threshold t_i >= -1, such that the
t_i + 1 sum to distance + 1. Two fingerprints within the distance then differ in at most t_i bits
of some partition i (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are
chosen per fingerprint, so each one can skip the partitions in which it would have many
candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, expr, xxhash64

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, arrow_schema, map_groups, to_batch
from starsieve.llm.components import edges_to_memberships
from starsieve.llm.joins import with_join_hint
from starsieve.session import stage

BITS = 64
PARTITIONS = 4
PARTITION_BITS = BITS // PARTITIONS

CELL_ROWS = 512
PAIRS_PER_STEP = 2**20

# Shuffling one more probe costs about as much as verifying this many candidates.
PROBE_COST = 32

# An entry's cell is keyed by the bits of its ``signature`` that ``mask`` selects. The signature is
# the fingerprint itself, with some bits flipped if the entry probes a neighbouring cell.
ENTRY_SCHEMA = "mask long, signature long, fingerprint long, is_probe boolean"


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(BITS) & 1


def _build_bitmask(positions: Sequence[int]) -> int:
    return int((np.int64(1) << np.array(positions, np.int64)).sum())


def _partition_values(fingerprints: np.ndarray, partitions: np.ndarray) -> np.ndarray:
    """Pack each partition's bits into an integer, returning one row per partition."""
    return (
        (_unpack_bits(fingerprints)[:, partitions] << np.arange(PARTITION_BITS))
        .sum(2)
        .T
    )


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting count arrays."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"slot": np.flatnonzero(total), "n": total[total > 0]})

    sums = (
        fingerprints.mapInArrow(sum_counts, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """Return the absolute bit correlation matrix over all fingerprints; 0 for constant bits."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack([_unpack_bits(values), np.ones(len(values))])
        return (bits.T @ bits).astype(np.int64)

    sums = _aggregate_counts(fingerprints, count_cooccurrences, (BITS + 1, BITS + 1))
    moments = sums / max(sums[BITS, BITS], 1)
    covariance = moments[:BITS, :BITS] - np.outer(
        moments[BITS, :BITS], moments[BITS, :BITS]
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance / np.outer(stddev, stddev))


def group_bits(
    positions: Sequence[int], n_groups: int, correlation: np.ndarray
) -> list[list[int]]:
    """Split bit positions into evenly sized groups, greedily adding the most correlated bit.

    A cluster of similar fingerprints then skews only a few partitions, which its members can skip.
    """
    unassigned, groups = list(positions), []
    for groups_left in range(n_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // groups_left):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(sorted(group))
    return groups


def probe_costs(histograms: np.ndarray, distance: int) -> np.ndarray:
    """Return the cost of each threshold from -1 up, for every partition and partition value.

    The cost is the number of candidates within the threshold, plus `PROBE_COST` per extra cell.
    """
    values = np.arange(2**PARTITION_BITS)
    cost_by_distance = np.zeros((distance + 2, *histograms.shape), np.float32)
    cost_by_distance[1] = histograms + PROBE_COST
    for bit in range(PARTITION_BITS):
        cost_by_distance[2:] += cost_by_distance[1:-1, :, values ^ 1 << bit]
    cost_by_distance[1] -= PROBE_COST
    return cost_by_distance.cumsum(0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose the minimum-cost valid thresholds for each fingerprint by dynamic programming.

    ``costs[i, s, f]`` is the cost of threshold s - 1 on partition i for fingerprint f. The
    allocations s must sum to the maximum s. The result has one row of thresholds per partition.
    """
    _, n_budgets, n_fingerprints = costs.shape
    min_costs = np.full((n_budgets, n_fingerprints), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(0) for option in options]))
        min_costs = np.stack([option.min(0) for option in options])

    remaining = np.full(n_fingerprints, n_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocations[0]
    return np.stack(allocations) - 1


def _build_index_entries(
    fingerprints: DataFrame, partitions: np.ndarray, distance: int
) -> DataFrame:
    """Index every fingerprint under each partition and add the probes its thresholds require."""

    def build_histograms(values: np.ndarray) -> np.ndarray:
        parts = _partition_values(values, partitions)
        return np.stack(
            [np.bincount(part, minlength=2**PARTITION_BITS) for part in parts]
        )

    counts = _aggregate_counts(
        fingerprints, build_histograms, (PARTITIONS, 2**PARTITION_BITS)
    )
    costs = fingerprints.sparkSession.sparkContext.broadcast(
        probe_costs(counts, distance)
    )
    patterns = np.arange(2**PARTITION_BITS)
    patterns = _unpack_bits(patterns[np.bitwise_count(patterns) <= distance])[
        :, :PARTITION_BITS
    ]
    patterns = patterns[np.argsort(patterns.sum(1), kind="stable")]
    schema = arrow_schema(ENTRY_SCHEMA)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            parts = enumerate(_partition_values(values, partitions))
            batch_costs = np.stack(
                [costs.value[:, index, part] for index, part in parts]
            )
            for positions, threshold in zip(
                partitions, allocate_thresholds(batch_costs)
            ):
                n_cells = np.searchsorted(
                    patterns.sum(1), np.maximum(threshold, 0), "right"
                )
                parents = ragged.parent_indices(n_cells)
                flips = (patterns << positions).sum(1)[ragged.concat_ranges(0, n_cells)]
                masks = np.full(len(parents), _build_bitmask(positions))
                columns = (
                    masks,
                    values[parents] ^ flips,
                    values[parents],
                    threshold[parents] >= 0,
                )
                yield to_batch(columns, schema)

    return fingerprints.mapInArrow(generate_entries, ENTRY_SCHEMA)


def _verify_candidates(
    cells: pa.RecordBatch, sizes: np.ndarray, distance: int
) -> Columns:
    """Compare each cell's probes with its indexed fingerprints; return matches as memberships."""
    fingerprint = cells["fingerprint"].to_numpy()
    cell = ragged.parent_indices(sizes)
    probes = np.flatnonzero(cells["is_probe"].to_numpy(zero_copy_only=False))
    indexed = np.flatnonzero(cells["is_indexed"].to_numpy(zero_copy_only=False))
    offsets = np.searchsorted(cell[indexed], np.arange(len(sizes) + 1))
    starts = offsets[cell[probes]]
    n_candidates = np.diff(offsets)[cell[probes]]

    memberships = [np.zeros((2, 0), np.int64)]
    for chunk in ragged.batch_slices(n_candidates, PAIRS_PER_STEP):
        left = np.repeat(fingerprint[probes[chunk]], n_candidates[chunk])
        right = fingerprint[
            indexed[ragged.concat_ranges(starts[chunk], n_candidates[chunk])]
        ]
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        memberships.append(
            np.stack(edges_to_memberships(left[is_match], right[is_match]))
        )
    return edges_to_memberships(*np.hstack(memberships))


def _refine_masks(
    masks: set[int], distance: int, correlation: np.ndarray
) -> dict[int, list[int]]:
    """Extend each mask in distance + 1 ways, so that matching fingerprints agree on at least one.

    Returns an empty dict once any mask has too few unused bits, which already bounds the cell size.
    """
    unused_bits = {
        mask: [bit for bit in range(BITS) if not mask >> bit & 1] for mask in masks
    }
    if min(map(len, unused_bits.values())) <= distance:
        return {}
    return {
        mask: [
            mask | _build_bitmask(group)
            for group in group_bits(bits, distance + 1, correlation)
        ]
        for mask, bits in unused_bits.items()
    }


def _split_skewed_cells(
    entries: DataFrame,
    masks: set[int],
    distance: int,
    correlation: np.ndarray,
    cell_rows: int,
) -> Iterator[DataFrame]:
    """Yield the entries with their ``cell``, repeatedly splitting skewed cells on unused bits."""
    cell = xxhash64("mask", expr("signature & mask"))
    while refined := _refine_masks(masks, distance, correlation):
        entries = stage(entries, "entries").withColumn("cell", cell)
        sizes = entries.groupBy("cell").agg(
            count("*").alias("n"), bool_or("is_probe").alias("used")
        )
        skewed_cells = stage(sizes.where(col("n") > cell_rows), "crowded")
        if skewed_cells.isEmpty():
            break
        skewed_cells = with_join_hint(skewed_cells)
        yield entries.join(skewed_cells, "cell", "left_anti")
        map_args = (
            f"{mask}L, array({'L, '.join(map(str, children))}L)"
            for mask, children in refined.items()
        )
        entries = entries.join(skewed_cells.where("used"), "cell", "left_semi").drop(
            "cell"
        )
        entries = entries.withColumn(
            "mask", explode(expr(f"map({', '.join(map_args)})[mask]"))
        )
        masks = {mask for children in refined.values() for mask in children}
    yield entries.withColumn("cell", cell)


def link_similar_fingerprints(
    rows: DataFrame, distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Materialize memberships that connect all ``fingerprint`` values within ``distance`` bits.

    The search is planned from fixed-size statistics over all fingerprints. These statistics and
    ``cell_rows``, the maximum number of entries compared within a cell, affect only performance.
    """
    if not 0 <= distance < PARTITION_BITS:
        raise ValueError(
            f"distance must be from 0 to {PARTITION_BITS - 1}, not {distance}"
        )
    fingerprints = stage(rows.select("fingerprint").distinct(), "distinct")
    correlation = bit_correlations(fingerprints)
    partitions = np.array(group_bits(range(BITS), PARTITIONS, correlation))
    entries = _build_index_entries(fingerprints, partitions, distance)
    levels = _split_skewed_cells(
        entries, set(map(_build_bitmask, partitions)), distance, correlation, cell_rows
    )
    cells = reduce(DataFrame.unionByName, levels).selectExpr(
        "cell", "fingerprint", "is_probe", "signature = fingerprint AS is_indexed"
    )
    verify = partial(_verify_candidates, distance=distance)
    return stage(map_groups(cells, ["cell"], verify, "node long, group long"), "links")
