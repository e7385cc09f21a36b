"""Approximate nearest neighbour search by Euclidean distance, using a `PermutationIndex`.

The inverted files rank a segment's vectors by their footrule distance to a query. All candidates
within a *radius*, with no limit on their number, are then reranked by exact distance. The radius is
calibrated on probe vectors as the smallest that reaches the target recall. Data without structure
therefore increases run time rather than reducing recall.

Queries are broadcast in blocks of bounded size, and each task keeps only the top k per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    row_number,
    spark_partition_id,
)

from starsieve.llm import ragged
from starsieve.llm.batches import arrow_schema, to_batch
from starsieve.llm.permutations import (
    PermutationIndex,
    Segment,
    filter_valid_embeddings,
)
from starsieve.llm.vectors import to_matrix
from starsieve.session import make_scratch_path, stage
from starsieve.sources.tables import create_small_table

DEFAULT_K = 10
RECALL = 0.98

BLOCK_BYTES = 32 * 2**20
POSTINGS_PER_STEP = 2**19
VALUES_PER_STEP = 2**16

RESULT_SCHEMA = "query_id long, rank int, vec_id long, distance double"
_CANDIDATE_SCHEMA = (
    "query int, query_id long, vec_id long, distance double, footrule int"
)


@dataclass(frozen=True)
class _Shortlists:
    """The running top-k candidates per query, nearest first. Empty slots have a footrule of -1."""

    ids: np.ndarray
    distances: np.ndarray
    footrules: np.ndarray

    @classmethod
    def empty(cls, *shape: int) -> "_Shortlists":
        return cls(
            *(np.full(shape, value) for value in (np.iinfo(np.int64).max, np.inf, -1))
        )

    def offer(self, query_indices: np.ndarray, *candidates: np.ndarray) -> None:
        """Merge candidates into the top k, given their query indices, ids, distances and footrules."""
        k = self.ids.shape[1]
        arrays = (self.ids, self.distances, self.footrules)
        affected, counts = np.unique(query_indices, return_counts=True)
        merged = [np.append(old[affected], new) for old, new in zip(arrays, candidates)]
        order = np.lexsort((*merged[:2], np.append(affected.repeat(k), query_indices)))
        top_indices = order[ragged.offsets(counts + k)[:-1, None] + np.arange(k)]
        for array, values in zip(arrays, merged):
            array[affected] = values[top_indices]


def _compute_pair_distances(
    left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute each row pair's distance from its differences, so equal vectors tie exactly."""
    sq_distances = np.empty(len(pairs[0]))
    chunk_size = max(VALUES_PER_STEP // left.shape[1], 1)
    for start in range(0, len(sq_distances), chunk_size):
        chunk = slice(start, start + chunk_size)
        differences = left[pairs[0][chunk]] - right[pairs[1][chunk]]
        sq_distances[chunk] = np.square(differences, out=differences).sum(1)
    return np.sqrt(sq_distances)


def _search_segment(
    segment: Segment, block: tuple, radius: int, top_k: _Shortlists
) -> None:
    query_ids, vectors, permutations = block
    # Duplicate vectors tie, so only their first k ids can qualify once self-matches are excluded.
    max_self_matches = np.unique_counts(segment.ids).counts.max()
    candidate_counts = np.minimum(segment.copies, top_k.ids.shape[1] + max_self_matches)
    id_offsets = ragged.offsets(segment.copies)
    query_costs = segment.count_postings(permutations).sum(1) + len(segment.vectors)
    for chunk in ragged.batch_slices(query_costs, POSTINGS_PER_STEP):
        footrules = segment.footrules(permutations[chunk])
        pairs = (footrules <= radius).nonzero()
        query_indices = chunk.start + pairs[0]
        vector_indices = pairs[1]
        distances = _compute_pair_distances(vectors[chunk], segment.vectors, pairs)
        hits = np.flatnonzero(distances <= top_k.distances[query_indices, -1])
        sizes = candidate_counts[vector_indices[hits]]
        hit_ids = segment.ids[
            ragged.concat_ranges(id_offsets[vector_indices[hits]], sizes)
        ]
        not_self = hit_ids != query_ids[query_indices[hits]].repeat(sizes)
        hits = hits.repeat(sizes)[not_self]
        top_k.offer(
            query_indices[hits],
            hit_ids[not_self],
            distances[hits],
            footrules[pairs][hits],
        )


def _search_block(
    index: PermutationIndex, queries: pa.Table, k: int, radius: int
) -> DataFrame:
    """Stage each query's top k rows within the radius, keyed by its position in the block."""
    vectors = to_matrix(queries["embedding"], index.pivots.length)
    block = queries["vec_id"].to_numpy(), vectors, index.pivots.permutations(vectors)
    broadcast_block = index.segments.sparkSession.sparkContext.broadcast(block)
    schema = arrow_schema(_CANDIDATE_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_block.value[0]
        top_k = _Shortlists.empty(len(query_ids), k)
        for batch in batches:
            for segment in Segment.all_in(batch):
                _search_segment(segment, broadcast_block.value, radius, top_k)
        filled = (top_k.footrules >= 0).nonzero()
        columns = (
            array[filled] for array in (top_k.ids, top_k.distances, top_k.footrules)
        )
        yield to_batch([filled[0], query_ids[filled[0]], *columns], schema)

    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    ranked = index.segments.mapInArrow(search_partition, _CANDIDATE_SCHEMA).withColumn(
        "rank", rank
    )
    nearest = stage(ranked.where(col("rank") <= k), "nearest")
    broadcast_block.destroy()
    return nearest


def _search_block_with_fallback(
    index: PermutationIndex, queries: pa.Table, k: int, radius: int
) -> DataFrame:
    """Search within the radius, then exhaustively for queries with fewer than ``k`` results."""
    results = _search_block(index, queries, k, radius)
    complete = results.where(col("rank") == k).select("query")
    incomplete = np.setdiff1d(np.arange(len(queries)), complete.toArrow()["query"])
    if not len(incomplete):
        return results
    fallback = _search_block(
        index, queries.take(incomplete), k, index.pivots.greatest_footrule
    )
    return results.join(broadcast(complete), "query", "left_semi").union(fallback)


def estimate_search_radius(
    index: PermutationIndex, k: int = DEFAULT_K, recall: float = RECALL
) -> int:
    """Return the footrule radius that reaches ``recall`` on the probes' exact top ``k``."""
    max_radius = index.pivots.greatest_footrule
    if recall >= 1 or not len(index.probes):
        return max_radius
    footrules = _search_block(index, index.probes, k, max_radius).toArrow()["footrule"]
    return (
        int(np.quantile(footrules, recall, method="higher"))
        if len(footrules)
        else max_radius
    )


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = DEFAULT_K,
    recall: float = RECALL,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``distance``.

    ``recall`` is the approximate fraction of true neighbours returned; at 1 the search is exact.
    Distances are always exact, in double precision, and ties go to the smaller id. Rows with the
    query's own id are excluded, and fewer than ``k`` are returned only if the index has no more.

    Query and index rows are skipped if the id is null, or if the vector is null, empty, zero, of
    the wrong dimension or has a null or non-finite entry. Neither side is deduplicated: each
    occurrence is treated as a separate row. Other columns are ignored, and an empty query table or
    index returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    spark, pivots = queries.sparkSession, index.pivots
    valid_queries = filter_valid_embeddings(queries).where(
        array_size("embedding") == pivots.length
    )
    query_bytes = 8 * pivots.length + 4 * pivots.prefix + 24 * k
    n_blocks = math.ceil(valid_queries.count() * query_bytes / BLOCK_BYTES)
    empty_df = create_small_table(spark, [], RESULT_SCHEMA)
    if not n_blocks:
        return empty_df

    # Round-robin partitioning, unlike hashing, bounds block size even with many duplicate queries.
    scratch_dir = make_scratch_path(spark, "neighbours")
    blocks = valid_queries.repartition(n_blocks).withColumn(
        "block", spark_partition_id()
    )
    blocks.write.parquet(f"{scratch_dir}/queries", partitionBy="block")
    blocks = spark.read.schema(blocks.schema).parquet(f"{scratch_dir}/queries")
    radius = estimate_search_radius(index, k, recall)
    for block_id in range(n_blocks):
        if len(block := blocks.where(col("block") == block_id).toArrow()):
            results = _search_block_with_fallback(index, block, k, radius).select(
                empty_df.columns
            )
            results.write.parquet(f"{scratch_dir}/answers", mode="append")
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{scratch_dir}/answers")
