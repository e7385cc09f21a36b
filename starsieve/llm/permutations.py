"""A permutation-based inverted index for vector search (Amato and Savino, 2008).

Each vector is represented by its nearest *pivots* in order, since nearby vectors rank the pivots
similarly. The index is partitioned by vector: a *segment* holds a few thousand vectors and an
inverted file that maps each pivot to the vectors that rank it and its position in their rankings.
This keeps posting lists short even for frequent pivots, avoids a shuffle at build time, and lets
each segment be searched locally. Identical vectors are deduplicated within a segment, so large
groups of duplicates are cheap to store and index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import FloatType

from starsieve.functions.arrays import to_lists
from starsieve.llm import ragged
from starsieve.llm.batches import arrow_schema, to_batch
from starsieve.llm.vectors import rebatch_by_rows, is_finite, to_matrix
from starsieve.sources.releases import Release, publish

PIVOTS = 2048
PREFIX = 64

# Number of additional vectors sampled for use as trial queries.
PROBES = 256

SEGMENT_ROWS = 4096
SEGMENT_VALUES = 2**19
DISTANCES_PER_STEP = 2**19


@dataclass(frozen=True)
class Pivots:
    """The reference points and the number of nearest pivots used to represent a vector."""

    points: np.ndarray
    prefix: int

    @property
    def length(self) -> int:
        return self.points.shape[1]

    @property
    def greatest_footrule(self) -> int:
        """The maximum footrule distance, reached when two permutations share no pivot."""
        return self.prefix * (self.prefix + 1)

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of pivot indices per vector, nearest first."""
        centroid = self.points.mean(0)
        points = self.points - centroid
        half_sq_norms = (points**2).sum(1) / 2
        step = max(DISTANCES_PER_STEP // len(points), 1)
        chunks = []
        for start in range(0, len(vectors), step):
            distance_scores = (
                half_sq_norms - (vectors[start : start + step] - centroid) @ points.T
            )
            nearest = np.argpartition(distance_scores, self.prefix - 1)[
                :, : self.prefix
            ]
            order = np.take_along_axis(distance_scores, nearest, 1).argsort()
            chunks.append(np.take_along_axis(nearest, order, 1).astype(np.int32))
        return np.concatenate(chunks)


@dataclass(frozen=True)
class Segment:
    """Distinct vectors and their inverted file. Pivot p's posting list starts at ``bounds[p]``.

    ``ids`` is grouped by vector and sorted within each group; ``copies`` holds the group sizes.
    """

    ids: np.ndarray
    vectors: np.ndarray
    copies: np.ndarray
    bounds: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> "Segment":
        vector_bytes = (
            np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        )
        _, first_indices, groups = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        unique_indices, copies = np.unique(first_indices[groups], return_counts=True)
        ids = ids[np.lexsort((ids, first_indices[groups]))]
        vectors = vectors[unique_indices]
        pivot_ids = pivots.permutations(vectors).ravel()
        bounds = ragged.offsets(np.bincount(pivot_ids, minlength=len(pivots.points)))
        members, positions = np.divmod(pivot_ids.argsort(kind="stable"), pivots.prefix)
        return cls(ids, vectors, copies, bounds, members, positions)

    @classmethod
    def all_in(cls, batch: pa.RecordBatch) -> Iterator["Segment"]:
        """Deserialize each row of a batch into a segment."""
        for row in zip(*batch.columns):
            ids, values, copies, *postings = (np.asarray(field.values) for field in row)
            yield cls(
                ids, values.astype(float).reshape(len(copies), -1), copies, *postings
            )

    def count_postings(self, permutations: np.ndarray) -> np.ndarray:
        """Return the posting list length for each pivot in each permutation."""
        return np.diff(self.bounds)[permutations]

    def footrules(self, permutations: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule between each permutation and member using only the postings.

        The footrule sums the absolute rank differences of the pivots, with a missing pivot ranked
        at ``prefix``. Each shared pivot therefore subtracts ``2 * (prefix - max(rank_a, rank_b))``
        from the maximum distance.
        """
        (n_queries, prefix), n_members = permutations.shape, len(self.vectors)
        sizes = self.count_postings(permutations)
        indices = ragged.concat_ranges(self.bounds[permutations.ravel()], sizes.ravel())
        query_ranks = np.tile(np.arange(prefix, dtype=np.int16), n_queries).repeat(
            sizes.ravel()
        )
        pair_ids = (np.arange(n_queries) * n_members).repeat(
            sizes.sum(1)
        ) + self.members[indices]
        weights = prefix - np.maximum(query_ranks, self.positions[indices])
        overlap = np.bincount(pair_ids, weights, n_queries * n_members)
        return prefix * (prefix + 1) - 2 * overlap.astype(np.int32).reshape(
            n_queries, -1
        )


@dataclass(frozen=True)
class PermutationIndex:
    """A persisted index, reusable across searches. ``probes`` is a sample of the indexed rows."""

    pivots: Pivots
    probes: pa.Table
    segments: DataFrame

    @classmethod
    def load(cls, release: Release) -> "PermutationIndex":
        return cls(
            *_split_pivots_and_probes(release.read("sample")), release.read("segments")
        )


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_float32 = df.select("embedding").schema[0].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_zero = expr("array_min(embedding) = 0 AND array_max(embedding) = 0")
    return df.select(col("vec_id").cast("long"), vector).where(
        isnotnull("vec_id") & is_finite("embedding") & ~is_zero
    )


def _profile_vectors(df: DataFrame) -> tuple[int, int]:
    """Return the most common vector length (longest on ties) and its approximate distinct count."""
    length_counts = df.groupBy(array_size("embedding").alias("length")).agg(
        count("*").alias("n"),
        expr("approx_count_distinct(xxhash64(embedding)) AS n_distinct"),
    )
    most_common = length_counts.orderBy(desc("n"), desc("length")).first()
    return (most_common.length, most_common.n_distinct) if most_common else (0, 0)


def _sample_distinct_vectors(df: DataFrame, size: int, n_distinct: int) -> DataFrame:
    """Sample the ``size`` distinct vectors with the smallest hashes.

    A prefilter limits the shuffle to roughly twice the sample size.
    """
    hashed = df.withColumn("draw", shiftrightunsigned(xxhash64("embedding"), 1))
    candidates = hashed.where(col("draw") / 2.0**63 * n_distinct <= 2 * size + 16)
    distinct = candidates.groupBy("draw", "embedding").agg(
        F.min("vec_id").alias("vec_id")
    )
    return distinct.orderBy("draw").limit(size)


def _split_pivots_and_probes(sample: DataFrame) -> tuple[Pivots, pa.Table]:
    table = sample.toArrow().sort_by("draw")
    if not len(table):
        return Pivots(np.zeros((0, 0)), 0), table
    first_row = table[:1].to_pylist()[0]
    points = to_matrix(
        table["embedding"][: first_row["n_pivots"]], len(first_row["embedding"])
    )
    return Pivots(points, min(first_row["prefix"], len(points))), table[-PROBES:]


def build_index(
    embeddings: DataFrame,
    output: str,
    n_pivots: int = PIVOTS,
    prefix: int = PREFIX,
    segment_rows: int = SEGMENT_ROWS,
) -> PermutationIndex:
    """Build and publish an index of all valid embeddings with the most common vector length.

    Rows are validated by `filter_valid_embeddings`. Only the pivots are sampled: ``n_pivots``
    distinct vectors are chosen by hash. More pivots mean shorter posting lists and faster
    searches, but a more expensive build.
    """
    if n_pivots < 1 or not 0 < prefix < 2**15 or not 0 < segment_rows < 2**15:
        raise ValueError(
            "n_pivots must be positive, and prefix and segment_rows below 32768 too"
        )
    valid_df = filter_valid_embeddings(embeddings)
    length, n_distinct = _profile_vectors(valid_df)
    valid_df = valid_df.where(array_size("embedding") == length)
    schema = (
        f"ids array<long>, vectors {valid_df.schema['embedding'].dataType.simpleString()},"
        " copies array<int>, bounds array<int>, members array<short>, positions array<short>"
    )
    pa_schema = arrow_schema(schema)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(
            batches, min(segment_rows, SEGMENT_VALUES // length + 1)
        ):
            vectors = to_matrix(batch["embedding"], length)
            segment = Segment.of(batch["vec_id"].to_numpy(), vectors, pivots)
            yield to_batch(
                [to_lists(array[None]) for array in vars(segment).values()], pa_schema
            )

    settings = {"n_pivots": lit(n_pivots), "prefix": lit(prefix)}
    sample = _sample_distinct_vectors(
        valid_df, n_pivots + PROBES, n_distinct
    ).withColumns(settings)
    with publish(embeddings.sparkSession, output) as release:
        pivots, probes = _split_pivots_and_probes(release.write("sample", sample))
        segments = valid_df.mapInArrow(build_segments, schema)
        segments = release.write("segments", segments if length else segments.limit(0))
    return PermutationIndex(pivots, probes, segments)
