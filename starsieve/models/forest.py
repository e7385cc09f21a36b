"""Random forest regression whose result does not depend on how the rows are partitioned.

MLlib trains each tree across all tasks. By default its result depends on the partitioning in three
ways, so each is made deterministic up front, using only the row values:

- A row's weight in a tree's bootstrap sample comes from a hash of the seed, tree index and row key.
- Features are binned at fixed edges, so MLlib has no split thresholds to sample.
- The target is quantized to integer steps, so its sums are independent of summation order.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    transform,
    xxhash64,
)

from starsieve.domain import ROW_ID, SEED
from starsieve.functions.arrays import to_lists
from starsieve.functions.sql import number, quote
from starsieve.session import (
    cache_memory,
    cached,
    run_concurrently,
    make_scratch_path,
    workspace,
)
from starsieve.sources.releases import Release
from starsieve.sources.tables import create_small_table

# Approximate size of the hash-based sample used to compute bin edges. Training uses all rows.
EDGE_SAMPLE_ROWS = 20_000

# Number of quantization steps in the target range. This keeps even sums of squares exact in nodes
# of up to 2**17 rows, and ties between splits only occur in nodes that small.
TARGET_STEPS = 2**18

# Bounds on rows per task. A task sends aggregates for every tree node regardless of its row count,
# and needs about 300 bytes per row for sorting and caching.
FEWEST_TASK_ROWS = 100_000
MOST_TASK_ROWS = 650_000

# Limits on concurrent tree training: the fraction of cache memory used and the number of trees.
MEMORY_SHARE, MOST_GROWING_TREES = 0.75, 12

# MLlib samples ``maxBins`` squared rows to find the distinct values. At this value it reads all.
_MAX_BINS_WITHOUT_SAMPLING = math.isqrt(2**31 - 1)

# With ``maxBins`` set to this margin divided by a bin's weight fraction, the bin's count in MLlib's
# sample is more than nine standard deviations above zero.
_BIN_MARGIN = 16

# The probabilities that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. Larger forests gain little on the catalogue and cost proportionally more."""

    trees: int = 12
    depth: int = 9
    bins: int = 32
    rows_per_leaf: int = 5
    features_per_split: float = 0.6
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()

_METADATA_SCHEMA = (
    "features array<string>, edges array<array<double>>, n_train bigint, lowest double,"
    " highest double, settings struct<trees: int, depth: int, bins: int, rows_per_leaf: int,"
    " features_per_split: double, seed: bigint>"
)


def bootstrap_weight(key: str, tree: int, seed: int) -> Column:
    """Return a row's count in a tree's bootstrap sample, as a hash-based Poisson(1) draw."""
    hash_sql = f"shiftrightunsigned(xxhash64({seed:d}L, {tree:d}, {quote(key)}), 11)"
    return expr(
        " + ".join(
            f"double({hash_sql} >= {int(prob * 2**53)}L)" for prob in _POISSON_CDF
        )
    )


def compute_bin_edges(sample: np.ndarray, bins: int) -> list[float]:
    """Compute approximate equal-frequency bin edges. Low-cardinality data gets a bin per value."""
    values, counts = np.unique(sample, return_counts=True)
    if len(values) > bins:
        bin_indices = (2 * np.cumsum(counts) - counts) * bins // (2 * len(sample))
    else:
        bin_indices = np.arange(len(values))
    return (values[:-1] / 2 + values[1:] / 2)[np.diff(bin_indices) > 0].tolist()


def _bin(value: str, edges: Sequence[float], first: int = 0) -> str:
    """Build a SQL expression that finds a value's bin by binary search."""
    if not edges:
        return f"{first}D"
    mid = len(edges) // 2
    left_sql = _bin(value, edges[:mid], first)
    right_sql = _bin(value, edges[mid + 1 :], first + mid + 1)
    return f"if({value} <= {number(edges[mid])}, {left_sql}, {right_sql})"


def _bins(features: Sequence[str], edges: Sequence[Sequence[float]]) -> Column:
    bin_exprs = (
        _bin(f"double({quote(name)})", splits) for name, splits in zip(features, edges)
    )
    return expr(f"array({', '.join(bin_exprs)})")


def _as_vector(bins: Column, size: int) -> Column:
    return array_to_vector(bins).alias(
        "_bins", metadata={"ml_attr": {"num_attrs": size}}
    )


def _z_order(edges: Sequence[Sequence[float]]) -> Column:
    """Interleave the leading bits of ``_bins`` into a Z-order key that clusters similar rows."""
    bits = [
        f"((2 * bigint(_bins[{index}]) + 1) * {2**level} DIV {len(splits) + 1} & 1)"
        for level in range(5)
        for index, splits in enumerate(edges)
    ]
    return expr(
        " + ".join(
            f"shiftleft({bit}, {shift})" for bit, shift in zip(bits, range(62, 0, -1))
        )
    )


def _repartition_and_sort(
    binned_df: DataFrame, n_rows: int, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Repartition evenly across cores and sort by Z-order, so adjacent rows share a tree path."""
    n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * MOST_TASK_ROWS))
    n_partitions = min(n_cores * n_waves, math.ceil(n_rows / FEWEST_TASK_ROWS))
    return binned_df.repartition(n_partitions).sortWithinPartitions(_z_order(edges))


def _compute_max_bins(examples: DataFrame, weights: Sequence[Column]) -> list[int]:
    """Return the ``maxBins`` MLlib needs to find the lowest-weight bin in each tree's sample."""
    weight_cols = [f"_weight_{tree}" for tree in range(len(weights))]
    weighted_df = examples.withColumns(
        {"_bins": vector_to_array("_bins"), **dict(zip(weight_cols, weights))}
    )
    exploded_df = weighted_df.select(
        posexplode("_bins").alias("feature", "bin"), *weight_cols
    )
    sums_df = exploded_df.groupBy("feature", "bin").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    pdf = sums_df.toArrow().to_pandas()
    totals = pdf[pdf.feature == 0][weight_cols].sum()
    min_weights = pdf[pdf > 0][weight_cols].min()
    return [
        min(math.ceil(_BIN_MARGIN * ratio), _MAX_BINS_WITHOUT_SAMPLING)
        for ratio in totals / min_weights
    ]


def _max_concurrent_trees(spark: SparkSession, n_rows: int, n_features: int) -> int:
    """Return how many trees' samples fit in memory. MLlib rescans a sample at every tree level."""
    sample_bytes = (1 - _POISSON_CDF[0]) * n_rows * (100 + 4 * n_features)
    return min(
        max(int(MEMORY_SHARE * cache_memory(spark) / sample_bytes), 1),
        MOST_GROWING_TREES,
    )


def _grow(
    examples: DataFrame,
    tree: int,
    weight: Column,
    max_bins: int,
    settings: ForestSettings,
) -> RandomForestRegressionModel:
    estimator = RandomForestRegressor(
        featuresCol="_bins",
        labelCol="steps",
        weightCol="weight",
        predictionCol=f"_tree_{tree}",
        numTrees=1,
        bootstrap=False,
        maxDepth=settings.depth,
        maxBins=max_bins,
        minInstancesPerNode=settings.rows_per_leaf,
        featureSubsetStrategy=str(float(settings.features_per_split)),
        seed=int(np.random.default_rng([settings.seed % 2**64, tree]).integers(2**63)),
    )
    return estimator.fit(examples.withColumn("weight", weight).where("weight > 0"))


def _extract_node_arrays(
    spark: SparkSession, tree: RandomForestRegressionModel
) -> list[np.ndarray]:
    """Return each node's feature, threshold, two children and mean. A leaf points to itself."""
    # The means of internal nodes are only exposed in the saved model.
    path = make_scratch_path(spark, "tree")
    tree.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("nodeData.*")
    table = nodes_df.selectExpr(
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "if(leftChild < 0, id, leftChild) AS below",
        "if(rightChild < 0, id, rightChild) AS above",
        "prediction",
    ).toArrow()
    return [column.to_numpy() for column in table.sort_by("id").columns[1:]]


def _sum_predictions_by_depth(
    bins: Column, trees: Sequence[Sequence[np.ndarray]], depths: Sequence[int]
) -> Column:
    """Sum a row's node predictions across all trees, at each of the given depths."""

    def traverse_trees(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().reshape(len(batch), -1)
        rows = np.arange(len(batch))
        totals = np.zeros((max(depths) + 1, len(batch)))
        for feature, threshold, left, right, mean in trees:
            node = np.zeros_like(rows)
            for total in totals:
                total += mean[node]
                node = np.where(
                    values[rows, feature[node]] <= threshold[node],
                    left[node],
                    right[node],
                )
        return to_lists(totals[list(depths)].T)

    return arrow_udf(traverse_trees, "array<double>")(bins)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. If fitted on no rows, it has no trees and returns no predictions."""

    trees: Sequence[RandomForestRegressionModel]
    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    n_train: int
    lowest: float | None
    highest: float | None
    settings: ForestSettings

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        target: str,
        settings: ForestSettings = DEFAULT_SETTINGS,
        key: str = ROW_ID,
    ) -> "Forest":
        """Fit on all rows with no missing key, feature or target values.

        Trains as many trees concurrently as executor memory allows, so fit large forests
        sequentially. A tree whose bootstrap sample is empty falls back to using every row once.
        """
        spark = train.sparkSession
        valid_df = train.select(*map(quote, [key, *features, target])).dropna()
        weights = [
            bootstrap_weight(key, tree, settings.seed) for tree in range(settings.trees)
        ]
        y = col(quote(target)).cast("double")
        n_train, y_min, y_max, *max_weights = valid_df.agg(
            count("*"), F.min(y), F.max(y), *map(F.max, weights)
        ).first()
        if not n_train:
            return cls([], list(features), [], 0, None, None, settings)

        hash_bucket = pmod(xxhash64(lit(settings.seed), "*"), lit(n_train))
        sample = valid_df.where(hash_bucket < EDGE_SAMPLE_ROWS).distinct().toArrow()
        edges = [
            compute_bin_edges(np.array(sample[name], float), settings.bins)
            for name in features
        ]
        y_quantized = rint((y - y_min) / (y_max - y_min or 1) * TARGET_STEPS).alias(
            "steps"
        )
        binned_df = valid_df.select(
            quote(key), _bins(features, edges).alias("_bins"), y_quantized
        )
        vector = _as_vector(col("_bins"), len(features))
        examples = _repartition_and_sort(binned_df, n_train, edges).select(
            quote(key), vector, "steps"
        )
        weights = [
            weight if max_weight else lit(1.0)
            for weight, max_weight in zip(weights, max_weights)
        ]
        # Reserve memory for the bootstrap samples, which are far slower to read from disk.
        with cached(examples, StorageLevel.DISK_ONLY):
            tree_args = zip(
                range(settings.trees), weights, _compute_max_bins(examples, weights)
            )
            jobs = [partial(_grow, examples, *args, settings) for args in tree_args]
            trees = run_concurrently(
                spark, jobs, _max_concurrent_trees(spark, n_train, len(features))
            )
        return cls(trees, list(features), edges, n_train, y_min, y_max, settings)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping rows with missing features."""
        if not self.trees:
            return rows.withColumn("prediction", expr(number(None))).limit(0)
        valid_df = rows.dropna(subset=[*map(quote, self.features)])
        vector = _as_vector(_bins(self.features, self.edges), len(self.features))
        scored_df = valid_df.select("*", vector)
        for tree in self.trees:
            scored_df = tree.transform(scored_df)
        prediction_cols = [f"_tree_{tree}" for tree in range(len(self.trees))]
        total = aggregate(array(*prediction_cols), lit(0.0), lambda acc, x: acc + x)
        return scored_df.withColumn("prediction", self._mean(total)).drop(
            "_bins", *prediction_cols
        )

    def predict_by_depth(self, rows: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Add ``predictions``: the `predict` result for a forest trained to each given depth.

        Trees are trained level by level, so a shallower forest is a truncation of this one.
        """
        if not 0 <= min(depths) <= max(depths) <= self.settings.depth:
            raise ValueError(
                f"depths must lie between 0 and {self.settings.depth}, not {depths}"
            )
        if not self.trees:
            return rows.withColumn("predictions", array(expr(number(None)))).limit(0)
        spark = rows.sparkSession
        with workspace(spark):
            nodes = run_concurrently(
                spark,
                [partial(_extract_node_arrays, spark, tree) for tree in self.trees],
            )
        valid_df = rows.dropna(subset=[*map(quote, self.features)])
        totals = _sum_predictions_by_depth(
            _bins(self.features, self.edges), nodes, depths
        )
        scored_df = valid_df.withColumn("predictions", totals)
        return scored_df.withColumn("predictions", transform("predictions", self._mean))

    def _mean(self, prediction_sum: Column) -> Column:
        """Convert the sum of quantized tree predictions to a mean on the original target scale."""
        fraction = prediction_sum / (len(self.trees) * TARGET_STEPS)
        # Clamp, because rounding can push the average just outside the observed target range.
        return least(
            self.lowest + fraction * (self.highest - self.lowest), lit(self.highest)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalized feature importances (variance reduction), averaged over trees."""
        per_tree = (tree.featureImportances.toArray() for tree in self.trees)
        totals = sum(per_tree, np.zeros(len(self.features)))
        normalized = totals / (totals.sum() or 1)
        rows = [
            (name, self.n_train, score)
            for name, score in zip(self.features, normalized)
        ]
        return create_small_table(
            spark, rows, "feature string, n_train bigint, importance double"
        )

    def save(self, release: Release) -> None:
        """Write the trees and a ``forest`` table of features, bins, target range and settings."""
        metadata = self.features, self.edges, self.n_train, self.lowest, self.highest
        metadata_df = create_small_table(
            release.spark, [(*metadata, asdict(self.settings))], _METADATA_SCHEMA
        )
        model_dir = release.model_path("forest")
        jobs = [
            partial(tree.save, f"{model_dir}/{index}")
            for index, tree in enumerate(self.trees)
        ]
        run_concurrently(
            release.spark, [partial(release.write, "forest", metadata_df), *jobs]
        )

    @classmethod
    def load(cls, release: Release) -> "Forest":
        """Load a model written by `save`."""
        metadata = release.read("forest").first()
        settings = ForestSettings(**metadata.settings.asDict())
        paths = (
            f"{release.model_path('forest')}/{index}" for index in range(settings.trees)
        )
        jobs = [partial(RandomForestRegressionModel.load, path) for path in paths]
        trees = run_concurrently(release.spark, jobs) if metadata.n_train else []
        return cls(trees, **metadata.asDict() | {"settings": settings})
