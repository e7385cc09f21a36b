"""Skew-aware joins for tables where one key accounts for a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starsieve.functions.sql import quote
from starsieve.session import cached, stage
from starsieve.sources.tables import create_small_table

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20

# A key that would produce more rows than this in one task is split into salt buckets.
ROWS_PER_SLICE = 2_000_000

# Maximum number of hot keys to salt, largest first. Any other key is either below the threshold or
# accounts for less than 1/100,000 of the join's work, which no cluster could parallelise further.
MOST_HOT_KEYS = 100_000


def _right_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_right_key_{index}" for index, key in enumerate(keys)}


def _with_common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, since equal values of different types hash differently."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return left, right
    common_schema = (
        left.select(*map(quote, keys)).union(right.select(*map(quote, keys))).schema
    )
    casts = {
        field.name: col(quote(field.name)).cast(field.dataType)
        for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = _right_key_aliases(keys)
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_with_salted_nulls(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Left or anti join on an integer key, salting null left keys to spread them across tasks."""
    salt_sql = f"xxhash64({', '.join(map(quote, left.columns))})"
    condition = (
        f"coalesce({quote(key)}, {salt_sql}) = _right_key AND {quote(key)} IS NOT NULL"
    )
    renamed_right = right.withColumnRenamed(key, "_right_key")
    return left.join(renamed_right, expr(condition), how).drop("_right_key")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Inner or left join two large tables, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed partition when a side comes directly from an
    aggregation, so the keys are counted first. Rows with hot keys are assigned to salt buckets, and
    their matching rows are replicated once per bucket. Without hot keys this is a regular join.
    Both sides are read twice, so `stage` any input that is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    left, right = _with_common_key_types(left, right, keys)
    join_fn = join_null_safe if nulls_match else _join_unsalted
    bucket_counts = _find_hot_keys(
        left, right if how == "inner" else right.limit(0), keys
    )
    if not bucket_counts:
        return join_fn(left, right, keys, how)
    hot_keys = create_small_table(
        left.sparkSession,
        bucket_counts,
        "_key long, _left_slices long, _right_slices long",
    )
    left = _add_salt(left, hot_keys, keys, own="_left", other="_right")
    right = _add_salt(right, hot_keys, keys, own="_right", other="_left")
    return join_fn(left, right, [*keys, "_left", "_right"], how).drop("_left", "_right")


def _join_unsalted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL to hash the join key. A collision with a hot key only causes harmless salting."""
    return f"xxhash64({', '.join(map(quote, keys))})"


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple[int, int, int]]:
    """Return the hash of each hot key with the number of salt buckets for each side."""
    hashes = left.selectExpr(f"{_key_hash_sql(keys)} AS key", "true AS is_left").union(
        right.selectExpr(_key_hash_sql(keys), "false")
    )
    key_counts = hashes.groupBy("key").agg(
        expr("greatest(count_if(is_left), 1) AS n_left"),
        expr("greatest(count_if(NOT is_left), 1) AS n_right"),
    )
    estimated_rows = expr("double(n_left) * n_right")
    hot_keys = (
        key_counts.where(estimated_rows > ROWS_PER_SLICE)
        .orderBy(estimated_rows.desc(), "key")
        .limit(MOST_HOT_KEYS)
    )

    bucket_counts = []
    for key_hash, n_left, n_right in hot_keys.collect():
        right_buckets = math.ceil(n_right / ROWS_PER_SLICE)
        n_tasks = n_left * n_right / ROWS_PER_SLICE
        bucket_counts.append(
            (key_hash, math.ceil(n_tasks / right_buckets), right_buckets)
        )
    return bucket_counts


def _add_salt(
    side: DataFrame, hot: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket on the other side."""
    columns = [*map(quote, side.columns)]
    # The partition ID separates identical rows. Unlike a random salt, it is deterministic
    # across task retries.
    salt_sql = f"xxhash64({', '.join(columns)}, spark_partition_id()) AS _salt"
    salted = side.selectExpr("*", f"{_key_hash_sql(keys)} AS _key", salt_sql)
    return salted.join(broadcast(hot), "_key", "left").selectExpr(
        *columns,
        f"pmod(_salt, coalesce({own}_slices, 1)) AS {own}",
        f"explode(sequence(0L, coalesce({other}_slices, 1) - 1)) AS {other}",
    )


@dataclass(frozen=True)
class Lookup:
    """Per-group results, materialised once so they can be joined back to the source rows.

    The number of groups is not known in advance. Small results are broadcast; larger ones are
    staged in the shared directory and joined with `skew_join`.
    """

    frame: DataFrame
    is_small: bool

    @classmethod
    def of(cls, frame: DataFrame) -> "Lookup":
        """Materialise a DataFrame once: collect it to the driver if small, otherwise stage it."""
        with cached(frame):
            head = frame.limit(BROADCAST_ROWS + 1).toArrow()
            if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
                return cls(stage(frame, "lookup"), is_small=False)
        return cls(
            frame.sparkSession.createDataFrame(head, frame.schema), is_small=True
        )

    def where(self, condition: str) -> "Lookup":
        """Filter the lookup by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Derive columns lazily, without running a job. ``transform`` must not add rows."""
        return replace(self, frame=transform(self.frame))

    def any(self, condition: str) -> bool:
        """Return whether any row matches a SQL condition."""
        return not self.frame.where(condition).isEmpty()

    def attach_to(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join the lookup to ``rows`` using null-safe equality."""
        if not self.is_small:
            return skew_join(rows, self.frame, keys, nulls_match=True)
        rows, lookup_df = _with_common_key_types(rows, self.frame, keys)
        # Broadcast hash joins probe several times faster on a single long than on any other key.
        # The original keys are still compared, inside ``least`` to keep them out of the probe key.
        aliases = _right_key_aliases(keys)
        key_comparisons = ", ".join(
            f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
        )
        condition = (
            f"xxhash64({', '.join(map(quote, keys))}) = xxhash64({', '.join(aliases.values())})"
            f" AND least(true, {key_comparisons})"
        )
        lookup_df = broadcast(lookup_df.withColumnsRenamed(aliases))
        return rows.join(lookup_df, expr(condition)).drop(*aliases.values())
