"""A deterministic train/test split with exact sizes that depends only on the row keys and a seed.

The test set is the ``ceil(test_size * n)`` rows with the smallest MD5 of ``'<seed>:<key>'``.
Unlike ``randomSplit``, this is stable across repartitioning and task retries, and every job that
applies the rule gets the same split. The rows themselves are never sorted or shuffled.

In a table without a key, a row is identified by its content hash and its index among duplicates.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, first, md5, struct, to_json, when

from starsieve.domain import ROW_ID, SEED, TARGET, TEST_SIZE
from starsieve.functions.numeric import round_to_bits
from starsieve.functions.sql import quote
from starsieve.operators.joins import skew_join
from starsieve.operators.series import present_columns, require_columns
from starsieve.session import run_concurrently, stage

# A double can represent the first 13 hexadecimal digits of a digest exactly.
DIGEST_DIGITS = 32
LEADING_DIGITS = 13

# Limits the histogram to 2**9 cells per power of two, so fewer than 27,000 in total.
CELL_BITS = 9

IDENTITY_COLUMN = "_identity"

# Duplicate rows are counted and then exploded again, at most this many per task at a time.
COPIES_PER_SLICE = 100_000

# By default, JSON would drop microseconds and depend on the session's time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def seeded_digest(key: str, seed: int) -> Column:
    """Return the MD5 digest of the seed and key, used as a reproducible random sort key."""
    return expr(f"md5(concat_ws(':', '{seed:d}', string({quote(key)})))")


def _build_digest_histogram(
    digests: DataFrame, test_size: float | Fraction
) -> list[dict]:
    """Bin digests into ordered cells, each with its ``size`` and its first and last prefix.

    Digests are uniformly distributed, so the cutoff is close to ``test_size`` of their range. Cells
    narrow towards that point, and the one containing the cutoff has about ``sqrt(n) / 1000`` rows.
    """
    expected_cutoff = math.floor(test_size * 16**LEADING_DIGITS)
    return (
        digests.selectExpr(
            f"bigint(conv(left(digest, {LEADING_DIGITS}), 16, 10)) AS prefix"
        )
        .selectExpr("prefix", f"double(prefix - {expected_cutoff}) AS distance")
        .groupBy(round_to_bits("distance", CELL_BITS).alias("cell"))
        .agg(
            expr("count(*) AS size"),
            expr("min(prefix) AS first"),
            expr("max(prefix) AS last"),
        )
        .toArrow()
        .sort_by("cell")
        .to_pylist()
    )


def _find_test_cutoff(digests: DataFrame, test_size: float | Fraction) -> str | None:
    """Find the inclusive upper bound of the test set's digests, in at most two scans of the key."""
    cells = _build_digest_histogram(digests, test_size)
    remaining = math.ceil(
        Fraction(str(test_size)) * sum(cell["size"] for cell in cells)
    )
    for cell in cells:
        if remaining <= cell["size"]:
            lower_bound = f"{cell['first']:0{LEADING_DIGITS}x}"
            upper_bound = f"{cell['last']:0{LEADING_DIGITS}x}".ljust(DIGEST_DIGITS, "f")
            if remaining == cell["size"]:
                return upper_bound
            cell_digests = digests.where(
                f"digest <= '{upper_bound}' AND digest >= '{lower_bound}'"
            )
            return cell_digests.orderBy("digest").take(remaining)[-1].digest
        remaining -= cell["size"]
    return None


def assign_split(
    frame: DataFrame, key: str = ROW_ID, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, either ``train`` or ``test``. Rows with the same key get the same split."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    digest = seeded_digest(key, seed)
    cutoff = _find_test_cutoff(frame.select(digest.alias("digest")), test_size)
    return frame.withColumn("split", when(digest <= cutoff, "test").otherwise("train"))


def assign_folds(
    frame: DataFrame, folds: int, key: str = ROW_ID, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. With unique keys, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")
    # Rehash so that the rows of a train or test subset spread over the whole digest range.
    digest = md5(seeded_digest(key, seed))
    digests = frame.select(digest.alias("digest"))
    searches = [
        partial(_find_test_cutoff, digests, Fraction(fold, folds))
        for fold in range(1, folds)
    ]
    above_cutoffs = [
        (digest > cutoff).cast("int")
        for cutoff in run_concurrently(frame.sparkSession, searches)
    ]
    return frame.withColumn("fold", sum(above_cutoffs))


def with_identity(frame: DataFrame) -> DataFrame:
    """Add `IDENTITY_COLUMN`, a unique key that depends only on row content and duplicate counts.

    Duplicates are pre-aggregated into a count before the shuffle, then exploded in slices and
    numbered. This avoids skew: even a table of identical rows is spread over all tasks.
    """
    digest = md5(to_json("row", _LOSSLESS_JSON_OPTIONS)).alias("digest")
    grouped = frame.select(struct("*").alias("row")).groupBy(digest)
    distinct_rows = stage(
        grouped.agg(count("*").alias("n"), first("row").alias("row")), "distinct"
    )
    slices = distinct_rows.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {COPIES_PER_SLICE}L)) AS first"
    )
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_slices = slices.where(col("n") > COPIES_PER_SLICE).repartition(
        num_partitions, "digest", "first"
    )
    copy_index_sql = (
        f"explode(sequence(first, least(first + {COPIES_PER_SLICE}, n) - 1)) AS copy"
    )
    return (
        slices.where(col("n") <= COPIES_PER_SLICE)
        .union(skewed_slices)
        .selectExpr("row", "digest", copy_index_sql)
        .selectExpr("row.*", f"digest || ':' || copy AS {IDENTITY_COLUMN}")
    )


def feature_columns(
    frame: DataFrame, target: str = TARGET, key: str | None = ROW_ID
) -> list[str]:
    """Return the feature names: every column except the key, ``split`` and the target."""
    return frame.drop(key or ROW_ID, "split", target).columns


def train_test_split(
    frame: DataFrame,
    target: str = TARGET,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Assign rows to train or test and select the key if any, ``split``, features and target.

    ``key`` defaults to ``row_id`` if that column exists. Tables without a key use `with_identity`,
    so duplicate rows are assigned independently and the sizes stay exact however many there are.
    An existing ``split`` column is replaced.
    """
    keys = [key] if key else present_columns(frame, [ROW_ID])
    require_columns(frame, [*keys, target])
    output_columns = [*keys, "split", *feature_columns(frame, target, key), target]
    keyed, key = (
        (frame, keys[0])
        if keys
        else (with_identity(frame.drop("split")), IDENTITY_COLUMN)
    )
    return assign_split(keyed, key, test_size, seed).select(*map(quote, output_columns))


def filter_train_rows(frame: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return frame.where("split = 'train'")


def filter_test_rows(frame: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return frame.where("split = 'test'")


def split_report(
    frame: DataFrame, target: str = TARGET, key: str | None = ROW_ID
) -> DataFrame:
    """Count the rows in the training and test sets. Both are reported even if empty."""
    stack_args = "'train', count_if(split = 'train'), 'test', count_if(split = 'test')"
    counts = frame.selectExpr(
        f"stack(2, {stack_args}) AS (split, n_rows)", "count(*) AS total"
    )
    return counts.selectExpr(
        "split",
        "n_rows",
        f"{len(feature_columns(frame, target, key))} AS n_features",
        "try_divide(100D * n_rows, total) AS pct",
    )


def split_leakage(
    frame: DataFrame, entity_key: str, features: Sequence[str]
) -> DataFrame:
    """Return the test rows with counts of matching training rows, to detect data leakage.

    ``n_same_object`` counts the training rows with the same ``entity_key`` (nulls never match), and
    ``n_same_features`` those with identical ``features`` (null-safe equality). ``leaked`` is true if
    either is positive. Training rows are aggregated before the join to avoid fan-out.
    """

    def add_match_count(
        test: DataFrame, train: DataFrame, join_keys: Sequence[str], count_column: str
    ) -> DataFrame:
        counts = train.groupBy(*map(quote, join_keys)).agg(
            count("*").alias(count_column)
        )
        return skew_join(test, counts, join_keys, "left", nulls_match=True).fillna(
            0, [count_column]
        )

    train = filter_train_rows(frame)
    train_with_entity = train.where(col(quote(entity_key)).isNotNull())
    test = stage(
        add_match_count(
            filter_test_rows(frame), train_with_entity, [entity_key], "n_same_object"
        ),
        "objects",
    )
    test = add_match_count(test, train, features, "n_same_features")
    return test.withColumn("leaked", expr("n_same_object + n_same_features > 0"))
