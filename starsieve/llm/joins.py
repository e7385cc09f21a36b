"""Helpers for joining a corpus with tables derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starsieve.llm.batches import text_or_empty

# Broadcast threshold in rows. For a table with a few numeric columns, this is tens of MB.
BROADCAST_ROWS = 500_000

# Rows with the same join key are spread across at most this many tasks.
SALT_BUCKETS = 1024


def salt(*columns: str) -> Column:
    """Hash ``columns`` into `SALT_BUCKETS` buckets, so task retries assign the same salts."""
    return pmod(xxhash64(*columns), lit(SALT_BUCKETS))


def with_join_hint(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast or shuffle hash join hint to suit.

    Both strategies avoid sorting the other side of the join, which may contain the texts.
    """
    return table.hint(
        "broadcast" if table.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty())


def with_rows(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep documents matching a materialized table on ``doc_id`` (null-safe) and ``text_hash``."""
    return _join_on_id_and_hash(documents, doc_keys, "left_semi")


def anti_join_documents(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop documents matching a materialized table on ``doc_id`` (null-safe) and ``text_hash``."""
    return _join_on_id_and_hash(documents, doc_keys, "left_anti")


def _join_on_id_and_hash(
    documents: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    keys = with_join_hint(
        doc_keys.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    )
    same_id = documents["doc_id"].eqNullSafe(keys["listed_id"])
    return documents.join(keys, same_id & (text_hash() == keys["listed_hash"]), how)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join materialized, arbitrarily skewed rows to a lookup table with one row per key.

    The rows are salted by ``spread_by``. Each lookup row is replicated only to the salts present
    for its key, so rare keys cost nothing extra and a hot key is spread over `SALT_BUCKETS` tasks.
    """
    salted = rows.withColumn("salt", salt(spread_by))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")
