"""Parquet tables bucketed by a key, so that joins on that key do not shuffle them.

Spark only tracks bucketing in its catalog. A directory is therefore registered as an external
table just long enough to write it or plan a scan, so no persistent metastore is required. Other
readers see the files as plain Parquet.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from starsieve.functions.sql import quote, text
from starsieve.sources.filesystem import Location


class Buckets(NamedTuple):
    """Bucketing spec for an integer key. One task reads one bucket, so aim for about 1 GB each."""

    key: str
    number: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Buckets | None":
        """Return the spec if the physical plan is already hash-partitioned by the key, or None."""
        partitioning = (
            df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
        )
        match = re.fullmatch(
            rf"hashpartitioning\({re.escape(key)}#\w+, ([0-9]+)\)", partitioning
        )
        return cls(key, int(match[1])) if match else None

    @contextmanager
    def _as_table(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> Iterator[str]:
        table_name = f"starsieve_{uuid.uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({quote(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            f" CLUSTERED BY ({quote(self.key)}) INTO {self.number:d} BUCKETS"
            f" LOCATION {text(Location(spark, path).qualified())}"
        )
        try:
            yield table_name
        finally:
            # Dropping an external table removes the catalog entry but keeps the files.
            spark.sql(f"DROP TABLE {table_name}")

    def deal(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Repartition to one task and file per bucket, distributing null keys by ``spread_by``."""
        fallback_key = F.hash(quote(spread_by)).cast(df.schema[self.key].dataType)
        return df.repartition(self.number, coalesce(quote(self.key), fallback_key))

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Append rows to a bucketed directory. The partition column, if any, must come last."""
        Location(df.sparkSession, path).make_folder()
        with self._as_table(
            df.sparkSession, path, df.schema, partition_by
        ) as table_name:
            df.write.insertInto(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table written by `write`, or one of its partitions."""
        with self._as_table(spark, path, schema) as table_name:
            return spark.table(table_name)

    def left_join(self, bucketed_df: DataFrame, narrow_df: DataFrame) -> DataFrame:
        """Left join with a shuffle hash join, shuffling and hashing only the narrow side."""
        join_key = col(quote(self.key)).try_cast(bucketed_df.schema[self.key].dataType)
        build_df = narrow_df.withColumn(self.key, join_key).repartition(
            self.number, quote(self.key)
        )
        return bucketed_df.join(build_df.hint("shuffle_hash"), self.key, "left")
