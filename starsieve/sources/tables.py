"""Batch and streaming readers for Parquet tables, and a helper for small parameter tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.session import tune_session

FILES_PER_BATCH = 10_000

# A table of up to this size is often a single row group, which only one task can read.
SINGLE_TASK_MAX_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return tune_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if small so expensive per-row work uses all cores."""
    df = tune_session(spark).read.parquet(path)
    if (
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        > SINGLE_TASK_MAX_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, key)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, limiting the number of files per micro-batch."""
    reader = (
        tune_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid needing a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
