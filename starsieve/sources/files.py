"""Distributed file listing and reading.

Spark's built-in file sources hold the entire listing on the driver, and skip empty files and names
that start with a dot or an underscore. Here, tasks list the tree breadth-first into a DataFrame,
and other tasks read the listed files. Both use the session's Hadoop configuration and credentials.
"""

import math
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsieve.functions.java import create_java_instance
from starsieve.session import stage
from starsieve.sources.filesystem import Location
from starsieve.sources.tables import create_small_table

# Target input size per task, and the estimated cost in bytes of opening a file.
BYTES_PER_TASK = 128 * 2**20
FILE_OPEN_COST_BYTES = 64 * 2**10

# Non-data files left by Hadoop, Spark and desktop systems: markers, checksums, uncommitted output.
METADATA_PATH_PATTERN = r"(?:\A|/)(?:(?:_SUCCESS|\.DS_Store|\.[^/]*\.crc)\z|_temporary/[0-9]+/|_spark_metadata/)"

_ENTRY_SCHEMA = "location string, path string, is_folder boolean, matches boolean, length long, modified long"


def flat_map(df: DataFrame, java_class: str, schema: str) -> DataFrame:
    """Apply one of the library's Java flatMap functions that access the file system."""
    spark = df.sparkSession
    jvm = df.sparkSession._jvm.org.apache.spark
    java_fn = create_java_instance(spark, java_class)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    java_fn.configure(jvm.util.SerializableConfiguration(hadoop_conf))
    encoder = jvm.sql.Encoders.row(jvm.sql.types.StructType.fromDDL(schema))
    return DataFrame(df._jdf.flatMap(java_fn, encoder), spark)


def _split_glob_path(spark: SparkSession, path: str) -> tuple[Location, list[str]]:
    """Split a path before its first wildcard segment, unless the literal path exists."""
    glob_match = re.search(r"[^/]*[*?\[{].*", path)
    if glob_match and not Location(spark, path).exists():
        return Location(spark, path[: glob_match.start()] or "."), glob_match[0].rstrip(
            "/"
        ).split("/")
    return Location(spark, path), []


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List a single file, or all files under a directory or glob whose names match a pattern.

    Returns the absolute ``location``, the relative ``path``, ``length`` and ``modified_at``.
    """
    root, globs = _split_glob_path(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"No folder or file {path}")
    directories = create_small_table(
        spark, [(root.qualified(), "")], "location string, prefix string"
    )
    files_by_level = []
    while not files_by_level or not directories.isEmpty():
        glob = globs.pop(0) if globs else None
        repartitioned_df = directories.repartition(
            spark.sparkContext.defaultParallelism, "location"
        )
        list_requests = (
            repartitioned_df if files_by_level else directories
        ).withColumn("pattern", lit(glob or pattern))
        entries = stage(
            flat_map(list_requests, "FolderLister", _ENTRY_SCHEMA), "listing"
        )
        files_by_level.append(
            entries.where("false" if globs else "matches AND NOT is_folder")
        )
        subdirectories = entries.where("is_folder AND matches" if glob else "is_folder")
        directories = subdirectories.selectExpr("location", "path || '/' AS prefix")
    files = reduce(DataFrame.union, files_by_level)
    return files.selectExpr(
        "location", "path", "length", "timestamp_millis(modified) modified_at"
    )


def list_data_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Like `list_files`, but exclude paths that match `METADATA_PATH_PATTERN`."""
    return list_files(spark, path, pattern).where(
        ~col("path").rlike(METADATA_PATH_PATTERN)
    )


def fingerprint_files(files: DataFrame) -> str:
    """Return a fingerprint that changes when a file is added, removed, resized or touched."""
    hash_sql = "xxhash64(location, path, length, modified_at)"
    n_files, hash_sum = files.selectExpr(
        "count(*)", f"sum(CAST({hash_sql} AS decimal(28, 0)))"
    ).first()
    return f"{n_files}:{hash_sum}"


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks to use for reading ``n_bytes``."""
    return max(
        math.ceil(n_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )


def estimate_read_cost(files: DataFrame) -> int:
    """Return the total size of the listed files plus the cost of opening them, in bytes."""
    return files.agg(F.sum(col("length") + FILE_OPEN_COST_BYTES)).first()[0] or 0


def read_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Return ``path``, ``modified_at`` and ``content`` for every file whose name matches a glob."""
    files = list_files(spark, directory, pattern)
    repartitioned_df = files.repartition(
        estimate_task_count(spark, estimate_read_cost(files)), "location"
    )
    read_requests = repartitioned_df.select("location", "path", "modified_at")
    return flat_map(
        read_requests,
        "FileLoader",
        "path string, modified_at timestamp, content binary",
    )
