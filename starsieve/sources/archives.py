"""Read ZIP archives in place as DataFrames of files.

An archive ends with a central directory that records each member's offset. One task streams that
directory into a DataFrame, which can be filtered and joined like any other. Its rows are then
range-partitioned by archive and offset, and each task reads only its own members' bytes. A single
archive of any size is therefore read in parallel across the cluster and never extracted to disk.

Supports stored, deflate and bzip2 members, as well as ZIP64 archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starsieve.domain import FILE_SCHEMA
from starsieve.functions.sql import quote
from starsieve.session import stage
from starsieve.sources.files import estimate_task_count, flat_map, list_data_files

# Columns needed to locate and verify a member's bytes.
_MEMBER_LOCATOR_COLUMNS = (
    "location",
    "archive_length",
    "unpacked",
    "packed",
    "offset",
    "method",
    "crc",
)

_ENTRY_SCHEMA = (
    "location string, archive_length long, archive string, path string,"
    " unpacked long, packed long, offset long, method int, crc long, time long"
)

# ZIP uses MS-DOS timestamps: year, month, day, hour, minute and seconds / 2, packed as bit fields.
_MODIFIED_AT_SQL = """try_make_timestamp(
    1980 + (time >> 25), time >> 21 & 15, time >> 16 & 31,
    time >> 11 & 31, time >> 5 & 63, 2 * (time & 31), 'UTC') AS modified_at"""


def list_members(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the members of the archives at a file, folder or glob path without reading content.

    Returns each member's ``archive``, ``path`` within it, uncompressed ``length``, ``modified_at``
    (interpreted as UTC) and the locator columns required by `read_members`. Directory entries are
    excluded. An archive with a missing or truncated central directory, such as a partial download,
    produces a row with a null ``path``.
    """
    archives = list_data_files(spark, path, pattern).select(
        "location", "length", "path"
    )
    repartitioned_df = archives.repartition(spark.sparkContext.defaultParallelism)
    entries = stage(
        flat_map(repartitioned_df, "ZipArchives$Lister", _ENTRY_SCHEMA), "directories"
    )
    members = entries.where("(endswith(path, '/') AND unpacked = 0) IS NOT TRUE")
    return members.selectExpr(
        "archive",
        "path",
        "unpacked AS length",
        _MODIFIED_AT_SQL,
        *_MEMBER_LOCATOR_COLUMNS,
    )


def read_members(members: DataFrame) -> DataFrame:
    """Add a ``content`` column to the listed members, preserving any columns joined to them.

    Content is null unless the member decompresses to its declared length and CRC. Members that are
    corrupt, encrypted, compressed with an unsupported method or larger than 256 MB get null content
    without affecting other members.
    """
    n_bytes = members.agg(
        F.sum(expr("least(greatest(unpacked, 0), 1L << 28)"))
    ).first()[0]
    n_tasks = estimate_task_count(members.sparkSession, n_bytes or 0)
    passthrough_df = members.drop(*_MEMBER_LOCATOR_COLUMNS)
    partitioned_df = (
        members.select(*_MEMBER_LOCATOR_COLUMNS, *map(quote, passthrough_df.columns))
        .fillna(-1, list(_MEMBER_LOCATOR_COLUMNS))
        .repartitionByRange(n_tasks, "location", "offset")
        .sortWithinPartitions("location", "offset")
    )
    return flat_map(
        partitioned_df,
        "ZipArchives$Loader",
        f"{passthrough_df.schema.toDDL()}, content binary",
    )


def read_archives(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read all members in the same format as `files.read_files`; corrupt ones have empty content.

    Raises ``ValueError`` if a central directory is incomplete, since the member list is unknown.
    """
    members = list_members(spark, path, pattern)
    if corrupt_archive := members.where("path IS NULL").first():
        raise ValueError(f"{corrupt_archive.location} is not a whole ZIP archive")
    files = read_members(members).withColumn("content", coalesce("content", lit(b"")))
    return files.select(*FILE_SCHEMA.names)
