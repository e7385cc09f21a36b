"""Append, snapshot and upsert sinks that neither lose nor duplicate rows on a restart.

Each stream checkpoints inside its output directory, so restarting it with the same directory
resumes it. Without an ``interval`` it processes all available data and stops.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsieve.functions.sql import quote
from starsieve.session import cached, tune_session
from starsieve.sources.quarantine import TABLE, Screened
from starsieve.sources.releases import (
    iter_releases,
    get_latest_release,
    publish,
    read_manifest,
    write_manifest,
)

SNAPSHOT = "snapshot"
CHANGES = "changes"

# To avoid a full table rewrite on every batch, changes are written incrementally and compacted
# into a new snapshot after this many batches.
BATCHES_PER_SNAPSHOT = 20


def _tables_path(output: str) -> str:
    return f"{output}/tables"


def _build_writer(
    rows: DataFrame, mode: str, output: str, interval: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_appending(
    validated: Screened, name: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append accepted rows to the table ``name`` and rejected rows to ``quarantine``."""
    spark = validated.rows.sparkSession
    if read_manifest(spark, output) is None:
        write_manifest(spark, output, validated.schemas(name))
    writer = _build_writer(validated.routed(name), "append", output, interval)
    return writer.partitionBy(TABLE).start(_tables_path(output), "parquet")


def read_appended(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the committed rows of a table that `start_appending` maintains."""
    schemas = read_manifest(spark, output)
    if schemas is None:
        raise FileNotFoundError(f"No stream has written to {output}")
    columns = [*map(quote, schemas[name].names)]
    df = (
        tune_session(spark)
        .read.schema(schemas[name].add(TABLE, "string"))
        .parquet(_tables_path(output))
    )
    return df.where(col(TABLE) == name).select(*columns)


def start_snapshots(
    aggregates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish a full snapshot of a small streaming aggregate after every batch."""

    def write_snapshot(batch: DataFrame, _batch_id: int) -> None:
        with publish(batch.sparkSession, _tables_path(output)) as release:
            release.write(SNAPSHOT, batch)

    return (
        _build_writer(aggregates, "complete", output, interval)
        .foreachBatch(write_snapshot)
        .start()
    )


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot published by `start_snapshots`."""
    return get_latest_release(spark, _tables_path(output)).read(SNAPSHOT)


def _read_snapshot_and_changes(spark: SparkSession, output: str) -> list[DataFrame]:
    """Return the changes since the latest snapshot, newest first, followed by that snapshot."""
    dfs = []
    for release in iter_releases(spark, _tables_path(output)):
        if SNAPSHOT in release.schemas:
            return [*dfs, release.read(SNAPSHOT)]
        dfs.append(release.read(CHANGES))
    return dfs


def _get_latest_per_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    dfs_with_age = (df.withColumn("_age", lit(age)) for age, df in enumerate(dfs))
    row = struct(*map(quote, dfs[0].columns))
    return (
        reduce(lambda acc, df: acc.unionByName(df), dfs_with_age)
        .groupBy(*map(quote, keys))
        .agg(min_by(row, "_age").alias("_row"))
        .select("_row.*")
    )


def start_upserts(
    aggregates: DataFrame,
    keys: Sequence[str],
    output: str,
    interval: str | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate by key.

    Each changed row holds the full aggregate for its key, so replaying a batch is idempotent.
    """

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        existing_dfs = _read_snapshot_and_changes(batch.sparkSession, output)
        with cached(batch), publish(
            batch.sparkSession, _tables_path(output)
        ) as release:
            changes = enrich(batch) if enrich else batch
            if 0 < len(existing_dfs) < BATCHES_PER_SNAPSHOT:
                release.write(CHANGES, changes)
            else:
                release.write(
                    SNAPSHOT, _get_latest_per_key([changes, *existing_dfs], keys)
                )

    return (
        _build_writer(aggregates, "update", output, interval)
        .foreachBatch(upsert_batch)
        .start()
    )


def read_upserted(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Read the current rows of a table that `start_upserts` maintains."""
    dfs = _read_snapshot_and_changes(spark, output)
    if not dfs:
        raise FileNotFoundError(f"No stream has written to {output}")
    return _get_latest_per_key(dfs, keys)
