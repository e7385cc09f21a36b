"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starsieve.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Local properties are thread-local, and are inherited by jobs started with `run_concurrently`.
_WORKSPACE_PROPERTY = "starsieve.workspace"

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_CONFIG = {
    # A full-size image is 0.5 MB, so the default batch size of 4,096 Parquet rows would need
    # gigabytes per task. Small batches do not slow down scans of numeric columns.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    # The same applies to the writer, which by default buffers at least 100 rows per page.
    "parquet.page.size.row.check.min": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Pack on the order of a hundred small image files into each task instead of thirty.
    "spark.sql.files.openCostInBytes": "512k",
    # Let a task write accepted and quarantined rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # The JVM does not JIT-compile larger methods, which makes casting twenty CSV columns five times
    # slower. Above this limit, Spark falls back from whole-stage codegen to smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let adaptive query execution coalesce small partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session and apply the tuning defaults."""
    builder = SparkSession.builder.appName("starsieve")
    return tune_session(
        builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` defaults for unset keys. Every reader in this library calls this."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Defaults to a temporary folder in local mode. On a cluster it must be set explicitly.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsieve-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/starsieve/{spark.sparkContext.applicationId}"


def make_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path in the shared folder, under any active `workspace` unless ``lasting``."""
    folder = (
        None if lasting else spark.sparkContext.getLocalProperty(_WORKSPACE_PROPERTY)
    )
    return (
        f"{folder or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope staged data to a temporary folder that is deleted on exit, even after an exception.

    Write results inside the block, since their DataFrames may read staged tables. Workspaces can
    be nested and do not affect other threads.
    """
    sc = spark.sparkContext
    previous_workspace = sc.getLocalProperty(_WORKSPACE_PROPERTY)
    with Location(
        spark, _get_application_folder(spark)
    ).temporary_subfolder() as folder:
        sc.setLocalProperty(_WORKSPACE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_WORKSPACE_PROPERTY, previous_workspace)


def stage(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder so that it survives executor loss."""
    spark = tune_session(frame.sparkSession)
    path = make_scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def cache_memory(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory across all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The list includes the driver, which only caches data when there are no separate executors.
    return median_low(storage_bytes or [0]) * max(len(storage_bytes) - 1, 1)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. Lost partitions are recomputed from lineage."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The overrides are also visible to other threads."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if value != previous_conf[key]
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if previous_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_conf[key])


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
