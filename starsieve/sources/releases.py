"""Publish job outputs atomically as versioned releases.

Each job run writes plain Parquet tables to a new numbered directory, then commits a manifest::

    <output>/_runs/000002
    <output>/000002/table=prepared/part-*.parquet
    <output>/000002/table=scaler/part-*.parquet
    <output>/000002/_manifest.json

Readers use the latest directory that has a manifest. Interrupted runs are therefore invisible,
reruns never duplicate rows, and related tables always come from the same run. Runs that depend on
the previous release, such as merges, must not run concurrently.

Empty marker files in ``_runs`` reserve consecutive run numbers, so the latest is found by binary
search without listing a directory that grows with every streaming batch. Nothing is overwritten or
deleted. The directory's owner may expire old releases, but must not modify ``_runs``.

Long jobs are split into steps, each a separate release under ``<output>/steps`` keyed by a hash of
its dependencies. A rerun reuses completed steps and references them in its manifest.
"""

import hashlib
import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsieve import __version__
from starsieve.session import run_concurrently, tune_session
from starsieve.sources.buckets import Buckets
from starsieve.sources.filesystem import Location
from starsieve.sources.quarantine import TABLE, Screened

MANIFEST = "_manifest.json"
RUNS_DIR = "_runs"
STEPS_DIR = "steps"


@dataclass
class Release:
    """The tables produced by a single job run.

    ``buckets`` holds the spec of each bucketed table. ``steps`` maps each table written by a step
    to that step's release directory, relative to the output directory.
    """

    spark: SparkSession
    path: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    buckets: dict[str, Buckets] = field(default_factory=dict)
    steps: dict[str, str] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        """Return a table's directory, which any Parquet reader can open."""
        output, release_dir = posixpath.split(self.path)
        return f"{output}/{self.steps.get(name, release_dir)}/{TABLE}={name}"

    def model_path(self, name: str) -> str:
        """Return the path for a model saved in MLlib's native format."""
        return f"{self.path}/model={name}"

    def read(self, name: str) -> DataFrame:
        """Read a table using its stored schema."""
        if name not in self.schemas:
            raise KeyError(
                f"{self.path} has no table {name!r}, only {sorted(self.schemas)}"
            )
        if buckets := self.buckets.get(name):
            return buckets.read(
                tune_session(self.spark), self.table_path(name), self.schemas[name]
            )
        return (
            tune_session(self.spark)
            .read.schema(self.schemas[name])
            .parquet(self.table_path(name))
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.parquet(self.table_path(name), partitionBy=partition_by)
        self.schemas[name] = df.schema
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def write_screened(
        self, name: str, screened: Screened, buckets: Buckets | None = None
    ) -> DataFrame:
        """Write accepted rows to ``name`` and rejected rows to ``quarantine`` in a single pass."""
        if buckets:
            buckets.write(screened.routed(name), self.path, partition_by=TABLE)
            self.buckets[name] = buckets
        else:
            screened.routed(name).write.mode("append").partitionBy(TABLE).parquet(
                self.path
            )
        for table, schema in screened.schemas(name).items():
            Location(self.spark, self.table_path(table)).make_folder()
            self.schemas[table] = schema
        return self.read(name)

    def include(self, step: "Release") -> None:
        """Reference the tables of a `get_or_run_step` result from the same output directory."""
        self.schemas |= step.schemas
        self.buckets |= step.buckets
        step_dir = step.path[step.path.rindex(f"/{STEPS_DIR}/") + 1 :]
        self.steps |= dict.fromkeys(step.schemas, step_dir)

    def save(self) -> None:
        """Write the manifest, which makes the release visible."""
        manifest = {
            name: schema.jsonValue()
            | {"buckets": self.buckets.get(name), "step": self.steps.get(name)}
            for name, schema in sorted(self.schemas.items())
        }
        Location(self.spark, f"{self.path}/{MANIFEST}").create(
            json.dumps(manifest).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Release | None":
        """Load the release in a directory, or return None if it has no manifest."""
        manifest = Location(spark, f"{path}/{MANIFEST}")
        if not manifest.exists():
            return None
        tables = json.loads(manifest.read()).items()
        return cls(
            spark,
            path,
            {name: StructType.fromJson(table) for name, table in tables},
            {
                name: Buckets(*table["buckets"])
                for name, table in tables
                if table.get("buckets")
            },
            {name: table["step"] for name, table in tables if table.get("step")},
        )


def write_manifest(
    spark: SparkSession, directory: str, schemas: Mapping[str, StructType]
) -> None:
    """Write a manifest listing a directory's tables and their schemas."""
    Release(spark, directory, dict(schemas)).save()


def read_manifest(spark: SparkSession, directory: str) -> dict[str, StructType] | None:
    """Return the schemas of a directory's tables, or None if it has no manifest."""
    release = Release.load(spark, directory)
    return release and release.schemas


def _run_marker_location(spark: SparkSession, output: str, run_number: int) -> Location:
    return Location(spark, f"{output}/{RUNS_DIR}/{run_number:06d}")


def _get_latest_run_number(spark: SparkSession, output: str) -> int:
    """Return the latest run number, committed or not, or 0 if there are no runs."""

    def is_unused(run_number: int) -> bool:
        return not _run_marker_location(spark, output, run_number).exists()

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[Release]:
    """Open a new release and commit it if the block exits without an error."""
    run_number = _get_latest_run_number(spark, output) + 1
    while not _run_marker_location(spark, output, run_number).claim():
        run_number += 1
    release = Release(spark, f"{output}/{run_number:06d}")
    yield release
    release.save()


def iter_releases(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the committed releases in an output directory, newest first."""
    for run_number in range(_get_latest_run_number(spark, output), 0, -1):
        if release := Release.load(spark, f"{output}/{run_number:06d}"):
            yield release


def get_latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release in an output directory."""
    release = next(iter_releases(spark, output), None)
    if release is None:
        raise FileNotFoundError(f"No finished release in {output}")
    return release


def get_or_run_step(
    spark: SparkSession,
    output: str,
    name: str,
    inputs: Sequence,
    job: Callable[[str], Release],
) -> Release:
    """Return a step's cached release, or call ``job`` with the directory to publish it in.

    ``inputs`` are JSON values that identify everything the result depends on: settings, file
    fingerprints and upstream step paths. The cache key also includes the library version.
    """
    cache_key = hashlib.sha256(json.dumps([__version__, *inputs]).encode()).hexdigest()[
        :24
    ]
    step_dir = f"{output.rstrip('/')}/{STEPS_DIR}/{name}-{cache_key}"
    return next(iter_releases(spark, step_dir), None) or job(step_dir)
