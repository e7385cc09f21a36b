"""Run a job from the command line.

A table argument is a Parquet path, a CSV file, or OUTPUT#TABLE for a table in the latest release
in another job's output directory. --missing lists the CSV values to treat as null.
--buckets defaults to the session's number of shuffle partitions.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsieve import domain
from starsieve.domain import CROP_FACTOR, SEED, TEST_SIZE
from starsieve.models.convnet import ShapeConvnet
from starsieve.models.svm import ShapeSvm
from starsieve.operators.cleaning import CleaningRules, with_column_roles
from starsieve.operators.correlation import correlation_matrix
from starsieve.operators.pictures import require_unique_assets
from starsieve.operators.profile import value_counts
from starsieve.plans import catalog as catalog_jobs
from starsieve.plans import exploration, morphology, redshift
from starsieve.plans import images as image_jobs
from starsieve.plans import labels as label_jobs
from starsieve.plans import tables as table_jobs
from starsieve.queries import discover_queries
from starsieve.session import get_session, workspace
from starsieve.sources.csv_lines import read_lines
from starsieve.sources.csv_schema import discover_columns, read_csv, read_delivery
from starsieve.sources.csv_syntax import NULL_MARKERS
from starsieve.sources.files import list_data_files
from starsieve.sources.quarantine import QUARANTINE
from starsieve.sources.releases import Release, get_latest_release, publish
from starsieve.sources.tables import read_tables, stream_table
from starsieve.streaming import catalog as catalog_streams
from starsieve.streaming import images as image_streams

DEFAULT_NULL_MARKERS = ",".join(NULL_MARKERS)
CLASSIFIERS = {"svm": ShapeSvm, "convnet": ShapeConvnet}

# Stream name -> (source table, source schema, static tables, start function).
STREAMS = {
    "clean": (
        "catalog_lines",
        domain.LINE_SCHEMA,
        (),
        catalog_streams.start_catalog_cleaning,
    ),
    "moments": (
        "photometry",
        domain.OBSERVATION_SCHEMA,
        (),
        catalog_streams.start_feature_moments,
    ),
    "nights": (
        "photometry",
        domain.OBSERVATION_SCHEMA,
        (),
        catalog_streams.start_nightly_quality,
    ),
    "intensity": (
        "galaxy_images",
        domain.IMAGE_SCHEMA,
        (),
        image_streams.start_corpus_intensity,
    ),
    "crops": ("galaxy_images", domain.IMAGE_SCHEMA, (), image_streams.start_cropping),
    "files": (
        "image_files",
        domain.FILE_SCHEMA,
        ("asset_map", "morphology"),
        image_streams.start_file_index,
    ),
}

ClassifierName = Literal["svm", "convnet"]
StreamName = Literal["clean", "moments", "nights", "intensity", "crops", "files"]


def _catalog_schema(text_identifiers: bool) -> StructType:
    return domain.TEXT_IDENTIFIER_SCHEMA if text_identifiers else domain.CATALOG_SCHEMA


class Commands:
    """CLI subcommands. Each public method is a command, and its parameters are the arguments."""

    def __init__(self, exit_stack: ExitStack):
        self._until_done = exit_stack

    @cached_property
    def _spark(self) -> SparkSession:
        spark = get_session()
        self._until_done.enter_context(workspace(spark))
        return spark

    def _table(self, source: str) -> DataFrame:
        output, separator, name = source.rpartition("#")
        if separator:
            return get_latest_release(self._spark, output).read(name)
        if source.endswith((".csv", ".csv.gz")):
            return read_csv(self._spark, source)
        return self._spark.read.parquet(source)

    def _labelled(self, images: str, asset_map: str, labels: str) -> list[DataFrame]:
        return [
            require_unique_assets(self._table(images)),
            *map(self._table, (asset_map, labels)),
        ]

    def _lines(
        self, path: str, schema: StructType, missing: str = DEFAULT_NULL_MARKERS
    ) -> tuple[DataFrame, StructType]:
        return read_delivery(
            list_data_files(self._spark, path), schema, missing.split(",")
        )

    def _buckets(self, num_buckets: int) -> int:
        return num_buckets or int(self._spark.conf.get("spark.sql.shuffle.partitions"))

    def _publish(self, output: str, name: str, df: DataFrame) -> Release:
        with publish(self._spark, output) as release:
            release.write(name, df)
        return release

    def prepare(
        self,
        csv: str,
        output: str,
        test_size: float = TEST_SIZE,
        seed: int = SEED,
        verbose: bool = False,
        text_identifiers: bool = False,
        missing: str = DEFAULT_NULL_MARKERS,
    ) -> Release:
        """Clean, split and standardise catalogue CSV files for redshift regression."""
        schema = _catalog_schema(text_identifiers)
        return catalog_jobs.prepare_from_files(
            self._spark,
            csv,
            output,
            test_size,
            seed,
            verbose,
            schema,
            missing.split(","),
        )

    def discover_columns(
        self, csv: str, output: str, missing: str = DEFAULT_NULL_MARKERS
    ) -> Release:
        """Infer the schema of arbitrary CSV files and identify candidate feature columns."""
        columns = discover_columns(read_lines(self._spark, csv), missing.split(","))
        return self._publish(output, "columns", with_column_roles(columns))

    def ingest_catalog(
        self,
        csv: str,
        output: str,
        text_identifiers: bool = False,
        missing: str = DEFAULT_NULL_MARKERS,
    ) -> Release:
        """Load catalogue CSV files into a typed table and quarantine malformed lines."""
        lines_df, schema = self._lines(csv, _catalog_schema(text_identifiers), missing)
        return catalog_jobs.ingest_catalog(lines_df, output, schema, missing.split(","))

    def merge_deliveries(
        self,
        csv: str,
        output: str,
        pattern: str = "*",
        missing: str = DEFAULT_NULL_MARKERS,
    ) -> Release:
        """Merge CSV files with reordered or missing columns into one typed table."""
        return table_jobs.merge_deliveries(
            self._spark, csv, output, missing=missing.split(","), pattern=pattern
        )

    def split(
        self,
        table: str,
        target: str,
        output: str,
        test_size: float = TEST_SIZE,
        seed: int = SEED,
        key: str = "",
    ) -> Release:
        """Split any table, with or without a key, into training and test sets of exact sizes."""
        df = self._table(table)
        return table_jobs.publish_split(
            df, output, target, test_size, seed, key or None
        )

    def correlate(self, table: str, output: str) -> Release:
        """Compute the correlation matrix of the numeric columns in a table of any width."""
        return self._publish(
            output, "correlations", correlation_matrix(self._table(table))
        )

    def explore(self, catalog: str, output: str) -> Release:
        """Write the data for every chart in the exploratory analysis."""
        return exploration.explore_catalog(self._table(catalog), output)

    def clean_catalog(
        self,
        catalog: str,
        output: str,
        bands: str = ",".join(domain.CHECKED_BANDS),
        sentinel: float = domain.SENTINEL,
    ) -> Release:
        """Drop identifier columns and rows with failed measurements, and encode the class."""
        rules = CleaningRules(bands.split(","), sentinel)
        return catalog_jobs.publish_clean_catalog(self._table(catalog), output, rules)

    def scale(
        self,
        csv: str,
        fitted: str,
        output: str,
        text_identifiers: bool = False,
        missing: str = DEFAULT_NULL_MARKERS,
    ) -> Release:
        """Standardise new CSV files with the scaler saved by the prepare command."""
        lines_df, schema = self._lines(csv, _catalog_schema(text_identifiers), missing)
        scaled_df = catalog_jobs.scale_delivery(
            lines_df, fitted, schema, missing.split(",")
        )
        return self._publish(output, "scaled", scaled_df)

    def train_forest(self, catalog: str, output: str) -> Release:
        """Train and evaluate a random forest that predicts redshift from all features."""
        return redshift.train_forest(self._table(catalog), output)

    def tune_forest(
        self,
        catalog: str,
        output: str,
        depths: str = ",".join(map(str, redshift.CANDIDATE_DEPTHS)),
        folds: int = redshift.CV_FOLDS,
        seed: int = SEED,
    ) -> Release:
        """Tune tree depth by cross-validation, then train and evaluate the best random forest."""
        candidate_depths = list(map(int, depths.split(",")))
        return redshift.tune_forest(
            self._table(catalog), output, candidate_depths, folds, seed
        )

    def train_photometric(self, catalog: str, output: str) -> Release:
        """Train a redshift model that needs only the five magnitudes."""
        return redshift.train_photometric_model(self._table(catalog), output)

    def score(
        self,
        csv: str,
        fitted: str,
        output: str,
        text_identifiers: bool = False,
        missing: str = DEFAULT_NULL_MARKERS,
    ) -> Release:
        """Estimate redshifts of new CSV files with the model that train-photometric stored."""
        lines_df, schema = self._lines(csv, _catalog_schema(text_identifiers), missing)
        scored_df = redshift.score_delivery(
            lines_df, fitted, schema, missing.split(",")
        )
        return self._publish(output, "scored", scored_df)

    def profile_images(
        self, folder: str, output: str, pattern: str = "*.jpg"
    ) -> Release:
        """Report the count, dimensions and brightness of the images in a directory tree."""
        return image_jobs.profile_folder(self._spark, folder, output, pattern)

    def ingest_images(self, folder: str, output: str) -> Release:
        """Decode the images in a directory tree into a table and quarantine other files."""
        return image_jobs.ingest_folder(self._spark, folder, output)

    def ingest_archives(self, archives: str, output: str) -> Release:
        """Decode ZIP archive members into an image table without extracting them first."""
        return image_jobs.ingest_archives(self._spark, archives, output)

    def ingest_downloads(
        self, archives: str, labels: str, mapping: str, output: str
    ) -> Release:
        """Ingest labelled images from ZIP archives using label and mapping CSV files."""
        return image_jobs.ingest_downloads(
            self._spark, archives, labels, mapping, output
        )

    def newest_images(self, folders: str, output: str, buckets: int = 0) -> Release:
        """Ingest the latest readable image per asset from comma-separated directory trees."""
        root_dirs = folders.split(",")
        return image_jobs.ingest_latest_images(
            self._spark, root_dirs, output, self._buckets(buckets)
        )

    def bucket_images(self, images: str, output: str, buckets: int = 0) -> Release:
        """Write an image table bucketed by asset, so label joins do not shuffle pixel data."""
        images_df = self._table(images)
        return image_jobs.publish_bucketed_images(
            images_df, output, self._buckets(buckets)
        )

    def clean_images(
        self, folder: str, output: str, factor: float = CROP_FACTOR
    ) -> Release:
        """Write a background-free version and a crop of every image in a directory tree."""
        return image_jobs.clean_folder(self._spark, folder, output, factor)

    def describe_labels(self, csv: str, output: str) -> Release:
        """Load label CSV files and group their labels into families."""
        lines_df, schema = self._lines(csv, domain.LABEL_SCHEMA)
        return label_jobs.describe_label_files(lines_df, output, schema)

    def store_labels(self, labels: str, store: str) -> Release:
        """Initialise a label store from an existing table."""
        return label_jobs.publish_labels(self._table(labels), store)

    def merge_labels(self, csv: str, store: str) -> Release:
        """Upsert newer label CSV files into a label store."""
        lines_df, schema = self._lines(csv, domain.LABEL_SCHEMA)
        return label_jobs.merge_label_files(lines_df, store, schema)

    def crop_dataset(
        self,
        images: str,
        asset_map: str,
        labels: str,
        output: str,
        factor: float = CROP_FACTOR,
    ) -> Release:
        """Build a dataset of image crops labelled with their coarse class."""
        tables = self._labelled(images, asset_map, labels)
        return image_jobs.publish_labelled_crops(*tables, output, factor)

    def train_classifier(
        self,
        kind: ClassifierName,
        images: str,
        asset_map: str,
        labels: str,
        output: str,
    ) -> Release:
        """Train and evaluate a galaxy morphology classifier."""
        tables = self._labelled(images, asset_map, labels)
        return morphology.train_shape_classifier(CLASSIFIERS[kind], *tables, output)

    def classify(
        self, kind: ClassifierName, images: str, fitted: str, output: str
    ) -> Release:
        """Classify pictures with the model that train-classifier stored."""
        predictions_df = morphology.classify_images(
            CLASSIFIERS[kind], self._table(images), fitted
        )
        return self._publish(output, "classes", predictions_df)

    def stream(
        self, name: StreamName, data_dir: str, output: str, interval: str = ""
    ) -> None:
        """Run or resume a stream until it catches up, or on a trigger interval such as '1 minute'."""
        source_table, schema, static_tables, start_stream = STREAMS[name]
        stream_df = stream_table(self._spark, data_dir, source_table, schema)
        static_dfs = read_tables(self._spark, data_dir, *static_tables)
        start_stream(
            stream_df, *static_dfs, output, interval or None
        ).awaitTermination()

    def queries(self) -> None:
        """List the named queries and their descriptions."""
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")

    def query(self, name: str, data_dir: str, output: str = "") -> Release | None:
        """Run a named query on a data directory, and show its first rows or write the full result."""
        queries = discover_queries()
        if name not in queries:
            raise ValueError(f"No query {name!r}; 'starsieve queries' lists them")
        result_df = queries[name](self._spark, data_dir)
        return self._publish(output, name, result_df) if output else result_df.show()

    def show(self, table: str, rows: int = 20) -> None:
        """Show the first rows of a table."""
        self._table(table).show(rows)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, choices=get_args(parameter.annotation) or None
            )
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=parameter.annotation,
                default=parameter.default,
                help="[%(default)s]",
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(Commands).items():
        if not name.startswith("_"):
            summary = command.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
    return parser


def _print_release_summary(release: Release) -> None:
    for name in sorted(release.schemas):
        print(f"{name}\t{release.table_path(name)}")
    if QUARANTINE in release.schemas:
        for reason, count in sorted(
            value_counts(release.read(QUARANTINE), "reason").collect()
        ):
            print(f"{count} quarantined as {reason}", file=sys.stderr)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and list the tables it published."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    try:
        with ExitStack() as exit_stack:
            release = command(Commands(exit_stack), **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"starsieve: {exc}\n")
    if release:
        _print_release_summary(release)
