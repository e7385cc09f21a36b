"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains ``<table>.parquet`` for the tables ``photometry``, ``catalog_lines``,
``image_files``, ``image_redeliveries``, ``galaxy_images``, ``morphology``, ``label_lines`` and
``asset_map``. Queries that write output use a new scratch path under the session's shared folder;
call the job in `starsieve.plans` or `starsieve.streaming` directly to set the output path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsieve.queries import (
    distributions,
    images,
    labels,
    models,
    preparation,
    profiling,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiling,
    distributions,
    quality,
    preparation,
    images,
    labels,
    models,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
