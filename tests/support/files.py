"""Helpers for writing synthetic files and simulating large-file reads."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from starsieve.session import overridden
from starsieve.sources import csv_files
from tests.support.settings import NO_BROADCAST_NO_AQE_CONF


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file to its relative path, byte for byte, and return the folder path."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def blocks_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the CSV block size at `n_bytes` and disable auto-broadcast joins and AQE."""
    with patch.object(csv_files, "LARGEST_BLOCK_BYTES", n_bytes), overridden(
        spark, NO_BROADCAST_NO_AQE_CONF
    ):
        yield
