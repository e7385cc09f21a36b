import os
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pytest

from starsieve.queries import discover_queries
from starsieve.session import run_concurrently, get_session
from tests.support import datasets

TEST_DATASETS = ("sf0.01", "awkward", "single", "empty")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Thousands of tiny jobs benefit more from fast JVM warm-up than from full JIT optimisation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session(conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories, for the sample datasets and three generated ones."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    folders = {name: str(data_root / name) for name in ("sf0.001", "sf0.01", "sf0.1")}
    edge_case_tables = datasets.make_edge_case_tables()
    generated_datasets = {
        "awkward": edge_case_tables,
        "single": {name: table.slice(1, 1) for name, table in edge_case_tables.items()},
        "empty": {name: table.slice(0, 0) for name, table in edge_case_tables.items()},
    }
    for name, tables in generated_datasets.items():
        folders[name] = datasets.write_tables(tmp_path_factory.mktemp(name), **tables)
    return folders


@pytest.fixture(params=TEST_DATASETS)
def data_dir(request, data_folders) -> str:
    return data_folders[request.param]


@pytest.fixture(scope="session")
def answer(spark, data_folders) -> Callable[[str, str], pa.Table]:
    """Return a function that gets a named query's cached result for a data directory.

    Queries on small tables are latency-bound, so each one runs on all test datasets concurrently.
    """
    folders = [data_folders[name] for name in TEST_DATASETS]

    def run_query(name: str, folder: str) -> pa.Table:
        return discover_queries()[name](spark, folder).toArrow()

    @cache
    def run_on_all_datasets(name: str) -> dict[str, pa.Table]:
        jobs = [partial(run_query, name, folder) for folder in folders]
        return dict(zip(folders, run_concurrently(spark, jobs)))

    return lambda name, folder: run_on_all_datasets(name)[folder]
