"""Run queries in a subprocess, using a SparkSession that the library has not configured."""

import json
import re
import subprocess
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from starsieve.queries import discover_queries


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


@dataclass
class PlainRun:
    """Query results from a subprocess run, with plan nodes and row counts from its event log."""

    folder: Path
    nodes: dict[str, list[dict]]
    counters: Counter

    @classmethod
    def of(
        cls, folder: Path, queries: Mapping[str, str], cores: int, heap: str
    ) -> "PlainRun":
        """Run each named query on its data directory and parse the event log."""
        arguments = json.dumps([str(folder), queries, cores, heap])
        command = [sys.executable, "-m", __name__, arguments]
        subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=900)

        query_names = {}
        nodes = defaultdict(list)
        counters = Counter()
        for event in map(
            json.loads, next(folder.glob("local-*")).read_text().splitlines()
        ):
            if "sparkPlanInfo" in event:
                name = query_names.setdefault(
                    event["executionId"], event.get("description")
                )
                nodes[name] += _iter_plan_nodes(event["sparkPlanInfo"])
            for accumulator in event.get("Task Info", {}).get("Accumulables", []):
                if accumulator.get("Name") == "number of output rows":
                    counters[accumulator["ID"]] += int(accumulator["Update"])
        return cls(folder, nodes, counters)

    def result(self, query_name: str) -> pa.Table:
        return pq.read_table(self.folder / query_name)

    def scans(self, query_name: str, table_name: str) -> list[tuple[list[str], int]]:
        """Return the columns read and the row count for each of a query's scans of a table."""
        columns_by_metric = {
            metric["accumulatorId"]: re.findall(
                r"(\w+):", node["metadata"]["ReadSchema"]
            )
            for node in self.nodes[query_name]
            if f"/{table_name}.parquet" in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        return [
            (columns, self.counters[metric_id])
            for metric_id, columns in columns_by_metric.items()
        ]


def _main(folder: str, queries: Mapping[str, str], cores: int, heap: str) -> None:
    conf = {
        "spark.driver.memory": heap,
        "spark.ui.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": str(cores),
    }
    with SparkSession.builder.master(f"local[{cores}]").config(
        map=conf
    ).getOrCreate() as spark:
        for name, data_dir in queries.items():
            spark.sparkContext.setJobDescription(name)
            discover_queries()[name](spark, data_dir).write.parquet(f"{folder}/{name}")


if __name__ == "__main__":
    _main(*json.loads(sys.argv[1]))
