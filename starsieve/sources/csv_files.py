"""Read CSV files of any name and size as numbered records, each mapped to its file's header.

Spark's CSV source either splits a file at every newline or reads all of it in one task, and applies
one header to all files. This module splits files into byte ranges; a *block* is the lines that
start in one range. A task cannot know whether its block starts inside a quoted field, so the first
pass tracks the quote state for both cases. A running parity over these summaries resolves each
block's state, and a second pass reads the records. Only the summaries are shuffled or stored.

Records match Python's ``csv`` module for any file that its strict mode accepts. Lines after an
unterminated quote remain separate records, so one malformed line does not corrupt the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    lit,
    lower,
    size,
    spark_partition_id,
    transform,
)

from starsieve.domain import LINE_SCHEMA
from starsieve.functions.sql import text
from starsieve.operators.joins import Lookup
from starsieve.session import stage
from starsieve.sources.csv_syntax import parse_fields_lenient
from starsieve.sources.files import estimate_task_count, flat_map, estimate_read_cost

# Each table column's zero-based index in the record (-1 if absent), and the header's field count.
POSITIONS = "_positions"
WIDTH = "_width"

MIN_BLOCK_BYTES = 2**20
LARGEST_BLOCK_BYTES = 32 * 2**20

# Exceeding this many distinct column names indicates that the files have no headers.
MAX_COLUMNS = 10_000

_BLOCK_COLUMNS = ("location", "start", "end", "file_name")
_SUMMARY_SCHEMA = (
    "location string, start long, end long, file_name string, n_lines long,"
    " from_outside boolean, from_inside boolean, header string, header_no long"
)

# Unnamed columns are named by position, and duplicate names get a numeric suffix.
_UNIQUE_NAMES_SQL = """
    transform(names, (name, at) -> CASE
        WHEN name = '' THEN '_c' || at
        WHEN array_position(lowered, lowered[at]) > at THEN name
        ELSE name || '.' || size(filter(slice(lowered, 1, at), each -> each = lowered[at])) END)"""


def _summarize_blocks(files: DataFrame, block_bytes: int, n_tasks: int) -> DataFrame:
    """Compute each block's line count and its final quote state for both initial states."""
    offsets_sql = f"explode(sequence(0L, length - 1, {block_bytes}L)) AS start"
    blocks = (
        files.where("length > 0")
        .selectExpr("location", offsets_sql, "path AS file_name")
        .withColumn("end", col("start") + block_bytes)
        .select(*_BLOCK_COLUMNS)
        .repartition(n_tasks)
    )
    return stage(flat_map(blocks, "CsvBlocks$Counter", _SUMMARY_SCHEMA), "blocks")


def _resolve_block_context(summaries: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state, line offsets and header.

    A block preserves the quote state, flips it, or resets it to a fixed value. The state after a
    block is therefore the value of the most recent reset, with all later flips applied.

    Blocks are range-partitioned and line counts are accumulated within each partition. Only the
    totals, one row per shuffle partition, go through a global window.
    """
    partitioned_df = summaries.repartitionByRange("file_name").withColumn(
        "part", spark_partition_id()
    )
    partitioned_df = stage(partitioned_df, "parts")
    partition_offsets = partitioned_df.groupBy("part").agg(
        expr("sum(sum(n_lines)) OVER (ORDER BY part) - sum(n_lines) AS earlier")
    )
    over_partition = "OVER (PARTITION BY part ORDER BY file_name, start)"
    file_window = "PARTITION BY part, file_name ORDER BY start"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    reset_sql = "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    return (
        partitioned_df.join(broadcast(partition_offsets), "part")
        .selectExpr(
            *_BLOCK_COLUMNS,
            "part",
            "from_outside",
            "from_inside",
            f"earlier + sum(n_lines) {over_partition} - n_lines - 1 AS id_before",
            f"coalesce(sum(n_lines) {over_preceding}, 0) AS no_before",
            f"count_if(from_outside AND NOT from_inside) {over_preceding} AS flips",
            f"first(nvl2(header, xxhash64(header), NULL)) OVER ({file_window}) AS layout",
            f"coalesce(first(header_no) OVER ({file_window}), 0) AS header_no",
            "header",
        )
        .selectExpr(
            "*",
            f"(flips + coalesce(last({reset_sql}, true) {over_preceding}, 0)) % 2 = 1 AS quoted",
        )
        .select(
            *_BLOCK_COLUMNS,
            "quoted",
            "id_before",
            "no_before",
            "layout",
            "header_no",
            "header",
        )
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files split into blocks, each with the context needed to read it independently."""

    blocks: DataFrame
    tasks: int

    @classmethod
    def of(cls, files: DataFrame) -> "CsvFiles":
        """Scan the listed files once. A compressed file is not splittable and forms one block."""
        n_bytes = estimate_read_cost(files)
        n_tasks = estimate_task_count(files.sparkSession, n_bytes)
        block_bytes = min(max(n_bytes // n_tasks, MIN_BLOCK_BYTES), LARGEST_BLOCK_BYTES)
        return cls(
            stage(
                _resolve_block_context(_summarize_blocks(files, block_bytes, n_tasks)),
                "settled",
            ),
            n_tasks,
        )

    def _read(self) -> DataFrame:
        repartitioned_df = self.blocks.drop("header").repartition(self.tasks)
        return flat_map(
            repartitioned_df, "CsvBlocks$Reader", f"{LINE_SCHEMA.toDDL()}, layout long"
        )

    def lines(self) -> DataFrame:
        """Return every record as a `LINE_SCHEMA` row, including headers and empty lines."""
        return self._read().drop("layout")

    def _layouts(self) -> Lookup:
        """Return each distinct header's column ``names`` and the ``first`` file that uses it."""
        return Lookup.of(
            self.blocks.where("header IS NOT NULL")
            .groupBy("layout", "header")
            .agg(F.min("file_name").alias("first"))
            .selectExpr(
                "*", f"explode(array({parse_fields_lenient('header')})) AS names"
            )
            .selectExpr(
                "*", "explode(array(transform(names, name -> lower(name)))) AS lowered"
            )
            .selectExpr("layout", "first", f"{_UNIQUE_NAMES_SQL} AS names")
        )

    def records(self, expected: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
        """Return the non-empty records with `POSITIONS` and `WIDTH`, and all column names.

        A file's header is its first non-empty record. Column names are matched case-insensitively
        and take their order and case from their first occurrence, with files sorted by name.

        Raises ValueError if some headers contain an ``expected`` name but another contains none.
        Such a file is either headerless or unrelated, and would add all-null rows.
        """
        layouts = self._layouts()
        expected_sql = ", ".join(text(name.lower()) for name in ("", *expected))
        has_expected_column = f"exists(names, name -> lower(name) IN ({expected_sql}))"
        unmatched_layout = (
            expected and layouts.frame.where(f"NOT {has_expected_column}").first()
        )
        if unmatched_layout and layouts.any(has_expected_column):
            raise ValueError(
                f"The first line of {unmatched_layout.first} names none of the expected columns"
            )
        columns_df = (
            layouts.frame.selectExpr("first", "posexplode(names) AS (position, name)")
            .groupBy(lower("name"))
            .agg(expr("min(struct(first, position, name)) AS use"))
            .select("use.*")
        )
        names = [name for _, _, name in sorted(columns_df.take(MAX_COLUMNS + 1))]
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"The files' first lines name more than {MAX_COLUMNS} columns"
            )

        lowercase_names = explode(array(transform("names", lambda name: lower(name))))
        positions = transform(
            lit(names).cast("array<string>"),
            lambda name: (array_position("lowered", lower(name)) - 1).cast("int"),
        )
        column_mappings = layouts.frame.withColumn("lowered", lowercase_names).select(
            "layout", positions.alias(POSITIONS), size("names").alias(WIDTH)
        )
        records = self._read().where("line != ''")
        joined_df = Lookup(column_mappings, layouts.is_small).attach_to(
            records, ["layout"]
        )
        return joined_df.drop("layout"), names
