"""The bridge between DataFrames and Arrow batches of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.llm import ragged

BATCH_BYTES = 2 * 2**20

# What a row weighs beside its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 256

Columns = Sequence[np.ndarray | pa.Array | list]


def text_or_empty(column: str = "text") -> Column:
    """Give a column of texts in which null has become the empty text."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Reduce a table of documents to ``doc_id`` and a ``text`` that is never null."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def arrow_schema(schema: str) -> pa.Schema:
    """Translate a DDL string. This needs the session, so tasks cannot call it."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Give columns the names and types of a schema."""
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``limit`` bytes of ``text``, however many rows that is."""
    waiting, weight = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        totals, start = ragged.offsets(sizes), 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(totals, totals[start] + limit - weight)), len(batch)
            )
            waiting.append(batch[start:end])
            weight = weight + totals[end] - totals[start]
            start = end
            if weight >= limit:
                yield pa.concat_batches(waiting)
                waiting, weight = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Give the columns that ``compute`` makes of each `balanced` batch, without a shuffle."""
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield to_batch(compute(batch), fields)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """Shuffle small groups together and call ``compute(batch, sizes)`` on many of them at once.

    A batch holds whole groups one after another, and ``sizes`` has the rows of each. The keys must
    not be null, and the caller must have bounded the size of a group.
    """
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for arrived in batches:
            batch = pa.concat_batches([*unfinished, arrived])
            values = np.stack([batch[key].to_numpy() for key in keys])
            ends = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
            whole = int(ends[-1]) if len(ends) else 0
            if whole:
                yield to_batch(compute(batch[:whole], np.diff(ends, prepend=0)), fields)
            unfinished = [batch[whole:]]
        for batch in unfinished:
            yield to_batch(compute(batch, np.array([len(batch)])), fields)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
