"""Image table operators: decoding, filtering, shape statistics and batched pixel processing.

An image table has ``height``, ``width``, ``channels`` and ``pixels``. Its other columns identify
the image and pass through every operator. Pixel processing runs in the stage that scans the
table, so pixel data is not shuffled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.domain import PICTURE_SCHEMA
from starsieve.functions import paths
from starsieve.functions.arrays import to_lists
from starsieve.functions.decoding import decode_picture
from starsieve.functions.pixels import ImageStack
from starsieve.session import tune_session

SHAPE_COLUMNS = ("height", "width", "channels")

# Stacks of this many pixels fit in the CPU cache and bound the size of an output batch.
PIXELS_PER_STACK = 2**18


def is_readable() -> Column:
    """Return a predicate for greyscale or RGB images whose byte length matches their shape."""
    return expr(
        "(height > 0 AND width > 0 AND channels IN (1, 3)"
        " AND octet_length(pixels) = double(height) * width * channels) IS TRUE"
    )


def colour_rejection_reason() -> Column:
    """Return the reason a row is not a valid colour image, or null if it is valid."""
    return when(~is_readable(), "unreadable").when(expr("channels != 3"), "not_colour")


def filter_readable(images: DataFrame) -> DataFrame:
    """Keep the rows that pass `is_readable`."""
    return images.where(is_readable())


def filter_rgb(images: DataFrame) -> DataFrame:
    """Keep the readable RGB images."""
    return filter_readable(images).where("channels = 3")


def require_unique_assets(images: DataFrame) -> DataFrame:
    """Return ``images`` unchanged, raising on duplicate assets that training would count twice."""
    counts = images.where("asset_id IS NOT NULL").groupBy("asset_id").count()
    if duplicate := counts.where("count > 1").first():
        raise ValueError(
            f"Asset {duplicate.asset_id} has {duplicate['count']} pictures; newest-images picks one"
        )
    return images


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the image columns, which are null if it does not fully decode."""
    decoded = decode_picture(files.sparkSession, "content")
    # Inlining a single-element array stops a downstream filter from re-evaluating the decoder.
    return files.select("*", inline(array(decoded))).drop("content")


def _stack_by_shape(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, ImageStack | None]]:
    """Yield (row indices, stack) pairs grouped by shape. The stack is None for unreadable rows."""
    readable_mask = batch["_readable"].to_numpy(zero_copy_only=False)
    if not readable_mask.all():
        yield np.flatnonzero(~readable_mask), None
    shapes = np.column_stack(
        [batch[name].fill_null(0).to_numpy() for name in SHAPE_COLUMNS]
    )
    for shape in np.unique(shapes[readable_mask], axis=0).tolist():
        matching_indices = np.flatnonzero(readable_mask & (shapes == shape).all(1))
        stack_size = max(PIXELS_PER_STACK // (shape[0] * shape[1]), 1)
        for row_indices in np.split(
            matching_indices, range(stack_size, len(matching_indices), stack_size)
        ):
            pixel_buffer = batch["pixels"].take(row_indices).buffers()[-1]
            yield row_indices, ImageStack(
                np.ndarray((len(row_indices), *shape), np.uint8, pixel_buffer)
            )


def _to_arrow(values: np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    """Convert per-row results to an Arrow array, flattening array values to bytes or lists."""
    if pa.types.is_binary(data_type):
        return pa.array([value.tobytes() for value in values], data_type)
    if pa.types.is_list(data_type):
        return to_lists(values).cast(data_type)
    return pa.array(values, data_type)


def map_images(
    images: DataFrame,
    transform: Callable[[ImageStack], Mapping[str, np.ndarray | list]],
    schema: str,
    keep: Sequence[str] = (),
    keep_unreadable: bool = False,
) -> DataFrame:
    """Replace the image columns, except those in ``keep``, with the output of ``transform``.

    ``transform`` returns the columns of ``schema`` with one entry per image. To emit more or fewer
    rows, it also returns ``picture``, the stack index of each row's image. Unreadable rows are
    dropped, or kept with null results if ``keep_unreadable`` is set.
    """
    dropped_columns = set(PICTURE_SCHEMA.names) - set(keep)
    passthrough_schema = StructType(
        [field for field in images.schema if field.name not in dropped_columns]
    )
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, stack in _stack_by_shape(batch):
                if stack is None:
                    columns = [
                        pa.nulls(len(row_indices), field.type) for field in arrow_schema
                    ]
                else:
                    result = transform(stack)
                    row_indices = row_indices[result.get("picture", slice(None))]
                    columns = [
                        _to_arrow(result[field.name], field.type)
                        for field in arrow_schema
                    ]
                passthrough = [
                    batch[name].take(row_indices) for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    [*passthrough, *columns],
                    names=[*passthrough_schema.names, *arrow_schema.names],
                )

    tune_session(images.sparkSession)
    source = images if keep_unreadable else filter_readable(images)
    flagged = source.withColumn("_readable", is_readable())
    return flagged.mapInArrow(
        process_batches, StructType([*passthrough_schema, *result_schema])
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """Count files and bytes by folder and extension, without decoding anything."""
    return files.groupBy(
        paths.folder("path").alias("folder"), paths.extension("path").alias("extension")
    ).agg(
        expr("count(*) AS n_files"),
        expr("sum(octet_length(content)) AS n_bytes"),
        expr("count_if(octet_length(content) = 0) AS n_empty"),
    )


def shape_counts(images: DataFrame) -> DataFrame:
    """Count readable images by shape, with each shape's share of the total."""
    counts = (
        filter_readable(images)
        .groupBy(*SHAPE_COLUMNS)
        .agg(expr("count(*) AS n_images"))
    )
    return counts.withColumn(
        "share", col("n_images") / counts.agg(F.sum("n_images")).scalar()
    )


def shape_aggregates() -> list[Column]:
    """Return aggregates that show whether all images share one shape, which a mean alone cannot."""
    mean_exprs = [f"avg({name}) AS mean_{name}" for name in SHAPE_COLUMNS]
    min_max_exprs = [
        f"{agg}({name}) AS {agg}_{name}"
        for name in SHAPE_COLUMNS[:2]
        for agg in ("min", "max")
    ]
    same_shape_sql = " AND ".join(
        f"min({name}) = max({name})" for name in SHAPE_COLUMNS
    )
    return [
        expr(sql)
        for sql in (*mean_exprs, *min_max_exprs, f"{same_shape_sql} AS same_shape")
    ]
