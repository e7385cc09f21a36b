"""Read CSV files as numbered lines and parse them into validated, typed records.

Spark's CSV reader is too permissive for auditable ingestion: it trims numbers, accepts ``1d`` and
``Inf`` as doubles and cannot report which line was invalid. Files are therefore read as text and
validated with SQL expressions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from starsieve.functions.sql import quote
from starsieve.sources.csv_files import POSITIONS, WIDTH, CsvFiles
from starsieve.sources.csv_syntax import (
    ANY_FIELD,
    INTEGER,
    NULL_MARKERS,
    REAL,
    is_well_formed,
    matches,
    split_well_formed,
    unescape_quotes,
    null_if_missing,
)
from starsieve.sources.files import list_data_files
from starsieve.sources.quarantine import TABLE, Screened


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no`` and ``line`` for a file, directory or glob.

    ``line_no`` counts from 1 in each file and ``line_id`` from 0 across all files in name order. A
    record with multiline quoted fields is a single row, numbered by its first line.
    """
    return CsvFiles.of(list_data_files(spark, path)).lines()


def _number_pattern(data_type: NumericType) -> str:
    is_integral = isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )
    return INTEGER if is_integral else REAL


def _field_pattern(data_type: DataType, missing: Sequence[str]) -> str:
    if not isinstance(data_type, NumericType):
        return ANY_FIELD

    def build_alternation(markers: Sequence[str]) -> str:
        return "|".join([_number_pattern(data_type), *map(re.escape, markers)])

    unquoted_markers = [marker for marker in missing if not set(marker) & set(',"')]
    return (
        f'(?:{build_alternation(unquoted_markers)}|"(?:{build_alternation(missing)})")'
    )


def _cast_field_sql(position: int, field: StructField) -> str:
    value_sql = f"get(_fields, {position})"
    if not isinstance(field.dataType, NumericType):
        value_sql = unescape_quotes(value_sql)
    return f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS {quote(field.name)}"


def _out_of_range_sql(position: int, field: StructField) -> str:
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"abs({quote(field.name)}) = double('Infinity')"
    return f"({quote(field.name)} IS NULL AND get(_fields, {position}) IS NOT NULL)"


def _add_column_with_pushdown_barrier(
    df: DataFrame, value_sql: str, name: str
) -> DataFrame:
    """Add a column by exploding a single-element array, which blocks predicate pushdown.

    Otherwise a downstream filter is pushed down and re-evaluates the expression per reference.
    """
    return df.selectExpr("*", f"explode(array({value_sql})) AS {name}")


def _split_by_position(
    lines: DataFrame, schema: StructType, missing: Sequence[str]
) -> tuple[DataFrame, str]:
    """Split lines into ``_fields``, which is null unless every field matches its type's pattern.

    Also returns a SQL predicate that checks for exactly one well-formed field per column.
    """
    # Atomic groups prevent backtracking in every field when a null marker is also a valid number.
    patterns = (
        rf"(?>{_field_pattern(field.dataType, missing)}(?=,|\z))" for field in schema
    )
    split_sql = (
        f"if({matches('line', ','.join(patterns))}, {split_well_formed('line')}, NULL)"
    )
    fields_sql = f"transform({split_sql}, field -> {null_if_missing('field', missing)})"
    return _add_column_with_pushdown_barrier(lines, fields_sql, "_fields"), matches(
        "line", ",".join([ANY_FIELD] * len(schema))
    )


def _split_by_header(
    lines: DataFrame, schema: StructType, missing: Sequence[str]
) -> tuple[DataFrame, str]:
    """Like `_split_by_position`, but map fields to schema columns using `POSITIONS`."""
    split_sql = f"if({is_well_formed('line')}, {split_well_formed('line')}, NULL)"
    aligned_sql = (
        f"transform({POSITIONS}, at -> {null_if_missing('get(_split, at)', missing)})"
    )
    has_valid_shape = f"array_size(_split) = {WIDTH}"
    type_checks = [
        f"({matches(f'_bound[{position}]', _number_pattern(field.dataType))}) IS NOT FALSE"
        for position, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    ]
    fields_sql = f"if(least(true, {', '.join([f'({has_valid_shape}) IS TRUE', *type_checks])}), _bound, NULL)"
    lines = _add_column_with_pushdown_barrier(
        _add_column_with_pushdown_barrier(lines, split_sql, "_split"),
        aligned_sql,
        "_bound",
    )
    return (
        _add_column_with_pushdown_barrier(lines, fields_sql, "_fields"),
        has_valid_shape,
    )


def _line_columns(lines: DataFrame) -> list[str]:
    return lines.drop(POSITIONS, WIDTH).columns


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    missing: Sequence[str] = NULL_MARKERS,
    status_col: str = "status",
) -> DataFrame:
    """Add a status column and the schema's columns, which are null unless the status is ``ok``.

    Headers and empty lines are ``skipped``. A line is ``bad_shape`` unless it has exactly one
    well-formed field per column, and ``bad_value`` if a field is neither valid for its type nor a
    ``missing`` marker. Values are not trimmed. This is a single map stage, so it supports streaming.

    Fields must be in schema order, except for lines from `csv_schema.read_delivery`, which follow
    their own file's header.
    """
    split_fn = _split_by_header if POSITIONS in lines.columns else _split_by_position
    fields_df, has_valid_shape = split_fn(
        lines, schema, [marker.replace('"', '""') for marker in missing]
    )
    overflow_sql = ", ".join(_out_of_range_sql(*item) for item in enumerate(schema))
    status_sql = f"""
        CASE WHEN line_no <= 1 OR line = '' THEN 'skipped'
             WHEN _fields IS NOT NULL THEN if(greatest(false, {overflow_sql}), 'bad_value', 'ok')
             WHEN {has_valid_shape} THEN 'bad_value'
             ELSE 'bad_shape' END"""
    typed_df = fields_df.selectExpr(
        "*", *(_cast_field_sql(*item) for item in enumerate(schema))
    )
    return _add_column_with_pushdown_barrier(
        typed_df, status_sql, status_col
    ).selectExpr(
        *map(quote, _line_columns(lines)),
        status_col,
        *(
            f"if({status_col} = 'ok', {name}, NULL) AS {name}"
            for name in map(quote, schema.names)
        ),
    )


def parse_records(
    lines: DataFrame, schema: StructType, missing: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return ``line_id`` and the typed columns for valid lines only."""
    valid_df = parse_lines(lines, schema, missing, "_status").where("_status = 'ok'")
    return valid_df.select("line_id", *map(quote, schema.names))


def validate_lines(
    lines: DataFrame,
    schema: StructType,
    key: str | None = "line_id",
    missing: Sequence[str] = NULL_MARKERS,
) -> Screened:
    """Accept valid records with ``line_id`` as ``key``; quarantine invalid lines as raw text."""
    quarantine_cols = _line_columns(lines)
    key_cols = [key] if key else []
    if conflicts := {*quarantine_cols, *key_cols, "reason", TABLE} & {
        name.lower() for name in schema.names
    }:
        raise ValueError(f"The column names {sorted(conflicts)} are reserved")
    parsed_df = parse_lines(lines, schema, missing, "_status").where(
        "_status != 'skipped'"
    )
    extra_cols = dict.fromkeys(key_cols, col("line_id")) | {
        "reason": expr("nullif(_status, 'ok')")
    }
    return Screened(
        parsed_df.withColumns(extra_cols), [*key_cols, *schema.names], quarantine_cols
    )
