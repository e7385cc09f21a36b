"""Infer column names and types from CSV files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    forall,
    lit,
    lower,
    min_by,
    size,
)
from pyspark.sql.types import DataType, StructField, StructType

from starsieve.operators.joins import Lookup
from starsieve.operators.series import nan_to_null
from starsieve.sources.csv_files import POSITIONS, WIDTH, CsvFiles
from starsieve.sources.csv_syntax import (
    EXTENDED_NULL_MARKERS,
    NULL_MARKERS,
    exported_type,
    parse_fields,
    parse_fields_lenient,
    null_if_missing,
    widest_type,
)
from starsieve.sources.files import list_data_files


def discover_columns(
    lines: DataFrame, missing: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Profile each file's columns using its own header and all of its records.

    Returns ``file_name``, ``ordinal``, ``column_name``, ``n_records``, ``n_missing`` and
    ``data_type``. Only lines with as many well-formed fields as the header count as records, and
    repeated headers are excluded. A file without a well-formed header produces no rows.
    """
    headers = (
        lines.where("line_no = 1")
        .groupBy("file_name")
        .agg(min_by("line", "line_id").alias("line"))
        .selectExpr("file_name", f"{parse_fields('line')} AS names")
    )
    headers = Lookup.of(headers).where("names IS NOT NULL")
    data_lines = headers.attach_to(
        lines.where("line_no > 1").select("file_name", "line"), ["file_name"]
    )
    fields_df = (
        data_lines.selectExpr(
            "file_name", "names", f"explode(array({parse_fields('line')})) AS fields"
        )
        .where("size(fields) = size(names) AND fields != names")
        .selectExpr("file_name", "posexplode(fields) AS (position, field)")
        .withColumn("field", F.expr(null_if_missing("field", missing)))
    )
    stats_df = fields_df.groupBy("file_name", "position").agg(
        F.expr("count(*) AS n_records"),
        F.expr("count_if(field IS NULL) AS n_missing"),
        F.expr(f"{widest_type('field')} AS data_type"),
    )
    columns_df = headers.frame.selectExpr(
        "file_name", "posexplode(names) AS (position, column_name)"
    )
    return columns_df.join(stats_df, ["file_name", "position"], "left").selectExpr(
        "file_name",
        "position + 1 AS ordinal",
        "column_name",
        "coalesce(n_records, 0) AS n_records",
        "coalesce(n_missing, 0) AS n_missing",
        "coalesce(data_type, 'double') AS data_type",
    )


def _infer_types(
    df: DataFrame,
    value_exprs: Sequence[str],
    type_agg_fn: Callable[[str], str] = widest_type,
) -> list[DataType]:
    """Infer the narrowest type that fits all string values of each SQL expression."""
    fields_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (position, field)"
    )
    inferred_types = dict(
        fields_df.groupBy("position").agg(F.expr(type_agg_fn("field"))).collect()
    )
    return [
        DataType.fromDDL(inferred_types.get(position, "double"))
        for position in range(len(value_exprs))
    ]


def infer_schema_from_header(
    lines: DataFrame, declared: StructType, missing: Sequence[str] = NULL_MARKERS
) -> StructType:
    """Build a schema with lowercase column names from the header shared by all files.

    Headers may differ in case and quoting. Types come from ``declared``. Undeclared types are
    inferred from all lines with a valid shape, which requires an extra scan.
    """
    lowercase_sql = "transform(fields, field -> lower(field))"
    parsed_df = lines.selectExpr(
        "line_no", f"explode(array({parse_fields('line')})) AS fields"
    )
    headers = [
        row[0]
        for row in parsed_df.where("line_no = 1")
        .selectExpr(lowercase_sql)
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(f"Expected one common header, found {headers}")

    (names,) = headers
    types = {field.name.lower(): field.dataType for field in declared}
    if undeclared_cols := [name for name in names if name not in types]:
        is_record = (size("fields") == len(names)) & (
            F.expr(lowercase_sql) != lit(names)
        )
        value_exprs = [
            null_if_missing(f"get(fields, {names.index(name)})", missing)
            for name in undeclared_cols
        ]
        types |= zip(
            undeclared_cols, _infer_types(parsed_df.where(is_record), value_exprs)
        )
    return StructType([StructField(name, types[name]) for name in names])


def _field_value_sql(position: int, missing: Sequence[str]) -> str:
    """Return SQL that looks up a column's value in a record's ``fields`` using `POSITIONS`."""
    return null_if_missing(f"get(fields, {POSITIONS}[{position}])", missing)


def read_delivery(
    files: DataFrame, declared: StructType, missing: Sequence[str] = NULL_MARKERS
) -> tuple[DataFrame, StructType]:
    """Return the records and schema of the listed files, for validation by `csv_lines`.

    The schema is the union of all header columns, lowercased. Types come from ``declared``.
    Undeclared types are inferred from all records with a valid shape, excluding repeated headers,
    which requires an extra scan.
    """
    records, header_names = CsvFiles.of(files).records(expected=declared.names)
    names = [name.lower() for name in header_names]
    if not names:
        raise ValueError("Expected CSV files with a header, but found none")
    types = {field.name.lower(): field.dataType for field in declared}
    if undeclared_cols := [name for name in names if name not in types]:
        is_header = forall("fields", lambda field: lower(field).isin("", *names))
        parsed_df = records.selectExpr(
            "*", f"explode(array({parse_fields('line')})) AS fields"
        )
        well_formed_df = parsed_df.where(
            (array_size("fields") == col(WIDTH)) & ~is_header
        )
        value_exprs = [
            _field_value_sql(names.index(name), missing) for name in undeclared_cols
        ]
        types |= zip(undeclared_cols, _infer_types(well_formed_df, value_exprs))
    return records, StructType([StructField(name, types[name]) for name in names])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = EXTENDED_NULL_MARKERS,
) -> DataFrame:
    """Read trusted CSV files, each using its own header. Type inference requires an extra scan.

    Names match case-insensitively, and a column is null for files that lack it. A ``schema``
    selects columns by name, or renames them all by position if no names match. Empty fields,
    ``missing`` markers, NaN and values that cannot be cast to a declared type become null. Spaces
    around numbers are ignored and blank lines are skipped. A record with more fields than its
    header raises an error. ``inf`` is numeric, and a column of ``true`` and ``false`` is boolean.
    """
    files = CsvFiles.of(list_data_files(spark, path))
    records, names = files.records(expected=schema.names if schema else ())
    if not names:
        raise ValueError(f"No CSV file with a header in {path}")
    records = records.where(btrim("line", lit(" \t")) != "")
    error_message_sql = (
        "format_string('Too many fields in line %d of %s', line_no, file_name)"
    )
    parsed_df = records.selectExpr(
        "*", f"explode(array({parse_fields_lenient('line')})) AS fields"
    ).where(f"assert_true(size(fields) <= {WIDTH}, {error_message_sql}) IS NULL")
    value_exprs = [
        _field_value_sql(position, missing) for position in range(len(names))
    ]
    if schema:
        value_exprs = [
            value_exprs[position] for position in _declared_positions(schema, names)
        ]
        names, types = schema.names, [field.dataType for field in schema]
    else:
        types = _infer_types(
            parsed_df, [f"trim({expr})" for expr in value_exprs], exported_type
        )
    typed_cols = (
        F.expr(expr).try_cast(data_type) for expr, data_type in zip(value_exprs, types)
    )
    return nan_to_null(parsed_df.select(*typed_cols).toDF(*names))


def _declared_positions(schema: StructType, names: Sequence[str]) -> list[int]:
    positions = {name.lower(): position for position, name in enumerate(names)}
    missing_cols = [name for name in schema.names if name.lower() not in positions]
    if len(missing_cols) == len(schema) == len(names):
        return list(positions.values())
    if missing_cols:
        raise ValueError(
            f"Required columns {missing_cols} are missing from {list(names)}"
        )
    return [positions[name.lower()] for name in schema.names]
