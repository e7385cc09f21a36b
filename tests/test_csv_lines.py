"""Tests for CSV parsing and validation. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starsieve.domain import CATALOG_SCHEMA
from starsieve.operators.cleaning import with_column_roles
from starsieve.sources.csv_lines import parse_lines, parse_records, read_lines
from starsieve.sources.csv_schema import (
    discover_columns,
    read_csv,
    infer_schema_from_header,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.datasets import make_catalog_line, make_lines_table
from tests.support.files import blocks_of


def test_parse_lines_assigns_status_by_error_type(spark):
    cases = {
        make_catalog_line(): "ok",
        make_catalog_line(u='"NA"', g="", plate="NaN", redshift="6.27e-05"): "ok",
        "": "skipped",
        make_catalog_line() + ",": "bad_shape",
        make_catalog_line(**{"class": '"open'}): "bad_shape",
        make_catalog_line(obj_id="2.1E+18"): "bad_value",
        make_catalog_line(obj_id="9223372036854775808"): "bad_value",
        make_catalog_line(u="1e999"): "bad_value",
        make_catalog_line(u=" 20"): "bad_value",
        make_catalog_line(u='"20,5"'): "bad_value",
    }
    lines_df = spark.createDataFrame(make_lines_table(delivery=["header", *cases]))
    parsed = {
        row["line"]: row for row in collect_rows(parse_lines(lines_df, CATALOG_SCHEMA))
    }
    assert {line: row["status"] for line, row in parsed.items()} == {
        "header": "skipped",
        **cases,
    }
    assert all(
        (row["alpha"] is None) == (row["status"] != "ok") for row in parsed.values()
    )
    assert parsed[make_catalog_line()]["obj_id"] == 2101171000000007659
    assert parsed[make_catalog_line()]["spec_obj_id"] == Decimal("12999000000099986167")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(5)

    def random_string() -> str | None:
        return "".join(rng.choices('","\',\\ aé𝑆', k=rng.randrange(6))) or None

    numbers = (rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(500))
    records = [(random_string(), number, random_string()) for number in numbers]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "x", "b"), *records])
    lines_df = spark.createDataFrame(
        make_lines_table(written=buffer.getvalue().splitlines())
    )
    parsed_df = parse_records(
        lines_df, StructType.fromDDL("a string, x double, b string")
    )
    assert [tuple(row[1:]) for row in parsed_df.orderBy("line_id").collect()] == records


def test_lines_are_numbered_across_blocks_and_files(spark, tmp_path):
    files = {
        "a b+c": [f"line {n}" * (n % 4) for n in range(3000)],
        "sub/a": ["x", "", "y"],
    }
    (tmp_path / "sub").mkdir()
    (tmp_path / "a b+c.csv").write_text("\n".join(files["a b+c"]) + "\n")
    (tmp_path / "sub/a.csv").write_bytes(
        "\r\n".join(files["sub/a"]).encode("utf-8-sig")
    )
    with blocks_of(spark, 4000):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows(lines_df, make_lines_table(**files).to_pylist())


def test_header_selects_and_orders_declared_columns(spark):
    lines_table = make_lines_table(
        a=['"Redshift",obj_ID,note'], b=['redshift,"obj_id","note"', "1,2,faint"]
    )
    lines_df = spark.createDataFrame(lines_table)
    expected = "struct<redshift:double,obj_id:bigint,note:string>"
    assert infer_schema_from_header(lines_df, CATALOG_SCHEMA).simpleString() == expected
    with pytest.raises(ValueError, match="one common header"):
        infer_schema_from_header(
            spark.createDataFrame(make_lines_table(a=["u,g"], b=["g,u"])),
            CATALOG_SCHEMA,
        )


def test_read_csv_infers_column_types(spark, tmp_path):
    path = tmp_path / "labels.csv.gz"
    path.write_bytes(
        gzip.compress(b'id,x,label\n734215608003577925,NA,"a ""b"""\n2,1.5,\n')
    )
    expected = [
        {"id": 734215608003577925, "x": None, "label": 'a "b"'},
        {"id": 2, "x": 1.5, "label": None},
    ]
    assert_rows(read_csv(spark, str(path)), expected)


def test_read_csv_converts_nan_and_missing_value_markers_to_null(spark, tmp_path):
    (tmp_path / "in.csv").write_text("x,y\nNaN,--\n1.5, 2\n")
    path = str(tmp_path / "in.csv")
    assert read_csv(spark, path).collect() == [(None, "--"), (1.5, " 2")]
    assert read_csv(spark, path, missing=["--", "NaN"]).collect() == [
        (None, None),
        (1.5, 2),
    ]
    schema = StructType.fromDDL("a double, b int")
    assert read_csv(spark, path, schema, missing=[]).collect() == [
        (None, None),
        (1.5, 2),
    ]


def test_missing_value_markers_are_configurable(spark):
    records = ['n/a?,"n/a?"', '"a,b",NA', "-1,", "NA,x", "n/,x", "a,b,x", "-12,x"]
    lines_df = spark.createDataFrame(make_lines_table(delivery=["x,note", *records]))
    schema = StructType.fromDDL("x double, note string")
    parsed_df = parse_records(lines_df, schema, missing=["n/a?", "a,b", "-1"]).orderBy(
        "line_id"
    )
    assert parsed_df.collect() == [
        (1, None, None),
        (2, None, "NA"),
        (3, None, ""),
        (7, -12.0, "x"),
    ]


def test_columns_are_discovered_from_each_file_header(spark):
    header = 'MJD,"a ""b""",RedShift,Class,note,blank,huge'
    records = [
        f"+1,{2**63},1e3,STAR,1e999,NA,{10**20}",
        f'"2",-5,7,"",1,--,{10**400}',
        '"MJD","a ""b""",RedShift,Class,note,blank,huge',
        "too,short",
        'x,x,x,x,x,x,"open',
        "",
    ]
    lines_table = make_lines_table(
        full=[header, *records], bare=["x"], empty=["", "1"], broken=['a"b', "1"]
    )
    columns_df = with_column_roles(
        discover_columns(spark.createDataFrame(lines_table), ["", "NA", "--"])
    )
    assert sorted(columns_df.collect()) == [
        ("bare.csv", 1, "x", 0, 0, "double", "feature"),
        ("full.csv", 1, "MJD", 2, 0, "bigint", "dropped"),
        ("full.csv", 2, 'a "b"', 2, 0, "decimal(20,0)", "feature"),
        ("full.csv", 3, "RedShift", 2, 0, "double", "target"),
        ("full.csv", 4, "Class", 2, 1, "string", "feature"),
        ("full.csv", 5, "note", 2, 0, "string", "left_out"),
        ("full.csv", 6, "blank", 2, 2, "double", "feature"),
        ("full.csv", 7, "huge", 2, 0, "string", "left_out"),
    ]
