"""Small tables of edge cases. All values, malformed lines and files are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve import domain
from tests.support.png import encode_png

TABLES = (
    "photometry",
    "catalog_lines",
    "image_files",
    "image_redeliveries",
    "galaxy_images",
    "morphology",
    "label_lines",
    "asset_map",
)
FILE_TABLES = ("image_files", "image_redeliveries")
NAN = float("nan")

# IDs are above 2**53, so consecutive values would collide if cast to double.
BASE_OBJECT_ID = 734215608000000000

CATALOG_HEADER = (
    "obj_ID,alpha,delta,u,g,r,i,z,run_ID,rerun_ID,cam_col,field_ID,spec_obj_ID,class,redshift,"
    "plate,MJD,fiber_ID"
)
CATALOG_RECORD = "2101171000000007659,1.5,-2,21,20,19,18,17,7,301,1,2,12999000000099986167,STAR,0.5,3,4,5"


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def photometry() -> pa.Table:
    """Build data with missing values, constant and null columns, a hot key and a one-row class."""
    rng = random.Random(1)

    def sample_magnitude() -> float | None:
        valid_value = round(rng.gauss(20, 2), 2)
        return rng.choices([valid_value, None, NAN, -9999.0, 45.0], [88, 3, 3, 3, 3])[0]

    def sample_redshift() -> float | None:
        valid_value = round(rng.expovariate(2) - 0.1, 3)
        return rng.choices([valid_value, None, NAN, 0.0, -0.0], [80, 5, 5, 5, 5])[0]

    classes = ["GALAXY"] * 5 + ["STAR"] * 3 + ["star", "STAR ", "", "ＳＴＡＲ", None]
    rows = []
    for i in range(240):
        rows.append(
            (
                rng.choice([2**62, 2**62 + rng.randrange(60), 2**61 + i * 2**40, None]),
                rng.choice([i / 100, i / 100, None]),
                0.1,
                *(sample_magnitude() for _ in domain.BANDS),
                rng.choice([7, 7, 7, 8, 9, None, 100 + i]),
                301,
                rng.randint(1, 6),
                None,
                rng.choice(
                    [Decimal(10**19 + rng.randrange(20) * 10**9), Decimal(5), None]
                ),
                rng.choice(classes),
                sample_redshift(),
                i % 7,
                rng.choice([51700, 51701, 58900, None]),
                rng.choice([1] * 20 + [1000]),
            )
        )
    rows += rows[:10]
    measurements = (1.0, 0.1, 21.0, 20.0, 19.0, 18.0, 17.0, 7, 301, 1, None, None)
    rows.append((1, *measurements, "QSO", 2.5, 1, 1, 1))
    rows[1] = (2, *measurements, "STAR", 0.5, 1, 1, 1)
    row_ids = rng.sample(range(-50, 5000), len(rows))
    return make_arrow_table(
        [(n, *row) for n, row in zip(row_ids, rows)], domain.OBSERVATION_SCHEMA
    )


def make_catalog(rows: list[dict]) -> pa.Table:
    """Build a catalogue from default values and per-row overrides, with row IDs starting at 0."""
    defaults = dict.fromkeys(domain.CATALOG_SCHEMA.names, 1) | {"class": "STAR"}
    records = [{"row_id": row_id} | defaults | row for row_id, row in enumerate(rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(domain.OBSERVATION_SCHEMA))


def make_catalog_line(**overrides: str) -> str:
    """Build a catalogue CSV line from a valid record and the given field overrides."""
    defaults = dict(zip(domain.CATALOG_SCHEMA.names, CATALOG_RECORD.split(",")))
    return ",".join((defaults | overrides).values())


def make_lines_table(**files: list[str]) -> pa.Table:
    rows = [
        (f"{name}.csv", line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return make_arrow_table(
        [(index, *row) for index, row in enumerate(rows)], domain.LINE_SCHEMA
    )


def catalog_lines() -> pa.Table:
    doubles = [
        "",
        "NA",
        "NaN",
        '"NA"',
        "nan",
        "-9999",
        "-9.999e3",
        "1.",
        ".5",
        ".",
        "+1E+2",
        "1e",
    ]
    doubles += [
        "1e999",
        "1e-999",
        "Infinity",
        " 1",
        "1d",
        "0x1p3",
        '"1,5"',
        "１",
        "1\n",
        '"2.5"',
    ]
    integers = [
        "+7",
        "-0",
        "007",
        "1.0",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
    ]
    spec_obj_ids = ["9" * 20, "1" + "0" * 20, "0" * 30 + "1", "-" + "9" * 20, "NaN"]
    classes = ["GALAXY", "QSO", '"QSO ""weak"""', '"a,b"', '""', '""""', '",""x"","']
    classes += [
        "N A",
        " STAR",
        'a"b',
        '"open',
        '"a"b',
        '"' + 'long "" remark, ' * 3000 + '"',
    ]
    fully_quoted_line = ",".join(
        f'"{field}"' for field in make_catalog_line().split(",")
    )
    return make_lines_table(
        numbers=[
            CATALOG_HEADER,
            *(make_catalog_line(alpha=str(n), g=str(15 + n % 7)) for n in range(8)),
            make_catalog_line(r="-9999"),
            *(make_catalog_line(u=value) for value in doubles),
            *(make_catalog_line(obj_id=value) for value in integers),
            *(make_catalog_line(spec_obj_id=value) for value in spec_obj_ids),
        ],
        text=[
            CATALOG_HEADER,
            *(make_catalog_line(**{"class": value}) for value in classes),
        ],
        shapes=[
            make_catalog_line(),
            *(CATALOG_HEADER, "", " ", "," * 17, "," * 18, fully_quoted_line),
            *(
                make_catalog_line() + ",",
                make_catalog_line().replace(",", ";"),
                make_catalog_line(fiber_id="5\n"),
            ),
        ],
        header_only=[CATALOG_HEADER],
    )


def label_lines() -> pa.Table:
    header = ",".join(domain.LABEL_SCHEMA.names)
    labels = [
        "Er",
        "Er",
        "Er ",
        " Sb",
        "sb",
        "𝑆b",
        "Ｓb",
        "Éi",
        '"Sb, faint"',
        "NA",
        "S𝑆",
        "SＳ",
    ]
    return make_lines_table(
        first=[
            header,
            *(
                f"{BASE_OBJECT_ID + 3 * n},1.5,,{label},{n}"
                for n, label in enumerate(labels)
            ),
        ],
        second=[
            header,
            *(
                f"{BASE_OBJECT_ID},NA,NaN,,",
                f"{BASE_OBJECT_ID + 900},1,2,A,3",
                f"{BASE_OBJECT_ID + 900},1,2,Ei,4",
            ),
            *(
                ",1,2,Sc,3",
                "7.3e17,1,2,Sd,3",
                f"{BASE_OBJECT_ID + 1},1,2,Sa",
                "",
                header,
            ),
        ],
    )


def morphology() -> pa.Table:
    labels = ["Er", "Sb2t", "Sc", "Ei", "A", "Sb"]
    rows = [
        (BASE_OBJECT_ID + n, float(n), NAN if n == 2 else 1.0, labels[n % 6], 40)
        for n in range(40)
    ]
    rows += [
        rows[0],
        (BASE_OBJECT_ID + 1, None, None, "Er", None),
        (BASE_OBJECT_ID + 2, None, None, "Sd", 3),
    ]
    rows += [
        (BASE_OBJECT_ID + 3, 0.0, 0.0, "sb", 1),
        (None, 0.0, 0.0, "Er", 1),
        (None, 0.0, 0.0, "Er", 1),
    ]
    rows += [
        (BASE_OBJECT_ID + 50 + n, 0.0, 0.0, label, 1)
        for n, label in enumerate(["", None, " Er", "Еr"])
    ]
    return make_arrow_table(rows, domain.LABEL_SCHEMA)


def asset_map() -> pa.Table:
    mappings = [(BASE_OBJECT_ID + n, n) for n in range(36) if n != 9]
    mappings += [
        mappings[0],
        (BASE_OBJECT_ID + 4, 5),
        (BASE_OBJECT_ID + 6, 700),
        (None, 9),
        (BASE_OBJECT_ID + 38, None),
    ]
    mappings += [
        (BASE_OBJECT_ID + 50, 40),
        (BASE_OBJECT_ID + 52, 41),
        (BASE_OBJECT_ID + 999, 42),
        (None, None),
    ]
    object_ids, asset_ids = zip(*mappings)
    samples = (["original", "original", "extra", None, "unknown", "Extra"] * 8)[
        : len(mappings)
    ]
    return pa.table({"objid": object_ids, "sample": samples, "asset_id": asset_ids})


def blocks(*boxes: tuple[int, int, int, int], channels: int = 3) -> np.ndarray:
    """Draw white boxes, given as (top, bottom, left, right), on a black 16x16 image."""
    image = np.zeros((16, 16, channels), np.uint8)
    for top, bottom, left, right in boxes:
        image[top:bottom, left:right] = 255
    return image


def make_images() -> list[np.ndarray]:
    rng = np.random.default_rng(2)
    shapes = [
        (9, 14, 3),
        (9, 14, 3),
        (14, 9, 1),
        (1, 1, 3),
        (1, 12, 3),
        (12, 1, 1),
        (33, 20, 3),
    ]
    rows, columns = np.indices((12, 12, 3))[:2]
    return [
        blocks((6, 10, 5, 11)),
        blocks((0, 4, 0, 4)),
        blocks((4, 6, 4, 6), (6, 8, 6, 8)),
        blocks((2, 4, 10, 12), (10, 12, 2, 4)),
        blocks((1, 6, 1, 6), (8, 10, 8, 10)),
        blocks((8, 9, 8, 9)),
        blocks(),
        blocks((3, 4, 14, 16), (4, 5, 0, 2), (15, 16, 0, 16)),
        blocks((0, 1, 0, 16), (2, 9, 3, 4), (2, 9, 9, 10), (8, 9, 3, 10), (2, 3, 6, 7)),
        blocks((6, 10, 5, 11), channels=1),
        np.full((5, 7, 3), 90, np.uint8),
        np.full((5, 7, 1), 200, np.uint8),
        np.array([[[0], [100], [200]]], np.uint8),
        np.array([[[99], [100], [250]]], np.uint8),
        np.array([[[255, 0, 0], [0, 0, 255]]], np.uint8),
        ((rows + columns) % 2 * 255).astype(np.uint8),
        *(rng.integers(0, 256, shape, np.uint8) for shape in shapes),
        *(rng.integers(0, 3, shape, np.uint8) for shape in shapes),
    ]


def make_images_table(images: list[np.ndarray]) -> pa.Table:
    rows = [
        (asset_id, *image.shape, image.tobytes())
        for asset_id, image in enumerate(images)
    ]
    return make_arrow_table(rows, domain.IMAGE_SCHEMA)


def galaxy_images() -> pa.Table:
    invalid_rows = [
        (30, None, 2, 3, bytes(12)),
        (31, 2, 2, 3, None),
        (32, 2, 2, 3, bytes(11)),
        (33, 2, 2, 4, bytes(16)),
        (-1, 0, 0, 3, b""),
        (-2, -2, -2, 1, bytes(4)),
        (-3, 2**31 - 1, 2**31 - 1, 3, bytes(3)),
    ]
    return pa.concat_tables(
        [
            make_images_table(make_images()),
            make_arrow_table(invalid_rows, domain.IMAGE_SCHEMA),
        ]
    )


def get_images_by_path() -> dict[str, np.ndarray]:
    """Return the pixel array of each decodable file in `image_files`, keyed by path."""
    images = make_images()
    by_path = {
        f"batch/{asset_id}.{'jpg' if asset_id % 3 else 'png'}": image
        for asset_id, image in enumerate(images)
    }
    edge_case_paths = [
        "batch/redo/001.jpg",
        "batch/redo/2.JPG",
        "4.jpeg",
        "batch/5 (1).jpg",
        "a.b/77",
    ]
    edge_case_paths += [
        "batch/1234567890123456789.jpg",
        "batch/6.tar.jpg",
        "batch/a+b %20ü.png",
    ]
    return by_path | dict(zip(edge_case_paths, images))


def image_files() -> pa.Table:
    contents = {path: encode_png(image) for path, image in get_images_by_path().items()}
    contents |= {
        "batch/40.jpg": b"",
        "batch/41.jpg": b"<html>not found</html>",
        "batch/42.png": contents["batch/18.png"][:70],
        "batch/43.jpg": b"\xff\xd8\xff\xe0\x00\x10",
        "notes.txt": b"remember the flats",
    }
    base_time = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        (path, base_time - timedelta(microseconds=path == "batch/redo/2.JPG"), content)
        for path, content in contents.items()
    ]
    return make_arrow_table(rows, domain.FILE_SCHEMA)


def image_redeliveries() -> pa.Table:
    """Build files, some corrupt, with newer, equal and older timestamps than `image_files`."""
    redelivered_png = encode_png(blocks((2, 9, 3, 12)))
    deliveries = [
        ("_late/0.PNG", 5, redelivered_png),
        (".sync/0003", 5, redelivered_png),
        ("batch/6.png", 0, redelivered_png),
        ("a/7.jpg", 0, redelivered_png),
        ("z/8.jpg", 0, redelivered_png),
        ("z/10.jpg", -5, redelivered_png),
        ("z/11.png", 5, redelivered_png[:-1]),
        ("z/40.jpg", -5, redelivered_png),
        ("z/41.jpg", 5, b""),
        ("z/_DSC12.jpg", 5, redelivered_png),
        ("notes.txt", 0, b"sent again"),
    ]
    base_time = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        (path, base_time + timedelta(seconds=delay), data)
        for path, delay, data in deliveries
    ]
    return make_arrow_table(rows, domain.FILE_SCHEMA)


def make_edge_case_tables() -> dict[str, pa.Table]:
    builders = (
        photometry,
        catalog_lines,
        image_files,
        image_redeliveries,
        galaxy_images,
        morphology,
        label_lines,
        asset_map,
    )
    return {build.__name__: build() for build in builders}


def make_series_table(**series) -> pa.Table:
    """Build a long-format (name, value) table from named lists of values."""
    names = [name for name, values in series.items() for _ in values]
    return pa.table(
        {"name": names, "value": np.concatenate([*series.values()]).astype(float)}
    )
