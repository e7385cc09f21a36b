"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsieve.sources.tables import create_small_table

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cell count fingerprint group identity key length listed_hash listed_id node original range"
    " rank row salt score segment size spans start text_hash toxic words block col digest draw"
    " form n part pos prefix query vector whitened x"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a reproducible text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> Rows:
    """Return rows with nulls, blank and unusual texts, duplicates, extreme ids and a huge text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, "One"),
        (9005, "Ünï İstanbul K 😀 日本語\x00nul no break  two\r\nlines "),
        (9006, generate_text(40, 9006)),
        (9006, generate_text(40, 9006)),
        (None, generate_text(40, 9007)),
        (-(2**63), generate_text(30, 9008)),
        (2**63 - 1, generate_text(30, 9009)),
        (9010, generate_text(150_000, 9010)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns that conflict with internal names."""
    df = create_small_table(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.repartition(partitions, "doc_id"))


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create an embeddings DataFrame with extra columns that conflict with internal names."""
    df = create_small_table(spark, rows, "vec_id long, embedding array<float>")
    return with_conflicting_columns(df.repartition(partitions, "vec_id"))


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout that the named queries expect."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_columns(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read columns of a table without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*df.toArrow().to_pydict().values()))


def assert_same_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(collect_tuples(df))
    expected = Counter(expected_rows)
    surplus = str(list(actual - expected))[:800]
    missing = str(list(expected - actual))[:800]
    assert actual == expected, f"surplus {surplus}, missing {missing}"


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
