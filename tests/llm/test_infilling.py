import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsieve.llm import queries
from starsieve.llm.infilling import (
    InfillSettings,
    build_character_index,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    read_columns,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_parts(
    doc_id: int | None, units: list[str], seed: int
) -> tuple[list[str], list[int]]:
    digest = sha256(f"{seed}" if doc_id is None else f"{seed}:{doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    return [
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    ], draws


def reference_row(doc_id: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    (prefix, middle, suffix), draws = reference_parts(doc_id, units, seed=1)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha256(text), sha256(text)
    form = "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}"
    if draws[3] % 100 < 20:
        form = "spm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        sha256(output),
        sha256(text),
    )


def make_fuzz_rows() -> list[tuple[int, str]]:
    rng = random.Random(0)
    fragments = [*"aZ@[`{<>PSM \néÁ日😀", "word", "<S", "M>", "é"]
    return [
        (-i, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for i in range(1, 3000)
    ]


@given(st.text())
def test_character_index_converts_offsets_and_stores_only_multibyte_characters(text):
    index = build_character_index(np.frombuffer(text.encode(), np.uint8))
    offsets = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert index.to_cells(np.arange(len(text) + 1)).tolist() == offsets
    assert index.to_units(np.array(offsets)).tolist() == list(range(len(text) + 1))
    assert len(index._cells) == sum(not character.isascii() for character in text)


def test_infilling_matches_reference_on_corpus_and_edge_cases(
    spark, data_folders, tmp_path
):
    rows = read_columns(data_folders["sf0.01"], "documents", "doc_id", "text")
    rows += make_edge_case_rows() + make_fuzz_rows()
    expected = [reference_row(doc_id, text or "") for doc_id, text in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    assert_same_rows(queries.infilled_texts(spark, data_dir), expected)


def test_character_level_infilling_round_trips_with_custom_sentinels(spark):
    settings = InfillSettings("character", 100, 100, "«pre»", "«suf»", "«mid»", seed=9)
    rows = [row for row in make_fuzz_rows() if row[1]]
    expected = []
    for doc_id, text in rows:
        (prefix, middle, suffix), _ = reference_parts(doc_id, list(text), seed=9)
        expected.append((doc_id, f"«suf»{suffix}«pre»{prefix}«mid»{middle}", text))
    result_df = fill_in_middle(documents(spark, rows), settings)
    restored_col = restore_text(col("text"), col("form"), settings)
    assert_same_rows(result_df.select("doc_id", "text", restored_col), expected)


def test_handles_empty_input_and_invalid_utf8_and_rejects_overlapping_sentinels(spark):
    assert_same_rows(fill_in_middle(documents(spark, [])), [])
    # These synthetic bytes are intentionally invalid UTF-8.
    result_df = fill_in_middle(
        spark.range(1).selectExpr("id AS doc_id", "string(X'61F062') AS text")
    )
    assert_same_rows(
        result_df.select(restore_text(col("text"), col("form"))), [("a�b",)]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    for sentinel in ("", "<S>", "##", ">x"):
        with pytest.raises(ValueError, match="overlap"):
            InfillSettings(prefix_mark=sentinel)
