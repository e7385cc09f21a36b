"""End-to-end tests on a synthetic corpus with toxic text, duplicates, contamination and PII."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from starsieve.llm.packing import assemble_sequences
from starsieve.session import make_scratch_path, stage
from starsieve.sources.releases import get_latest_release, publish
from starsieve.sources.tables import create_small_table
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)
from tests.llm.test_packing import check_sequence_lengths
from tests.llm.test_toxicity import insert_insults

PASSAGE = generate_text(14, 7000)


def write_corpus(spark, data_dir, rows, labels) -> str:
    return write_data_dir(
        data_dir,
        documents=documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        labels=create_small_table(spark, labels, "doc_id long, toxic int"),
        benchmark=create_small_table(
            spark, [(1, PASSAGE), (2, None)], "item_id long, text string"
        ),
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [(i, generate_text(30 + i % 50, i)) for i in range(300)]
    toxic = [(i, insert_insults(generate_text(60, i), i)) for i in range(300, 380)]
    duplicates = [
        (400, clean[0][1]),
        (401, clean[1][1].upper().replace("É", "é").replace("Ñ", "ñ")),
    ]
    duplicates += [(9999, make_edge_case_rows()[-1][1] + " and more")]
    contaminated = [(500, f"{generate_text(40, 500)} {PASSAGE}.")]
    pii_row = (
        600,
        f"{generate_text(40, 600)} ask someone@example.org, password='made-up'",
    )
    rows = clean + toxic + duplicates + contaminated + [pii_row] + make_edge_case_rows()
    labels = [(i, int(i >= 300)) for i in range(370)]

    with publish(spark, f"{tmp_path}/out") as release:
        data_dir = write_corpus(spark, tmp_path, rows, labels)
        results = corpus_pipeline.run_stages(spark, data_dir, release)
    assert set(release.schemas) == {"personal_data", "packing"}
    layout_df = release.read("packing")
    redacted_row = (600, f"{generate_text(40, 600)} ask <EMAIL>, password='<SECRET>'")
    edge_case_duplicates = [
        row for row in make_edge_case_rows() if row[0] in (9002, 9003, 9006)
    ][:3]
    changes = [
        (toxic, []),
        (duplicates + edge_case_duplicates, []),
        (contaminated, []),
        ([pii_row], [redacted_row]),
    ]
    for (name, _), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], changes, strict=True
    ):
        for row in removed:
            rows.remove(row)
        rows += added
        stage_df = results[name]
        assert stage_df.columns == [*documents(spark, []).columns, "n_chars"]
        expected = [
            (i, text, None if text is None else len(text), "extra") for i, text in rows
        ]
        assert_same_rows(
            stage_df.select("doc_id", "text", "n_chars", "original"), expected
        )
    seq_lengths = check_sequence_lengths(collect_tuples(layout_df.drop("ids")), rows)
    assert layout_df.where("crc32(ids) != ids_crc32").isEmpty()
    assert_same_rows(
        assemble_sequences(layout_df).select("sequence_id", "n_tokens"),
        enumerate(seq_lengths),
    )


def test_run_cleans_up_scratch_files_and_publishes_only_redacted_text(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [(1, "ask someone@example.org")], [(1, 0)])
    # Other applications may write concurrently to their own parts of the shared scratch directory.
    scratch_dir = Path(urlparse(make_scratch_path(spark, "unused")).path).parent
    stage(spark.range(1), "earlier")
    files_before = set(scratch_dir.rglob("*.parquet"))
    pieces_df = corpus_pipeline.run_and_publish(spark, data_dir, f"{tmp_path}/out")
    assert files_before and set(scratch_dir.rglob("*.parquet")) == files_before
    redacted_rows = [(1, "ask <EMAIL>")]
    check_sequence_lengths(collect_tuples(pieces_df.drop("ids")), redacted_rows)
    published_df = get_latest_release(spark, f"{tmp_path}/out").read("personal_data")
    assert_same_rows(published_df.select("doc_id", "text"), redacted_rows)


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tmp_path, name, function):
    data_dir = write_corpus(spark, tmp_path, [], [])
    assert_same_rows(
        function(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir),
        [],
    )
