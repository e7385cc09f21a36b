import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm import joins, ragged
from starsieve.llm.batches import ROW_BYTES, rebatch_by_bytes, map_groups
from starsieve.llm.words import PUNCTUATION_TABLE, split_words
from starsieve.session import overridden
from starsieve.sources.tables import create_small_table
from tests.llm.support import (
    assert_same_rows,
    documents,
    plain_words,
    get_executed_plan,
)
from tests.support.settings import NO_BROADCAST_NO_AQE_CONF


@given(st.lists(st.lists(st.integers(0, 3000), max_size=12), max_size=6))
def test_rebatch_preserves_rows_in_order_and_flushes_at_byte_limit(sizes):
    texts = [["x" * size for size in batch] for batch in sizes]
    input_batches = [
        pa.record_batch({"text": pa.array(values, pa.string())}) for values in texts
    ]
    batches = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(input_batches, 2000)
    ]
    assert sum(batches, []) == sum(texts, [])
    row_sizes_by_batch = [
        [len(text) + ROW_BYTES for text in batch] for batch in batches
    ]
    assert all(
        row_sizes and sum(row_sizes[:-1]) < 2000 for row_sizes in row_sizes_by_batch
    )
    assert all(sum(row_sizes) >= 2000 for row_sizes in row_sizes_by_batch[:-1])


@given(st.lists(st.text("aZ09 .-_\n\x00é😀K"), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    words, counts = split_words(pa.array(["skipped", *texts])[1:], PUNCTUATION_TABLE)
    expected = list(map(plain_words, texts))
    assert [word.decode() for word in words.to_pylist()] == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@given(st.lists(st.integers(0, 30)))
def test_batch_slices_cover_all_lists_and_respect_soft_limit(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in ragged.batch_slices(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 20 for batch in batches)


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def get_group_sizes(batch, sizes):
        return batch["key"].take(ragged.offsets(sizes)[:-1]), sizes

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = map_groups(df, ["key"], get_group_sizes, "key long, n long")
        assert_same_rows(result, [(key, 2 * key + 1) for key in range(20)])


def test_document_keys_are_broadcast_only_within_row_threshold(spark, monkeypatch):
    df = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    doc_keys = documents(spark, [(2, "b"), (None, "c"), (7, "a"), (1, "b")])
    doc_keys = doc_keys.select("doc_id", joins.text_hash().alias("text_hash"))
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "Broadcast" in get_executed_plan(joins.anti_join_documents(df, doc_keys))
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
        assert "Broadcast" not in get_executed_plan(
            joins.anti_join_documents(df, doc_keys)
        )
        assert_same_rows(
            joins.anti_join_documents(df, doc_keys).select("text"), [("a",)]
        )
        assert_same_rows(joins.with_rows(df, doc_keys).select("text"), [("b",), ("c",)])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, 1L) AS key")
    lookup = create_small_table(
        spark, [(1, "hot"), (3, "rare")], "key long, answer string"
    )
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = joins.salted_left_join(skewed, lookup, "key", spread_by="id")
        pdf = joined.selectExpr("answer", "spark_partition_id() AS task").toPandas()
    assert pdf.answer.fillna("none").value_counts().to_dict() == dict(
        hot=6000, none=2999, rare=1
    )
    assert pdf.task.value_counts().max() < 2000
