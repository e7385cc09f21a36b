import re
import zlib
from collections import Counter, defaultdict

import pytest

from starsieve.llm import queries
from starsieve.llm.sharding import (
    plan_shards,
    shard_documents,
    to_sized_records,
    write_shards,
)
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_columns,
    collect_tuples,
)


def check_shard_sizes(assignments: list[tuple[str | None, int, int]]) -> list[int]:
    """Assert that (text, shard, slot) rows have contiguous slots, and return bytes per shard."""
    slots, sizes = defaultdict(list), Counter()
    for text, shard, slot in assignments:
        slots[shard].append(slot)
        sizes[shard] += len((text or "").encode()) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def find_cross_shard_texts(
    assignments: list[tuple[str | None, int, int]],
) -> set[str | None]:
    shard_counts = Counter(text for text, _ in {row[:2] for row in assignments})
    return {text for text, n_shards in shard_counts.items() if n_shards > 1}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1"])
def test_corpus_shards_are_balanced_and_duplicates_are_colocated(
    spark, data_folders, name
):
    texts = dict(read_columns(data_folders[name], "documents", "doc_id", "text"))
    layout_df = queries.shard_layout(spark, data_folders[name])
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(layout_df))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes", None)
        for i, text in encoded.items()
    ]
    assert_same_rows(layout_df.drop("shard", "slot"), expected)

    assignments = [(texts[row[0]], *row[4:6]) for row in collect_tuples(layout_df)]
    sizes = check_shard_sizes(assignments)
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.02)
    assert not find_cross_shard_texts(assignments)


def test_splits_only_oversized_groups_and_limits_range_size(spark):
    texts = ["h" * 100] * 4000 + ["w" * 100] * 1100 + [""] * 6000
    texts += [generate_text(i % 35, i) + str(i) for i in range(7000)]
    df = documents(spark, list(enumerate(texts)))
    records_df = to_sized_records(df, "text")
    plan = plan_shards(records_df, 8, ranges_per_shard=32)
    assignments = collect_tuples(plan.place(records_df).select("text", "shard", "slot"))

    sizes = check_shard_sizes(assignments)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=2 / 32)
    assert find_cross_shard_texts(assignments) == {"h" * 100}
    for shard, n_rows in Counter(row[1] for row in assignments).items():
        bounds = [
            slot
            for range_shard, slot in zip(plan.shards, plan.first_slots)
            if range_shard == shard
        ]
        assert (
            max(b - a for a, b in zip(bounds, [*bounds[1:], n_rows]))
            <= 2 * len(texts) / 256
        )
    assert plan_shards(records_df.coalesce(1), 8, ranges_per_shard=32) == plan


def test_write_shards_round_trips_edge_cases_and_preserves_columns(spark, tmp_path):
    df = documents(spark, make_edge_case_rows())
    write_shards(df.withColumnRenamed("salt", "shard"), f"{tmp_path}/shards", 3)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(stored_df.drop("shard", "slot"), collect_tuples(df.drop("salt")))
    max_record_size = len(make_edge_case_rows()[-1][1].encode()) + 1
    assert (
        max(
            check_shard_sizes(collect_tuples(stored_df.select("text", "shard", "slot")))
        )
        == max_record_size
    )


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, "a")] * 3])
def test_fewer_keys_than_shards_leave_shards_empty(spark, rows):
    assignments_df = shard_documents(documents(spark, rows), 4).select("shard", "slot")
    assert_same_rows(assignments_df, [(0, slot) for slot in range(len(rows))])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_layout_handles_null_text_and_empty_input(spark, tmp_path, rows):
    layout_df = queries.shard_layout(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(layout_df.select("doc_id", "size", "text_crc32"), expected)
    positions = set(collect_tuples(layout_df.select("shard", "slot")))
    assert len(positions) == len(rows) and all(
        (shard, slot - 1) in positions for shard, slot in positions if slot
    )


def test_sampled_boundaries_approximate_exact_weighted_key_quantiles(spark):
    rows = [(doc_id, generate_text(1 + doc_id % 90, doc_id)) for doc_id in range(6000)]
    records_df = to_sized_records(documents(spark, rows)).selectExpr(
        "*", "key AS place"
    )
    assignments_df = (
        plan_shards(records_df, 8).place(records_df).select("place", "size", "shard")
    )
    _, sizes, shards = zip(*sorted(collect_tuples(assignments_df)))
    assert list(shards) == sorted(shards)
    cumulative_fractions = [
        sum(sizes[: shards.index(shard)]) / sum(sizes) for shard in range(8)
    ]
    assert cumulative_fractions == pytest.approx(
        [shard / 8 for shard in range(8)], abs=0.003
    )
