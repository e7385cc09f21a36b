import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsieve.llm import queries
from starsieve.llm.packing import (
    MAX_PADDING,
    solve_subset_sum,
    pack_documents,
    place_pieces,
    plan_patterns,
)
from starsieve.llm.tokens import tokenizer_path
from tests.llm.support import (
    Rows,
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_columns,
    collect_tuples,
)

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def encode_rows(rows: Rows) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]


def check_sequence_lengths(layout: list[tuple], rows: Rows) -> list[int]:
    """Assert that every token is packed exactly once with no gaps, and return sequence lengths."""
    unmatched_pieces = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, _, _ in layout:
        unmatched_pieces[doc_id, doc_tokens, start].append((length, checksum))
    min_pieces = 0
    for (doc_id, _), ids in zip(rows, encode_rows(rows)):
        ids, start = np.array(ids, "<u4"), 0
        min_pieces += -(-len(ids) // 2048)
        while start < len(ids):
            candidates = unmatched_pieces[doc_id, len(ids), start]
            matched = next(
                (n, crc)
                for n, crc in candidates
                if crc == zlib.crc32(ids[start : start + n])
            )
            candidates.remove(matched)
            start += matched[0]
        assert start == len(ids)
    assert not any(unmatched_pieces.values())

    seq_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        layout, key=lambda piece: piece[5:]
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    assert max(seq_lengths.values()) <= 2048
    assert all(
        n_tokens >= (1 - MAX_PADDING) * 2048
        for n_tokens in list(seq_lengths.values())[:-1]
    )
    assert min_pieces <= len(layout) < min_pieces + len(seq_lengths)
    return list(seq_lengths.values())


@given(LENGTH_HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    choices = itertools.product(
        *(range(0, k * n + 1, k) for k, n in length_counts.items())
    )
    subset = solve_subset_sum(length_counts, capacity)
    assert subset <= Counter(length_counts)
    assert sum(subset.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@given(LENGTH_HISTOGRAMS)
def test_patterns_use_every_piece_once(length_counts):
    patterns = list(plan_patterns(length_counts, 40))
    assert all(sum(pattern.elements()) <= 40 for pattern, _ in patterns)
    assert (
        Counter(sum(([*pattern.elements()] * n for pattern, n in patterns), []))
        == length_counts
    )


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    assert sum(n for _, n in plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2


def test_trillion_piece_plan_has_few_patterns_and_little_padding():
    length_counts = {length: 10**9 - 400_007 * length for length in range(1, 2049)}
    patterns = list(plan_patterns(length_counts, 2048))
    assert len(patterns) < 3 * 2048
    assert sum(n for _, n in patterns) * 2048 < 1.0001 * sum(
        k * n for k, n in length_counts.items()
    )


def test_packs_corpus_with_few_splits_and_little_padding(spark, data_folders):
    rows = read_columns(data_folders["sf0.01"], "documents", "doc_id", "text")
    layout = collect_tuples(queries.packed_pieces(spark, data_folders["sf0.01"]))
    seq_lengths = check_sequence_lengths(layout, rows)
    assert sum(seq_lengths) > 0.995 * 2048 * len(seq_lengths)
    assert sum(piece[1] % 2048 > 0 for piece in layout) < 0.02 * len(rows)


def test_documents_just_over_half_capacity_pack_without_padding(spark):
    rows = [
        (doc_id or None, f"{generate_text(3, doc_id)}{' a' * 1030}")
        for doc_id in [0, 0, *range(40)]
    ]
    layout = collect_tuples(queries.build_packing_layout(documents(spark, rows)))
    assert set(check_sequence_lengths(layout, rows)[:-1]) == {2048}
    assert_same_rows(
        queries.build_packing_layout(documents(spark, rows), with_ids=True).drop("ids"),
        layout,
    )


def test_documents_are_not_split_when_padding_is_unlimited(spark):
    df = documents(spark, [(doc_id, " a" * 32) for doc_id in range(5)])
    vocab_path = tokenizer_path(queries.PACKING_VOCABULARY)
    sequences_df = pack_documents(df, vocab_path, 1, capacity=64, max_padding=1)
    assert_same_rows(
        sequences_df.select("sequence_id", "n_tokens"), [(n, 33) for n in range(5)]
    )


def test_layout_of_edge_cases_and_equal_lengths_is_independent_of_partitioning(spark):
    rows = [*make_edge_case_rows(), (1, " a" * 2047), (2, " a" * 2048)]
    rows += [(doc_id, generate_text(100, 0)) for doc_id in range(100, 400)]
    layout = collect_tuples(queries.build_packing_layout(documents(spark, rows)))
    check_sequence_lengths(layout, rows)
    assert_same_rows(
        queries.build_packing_layout(documents(spark, rows[::-1], partitions=1)), layout
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(doc_id, generate_text(3 * doc_id, doc_id)) for doc_id in range(30)]
    vocab_path = tokenizer_path(queries.PACKING_VOCABULARY)
    sequences_df = pack_documents(
        documents(spark, rows), vocab_path, 1, capacity=64, pad_id=70_000
    )
    recovered = defaultdict(dict)
    for _, n_tokens, packed, pieces in collect_tuples(sequences_df):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids[n_tokens:] == [70_000] * (64 - n_tokens)
        for piece in pieces:
            piece_tokens = ids[piece["offset"] : piece["offset"] + piece["length"]]
            recovered[piece["doc_id"]].update(enumerate(piece_tokens, piece["start"]))
    assert recovered == {
        doc_id: dict(enumerate(ids)) for doc_id, ids in enumerate(encode_rows(rows))
    }


def test_empty_input_returns_no_pieces(spark):
    assert_same_rows(queries.build_packing_layout(documents(spark, [])), [])


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(
            spark.sql("SELECT 1L doc_id, 0L start, 9L length, x'' ids"), capacity=8
        )
