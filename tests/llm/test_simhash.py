import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm import hamming, queries
from starsieve.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_near_duplicates,
)
from starsieve.sources.tables import create_small_table
from tests.llm.support import (
    Rows,
    ascii_lower,
    assert_same_rows,
    find_connected_components,
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_columns,
    collect_tuples,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints, distance: int) -> dict:
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = (
        pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    )
    return find_connected_components(fingerprints, edges)


def reference_groups(rows: Rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_hamming_components([fp for _, fp in fingerprints], 2)

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if i is not None and other in components[fp]
            ),
            default=None,
        )

    return [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints]


@given(
    st.lists(st.text("abA É\t\x0b\xa0", max_size=14), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_fingerprints_match_bitwise_majority_vote(texts, shingle_size):
    actual = compute_fingerprints(pa.array(texts), shingle_size).view(np.uint64)
    assert actual.tolist() == [
        reference_fingerprint(text, shingle_size) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(distance):
    costs = (
        np.random.default_rng(distance)
        .exponential(size=(4, distance + 2, 30))
        .cumsum(1)
    )
    allocations = [
        s
        for s in itertools.product(range(distance + 2), repeat=4)
        if sum(s) == distance + 1
    ]
    for i, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda s: costs[range(4), s, i].sum()
        )


def test_skips_dense_bit_partitions_and_widens_search_in_sparse_partition():
    histograms = np.zeros((4, 2**16))
    histograms[:2, 0], histograms[2, [0, 4, 5]], histograms[3, [0, 1]] = (
        10**6,
        [1, 2, 4],
        [1, 9],
    )
    costs = hamming.probe_costs(histograms, 2)[:, :, 0].T
    assert costs[2].tolist() == [
        0,
        1,
        3 + 16 * hamming.PROBE_COST,
        7 + 136 * hamming.PROBE_COST,
    ]
    assert hamming.allocate_thresholds(costs[:, :, None]).ravel().tolist() == [
        -1,
        -1,
        1,
        0,
    ]


def test_correlated_bits_share_a_partition(spark):
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(0, 2, (400, 4)), 16) ^ (rng.random((400, 64)) < 0.1)
    df = create_small_table(
        spark, zip((bits << np.arange(64)).sum(1).tolist()), "fingerprint long"
    )
    groups = hamming.group_bits(range(64), 4, hamming.bit_correlations(df))
    assert sorted(groups) == [list(range(first, 64, 4)) for first in range(4)]


@pytest.mark.parametrize("distance, cell_rows", [(1, 512), (2, 60), (4, 512)])
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, distance, cell_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(22) - 2**63 for _ in range(500)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            (rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)) % 2**64
        )
    fingerprints = [(fp + 2**63) % 2**64 - 2**63 for fp in fingerprints]
    df = create_small_table(spark, zip(fingerprints), "fingerprint long")
    memberships = collect_tuples(
        hamming.link_similar_fingerprints(df, distance, cell_rows)
    )
    assert find_connected_components(
        fingerprints, memberships
    ) == find_hamming_components(fingerprints, distance)


def test_groups_match_brute_force_on_corpus_and_edge_cases(
    spark, data_folders, tmp_path
):
    rows = (
        read_columns(data_folders["sf0.001"], "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    rows += [
        (doc_id, f"{generate_text(500, 1)} {generate_text(3, doc_id)}")
        for doc_id in range(500, 560)
    ]
    expected = reference_groups(rows)
    assert (
        len({group for _, _, group in expected})
        < len({fp for _, fp, _ in expected}) - 10
    )
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (7, None),
        (8, ""),
        (None, other_text),
        (9, "alone"),
    ]
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, text), (7, None), (None, other_text), (9, "alone")],
    )


def test_empty_input_returns_no_groups(spark):
    assert_same_rows(group_near_duplicates(documents(spark, [])), [])


def test_deduplication_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    distinct_rows = [
        (doc_id, generate_text(40, seed))
        for seed, doc_id in enumerate([None, None, 1, 5, 5, 7])
    ]
    duplicates = [
        (None, distinct_rows[5][1]),
        (5, distinct_rows[2][1]),
        distinct_rows[0],
        distinct_rows[3],
    ]
    deduped_df = drop_near_duplicates(documents(spark, distinct_rows + duplicates))
    assert_same_rows(deduped_df.select("doc_id", "text"), distinct_rows)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, generate_text(40, 0) + " " * (n % 3), f"source {n}") for n in range(12)]
    schema = "doc_id long, text string, source string"
    dfs = [
        create_small_table(spark, ordered_rows, schema)
        for ordered_rows in (rows, rows[::-1])
    ]
    forward_result, reversed_result = (drop_near_duplicates(df).collect() for df in dfs)
    assert forward_result == reversed_result and len(forward_result) == 1
