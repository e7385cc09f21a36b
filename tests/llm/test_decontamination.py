import hashlib
import itertools
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr

from starsieve.llm import phrases, queries
from starsieve.llm.decontamination import drop_contaminated, measure_overlap
from starsieve.llm.phrases import find_passages
from starsieve.llm.postings import PositionalIndex, build_index
from starsieve.session import overridden
from starsieve.sources.tables import create_small_table
from tests.llm.support import (
    Rows,
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    plain_words,
    get_executed_plan,
    generate_text,
    read_columns,
    collect_tuples,
    with_conflicting_columns,
)


def make_benchmark(spark, items: Rows):
    return with_conflicting_columns(
        create_small_table(spark, items, "item_id long, text string")
    )


def reference_report(rows: Rows, items: Rows) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)

    report = []
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return report


def generate_short_text(rng: random.Random, max_words: int) -> str:
    return " ".join(rng.choices("abcde", k=rng.randint(0, max_words)))


@pytest.fixture(scope="module")
def repetitive(spark, tmp_path_factory) -> tuple[Rows, PositionalIndex]:
    rng = random.Random(0)
    rows = [(doc_id, generate_short_text(rng, 40)) for doc_id in range(60)]
    path = f"{tmp_path_factory.mktemp('index')}/index"
    build_index(documents(spark, rows), path, segment_bytes=2000)
    return rows, PositionalIndex.load(spark, path)


def test_documents_can_be_reconstructed_from_index(repetitive):
    rows, index = repetitive
    terms_by_segment = defaultdict(dict)
    for segment, term, gaps in collect_tuples(index.postings):
        terms_by_segment[segment].update(
            dict.fromkeys(itertools.accumulate(gaps), term)
        )
    assert len(terms_by_segment) > 6
    streams = {
        segment: map(terms.get, itertools.count())
        for segment, terms in terms_by_segment.items()
    }
    texts = {
        doc_id: " ".join(itertools.islice(streams.get(segment, ()), n_words))
        for segment, _, doc_id, _, n_words in sorted(collect_tuples(index.documents))
    }
    assert texts == dict(rows)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(
    spark, repetitive, slop, monkeypatch
):
    monkeypatch.setattr(phrases, "CANDIDATES_PER_STEP", 50)
    (rows, index), rng = repetitive, random.Random(1)
    items = [(item_id, generate_short_text(rng, 8)) for item_id in range(15)]

    def find_match_end(ngram: list[str], words: list[str], start: int) -> int:
        remaining = enumerate(words[start : start + len(ngram) + slop], start + 1)
        ends = [
            next((end for end, word in remaining if word == term), 0) for term in ngram
        ]
        return ends[-1] if ends[0] == start + 1 else 0

    expected = set()
    for (doc_id, text), (item_id, item_text) in itertools.product(rows, items):
        words, terms = text.split(), item_text.split()
        ngram_offsets = range(max(len(terms) - 3, 1) if terms else 0)
        for offset, start in itertools.product(ngram_offsets, range(len(words))):
            end = find_match_end(terms[offset : offset + 4], words, start)
            expected.update((doc_id, str(item_id), pos) for pos in range(start, end))

    matches = find_passages(
        index, make_benchmark(spark, items), 4, slop, block_bytes=300
    )
    hit_positions = explode(expr("sequence(first_word, end_word - 1)"))
    assert_same_rows(matches.select("doc_id", "item_id", hit_positions), expected)


def test_overlap_matches_reference_on_sample_and_edge_case_rows(
    spark, data_folders, tmp_path
):
    rows = (
        read_columns(data_folders["sf0.01"], "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    items = read_columns(data_folders["sf0.01"], "benchmark", "item_id", "text")
    passage = generate_text(25, 5)
    items += [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (None, "İstanbul K"),
        (103, generate_text(40, 9006)),
    ]
    items += [(99, passage), (99, passage), (1000, passage), (104, "so " * 12)]
    rows += [
        (-2, f"{generate_text(100_000, 2)} {passage}"),
        (-3, "So, " * 5000),
        (-4, "so " * 9),
    ]
    tables = {
        "documents": documents(spark, rows),
        "benchmark": make_benchmark(spark, items),
    }
    expected = reference_report(rows, items)
    assert 10 < sum(row[-1] for row in expected) < 200
    assert_same_rows(
        queries.benchmark_overlap(spark, write_data_dir(tmp_path, **tables)), expected
    )


def test_matches_are_unchanged_when_segments_span_partitions(
    spark, repetitive, tmp_path
):
    _, index = repetitive
    items = make_benchmark(spark, [(1, "a b c"), (2, "e e")])
    expected = collect_tuples(find_passages(index, items))
    pq.write_table(index.rows.toArrow(), tmp_path / "index.parquet", row_group_size=5)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        matches = find_passages(PositionalIndex.load(spark, str(tmp_path)), items)
    assert len(expected) > 20 and "Union" in get_executed_plan(matches)
    assert_same_rows(matches, expected)


def test_benchmark_proximity_matches_brute_force(spark, data_folders, tmp_path):
    rows = (
        read_columns(data_folders["sf0.001"], "documents", "doc_id", "text")
        + make_edge_case_rows()[:5]
    )
    items = read_columns(data_folders["sf0.001"], "benchmark", "item_id", "text")[:30]
    words = generate_text(10, 1).split()
    items.append((-1, " ".join(words)))
    rows += [
        (-n, " ".join(["so", *words[:4], *["um"] * n, *words[4:]])) for n in range(1, 5)
    ]

    ngrams_by_first_term = defaultdict(list)
    expected = set()
    for item_id, text in items:
        terms = plain_words(text)
        for offset in range(max(len(terms) - 9, 1)):
            ngrams_by_first_term[terms[offset]].append(
                (str(item_id), terms[offset : offset + 10])
            )
    for doc_id, text in rows:
        words = plain_words(text)
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_term.get(word, ()):
                remaining = iter(window := words[start : start + len(ngram) + 3])
                if all(term in remaining for term in ngram):
                    match_span = range(
                        start, start + len(window) - len(list(remaining))
                    )
                    expected.update((doc_id, item_id, pos) for pos in match_span)
    assert {doc_id for doc_id, item_id, _ in expected if item_id == "-1"} == {
        -1,
        -2,
        -3,
    }

    tables = {
        "documents": documents(spark, rows),
        "benchmark": make_benchmark(spark, items),
    }
    matches = queries.benchmark_proximity(spark, write_data_dir(tmp_path, **tables))
    hit_positions = explode(expr("sequence(first_word, end_word - 1)"))
    assert_same_rows(matches.select("doc_id", "item_id", hit_positions), expected)


def test_drops_contaminated_documents_without_matching_across_documents(spark):
    clean_rows = [(1, "red green"), (2, "blue"), (3, None), (None, "green red blue")]
    df = documents(spark, [*clean_rows, (4, "Red, green; BLUE!")], partitions=1)
    result = drop_contaminated(df, make_benchmark(spark, [(1, "red green blue")]))
    assert result.columns == df.columns
    assert_same_rows(result.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_has_no_overlap(spark, rows, items):
    report = measure_overlap(documents(spark, rows), make_benchmark(spark, items))
    assert collect_tuples(report) == [
        (doc_id, len(text), 0, []) for doc_id, text in rows
    ]


def test_keeps_clean_documents_that_share_an_id_with_contaminated_ones(spark):
    passage = generate_text(12, 0)
    clean_rows = [
        (None, generate_text(30, 1)),
        (4, generate_text(30, 2)),
        (4, generate_text(30, 2)),
        (4, None),
    ]
    contaminated_rows = [
        (None, f"{generate_text(9, 3)} {passage}"),
        (4, passage),
        (4, passage),
    ]
    result = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        make_benchmark(spark, [(1, passage)]),
    )
    assert_same_rows(result.select("doc_id", "text"), clean_rows)
