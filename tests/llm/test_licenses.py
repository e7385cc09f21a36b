import random
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pytest

from starsieve.llm import licenses, queries
from starsieve.llm.license_templates import (
    BASE_PHRASES,
    FURTHER_PHRASES,
    NOTICES,
    TEMPLATES,
    Template,
)
from starsieve.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    plain_words,
    generate_text,
    read_columns,
    collect_tuples,
)


def find_phrase_matches(words: list[str], phrases) -> list[tuple[int, str]]:
    tokenized_phrases = [(plain_words(phrase.text), phrase.label) for phrase in phrases]
    return [
        (start, label)
        for phrase, label in tokenized_phrases
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def reference_summary(text: str | None) -> tuple:
    words = plain_words(text)
    base_matches = find_phrase_matches(words, BASE_PHRASES)
    all_matches = base_matches + find_phrase_matches(words, FURTHER_PHRASES)
    starts = [start for start, _ in base_matches]
    labels = [
        ",".join(sorted({label for _, label in matches}))
        for matches in (base_matches, all_matches)
    ]
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        len(words),
        len(base_matches),
        *start_bounds,
        *labels,
        float(bool(all_matches)),
    )


def collect_findings(spark, texts: list[str], templates) -> list[list[tuple]]:
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), templates)
    return [
        [
            (match["label"], match["first_word"], match["end_word"], match["score"])
            for match in findings
        ]
        for _, _, findings in sorted(collect_tuples(scanned_df))
    ]


def test_phrase_findings_match_brute_force_search(spark, data_folders, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC-BY",
        "nc",
        "cc by nc",
        "Under the",
        "MIT\nLicense",
        "apache license",
        "version 2",
    ]
    fragments += ["version 20", "é", "all rights reserved"]
    rows = (
        read_columns(data_folders["sf0.01"], "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    rows += [
        (i, " ".join(rng.choices(fragments, k=i % 12))) for i in range(10_000, 10_400)
    ]
    rows += [(None, "cc by nc " * 3000)] * 2 + [
        (-1, f"{generate_text(100_000, 1)} under the MIT license")
    ]
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    assert_same_rows(
        queries.license_findings(spark, data_dir),
        [(i, *reference_summary(t)) for i, t in rows],
    )


def test_tolerates_edits_by_merging_votes_on_nearby_diagonals(spark):
    # A synthetic notice and intentionally corrupted variants of it.
    words = [f"w{i}" for i in range(20)]
    variants = [
        ["x", *words, "x", *words],
        [*words[:7], "x", "x", *words[7:14], "x", *words[14:]],
        [*words[:8], *words[10:]],
        [*words[:8], "x", *words[9:]],
        words[:14],
        words[:13],
        [*words[:10], *["x"] * 7, *words[10:]],
        [*words[10:], *words[:10]],
    ]
    assert collect_findings(
        spark, list(map(" ".join, variants)), [Template("own", " ".join(words))]
    ) == [
        [("own", 1, 21, 1.0), ("own", 22, 42, 1.0)],
        [("own", 0, 23, 20 / 23)],
        [("own", 0, 18, 0.9)],
        [("own", 0, 20, 0.95)],
        [("own", 0, 14, 0.7)],
        [],
        [],
        [],
    ]


def test_distinguishes_similar_notices(spark):
    texts = [f"Copyright someone. {notice.text} The end." for notice in NOTICES]
    expected = [
        [(notice.label, 2, 2 + len(plain_words(notice.text)), 1.0)]
        for notice in NOTICES
    ]
    assert collect_findings(spark, texts, NOTICES) == expected


def test_lgpl_is_not_misclassified_as_gpl(spark):
    gpl_text = next(notice.text for notice in NOTICES if notice.label == "gpl-3")
    lgpl_text = gpl_text.replace("GNU General", "GNU Lesser General")
    findings = collect_findings(
        spark, [lgpl_text, lgpl_text.replace("This program", "Madeup")], TEMPLATES
    )
    assert [{label for label, *_ in doc_findings} for doc_findings in findings] == [
        {"lgpl"}
    ] * 2


def test_scores_match_word_level_alignment_after_random_edits(spark):
    words = [f"w{i}" for i in range(40)]
    rng = random.Random(1)
    variants = []
    expected = []
    for _ in range(200):
        edited = list(words)
        for pos in sorted(rng.sample(range(40), rng.randrange(6)), reverse=True):
            edited[pos : pos + rng.randrange(3)] = ["x"] * rng.randrange(3)
        variants.append(" ".join(edited))
        alignment = SequenceMatcher(None, edited, words).get_matching_blocks()
        blocks = [block for block in alignment if block.size >= 3]
        n_inserted = sum(
            max(curr.a - curr.b - prev.a + prev.b, 0) for prev, curr in pairwise(blocks)
        )
        score = sum(block.size for block in blocks) / (len(words) + n_inserted)
        expected.append(
            [("own", blocks[0].a, blocks[-1].a + blocks[-1].size, score)]
            * (score >= 0.7)
        )
    assert (
        collect_findings(spark, variants, [Template("own", " ".join(words))])
        == expected
    )


def test_hash_collisions_cause_no_false_positives_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "_MULTIPLIER", np.uint64(0))
    monkeypatch.setattr(licenses, "BROADCAST_ROWS", 0)
    findings = collect_findings(spark, ["one two nc", "cc by nc"], BASE_PHRASES)
    assert findings == [[], [("cc-by-nc", 0, 3, 1.0)]]


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert_same_rows(scan_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [Template("short", "two words")])
