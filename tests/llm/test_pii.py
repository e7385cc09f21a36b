"""All addresses, numbers and credentials in this module are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql.functions import size

from starsieve.llm import queries
from starsieve.llm.pii import find_personal_data, redact_personal_data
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

FRAGMENTS = [
    *"  ..--++@@()_%\n😀é0159aZ",
    *[
        "a@b.c",
        "x.y@mail.example.com",
        "1.2.3.4",
        "255.0.0.0255",
        "256.",
        "99999999999.",
        "12345",
    ],
    *[
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
    ],
]


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    weighted = (
        digit * (1 + pos % 2) for pos, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
    "secret": ('(?<=token = ")[0-9a-f]+(?=")', bool),
    "token": (
        '(?<=token = ")[0-9a-f]+',
        lambda match: len(re.findall(r"\D\d", match)) >= 3,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_summary(text: str | None) -> tuple:
    spans = reference_spans(text)
    serialized = [":".join(map(str, span)) for span in spans]
    counts = [sum(span[0] == kind for span in spans) for kind in queries.BASE_KINDS]
    base_spans = ",".join(serialized[: sum(counts)])
    return (
        *counts,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        ",".join(serialized),
    )


def reference_redaction(text: str | None) -> str | None:
    parts, cursor = [], 0
    for start, end, kind in sorted(
        (start, end, kind) for kind, start, end in reference_spans(text)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def make_fuzz_rows() -> list[tuple[int, str]]:
    rng = random.Random(0)
    sizes = [rng.randint(1, 12) for _ in range(1500)] + [20_000]
    return [
        (i, "".join(rng.choices(FRAGMENTS, k=n))) for i, n in enumerate(sizes, 10_000)
    ]


def test_spans_match_reference_regexes(spark, data_folders, tmp_path):
    rows = read_columns(data_folders["sf0.01"], "documents", "doc_id", "text")
    rows += [
        *make_edge_case_rows(),
        *make_fuzz_rows(),
        (-1, f"{generate_text(100_000, 1)} last@example.org"),
    ]
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    assert_same_rows(
        queries.personal_data(spark, data_dir),
        [(i, *reference_summary(t)) for i, t in rows],
    )


def test_redaction_replaces_only_detected_spans_and_preserves_columns(spark):
    rows = make_edge_case_rows() + make_fuzz_rows()
    df = documents(spark, rows)
    redacted_df = redact_personal_data(df)
    assert redacted_df.columns == df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(i, reference_redaction(t)) for i, t in rows],
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "at 10.0.0.1": [("ip", 3, 11, 0.6)],
        "Server 10.0.0.1": [("ip", 7, 15, 0.95)],
        "10.0.0.1 is the host": [("ip", 0, 8, 0.95)],
        "version 10.0.0.1": [("ip", 8, 16, 0.45)],
        f"server {'x' * 40} 10.0.0.1": [("ip", 48, 56, 0.6)],
        "visa 4111111111111111": [("card", 5, 21, 1.0)],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 3, 30, 0.8)],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "SSN: 219-09-9999": [("ssn", 5, 16, 0.6)],
        "SSN: 666-09-9999": [],
        "row 219-09-9999": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.6)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
        "lot 202-555-0143": [],
    }
    spans_by_doc = dict(
        collect_tuples(find_personal_data(documents(spark, list(enumerate(cases)))))
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [tuple(span.values()) for span in spans_by_doc[doc_id]] == expected, text


def test_very_long_numbers_and_words_do_not_overflow_or_hang(spark):
    long_texts = [
        "7" * 300_000,
        "1-" * 150_000,
        "+1" + " " * 300_000,
        "a" * 300_000 + " @",
    ]
    texts = [*long_texts, "a@b" + ".c" * 150_000]
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        spans_df.select("doc_id", size("spans")), enumerate([0, 0, 0, 0, 1])
    )


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    for transform in (find_personal_data, redact_personal_data):
        assert not re.search("Python|Arrow|Exchange", get_executed_plan(transform(df)))
        assert_same_rows(transform(documents(spark, [])), [])


def test_iban_match_excludes_trailing_uppercase_word(spark):
    # Synthetic test data: example IBANs with valid check digits.
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES9121000418450200051332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    cases = [(iban, word) for iban in ibans for word in ("BIC", "BANK", "2024", "A")]
    rows = [(n, f"{iban} {word}") for n, (iban, word) in enumerate(cases)]
    redacted_df = redact_personal_data(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        redacted_df, [(n, f"<IBAN> {word}") for n, (_, word) in enumerate(cases)]
    )


def test_redacts_credentials_but_preserves_hashes_and_prose(spark):
    # Synthetic test data: none of these credentials is real.
    secret = "a1b2c3d4" * 4
    private_key = "-----BEGIN {0}-----\nbWFkZSB1cA==\n-----END {0}-----".format(
        "RSA PRIVATE KEY"
    )
    cases = {
        f'token = "{secret}" ends': 'token = "<SECRET>" ends',
        "{'db_password': 'opensesame'}": "{'db_password': '<SECRET>'}",
        "?apiKey=madeup1234&page=2": "?apiKey=<SECRET>&page=2",
        f"Authorization: Bearer {secret}==": "Authorization: Bearer <TOKEN>",
        f"use {'AKIA' + 'MADEUP' * 3}.": "use <ACCESS_KEY>.",
        f"a {private_key} b": "a <ACCESS_KEY> b",
    }
    non_secrets = [
        f"commit {secret}",
        "the token: something else",
        "key " + "long_name_" * 5 + "v2",
    ]
    cases |= {text: text for text in [*non_secrets, "token=" * 50_000]}
    redacted_df = redact_personal_data(documents(spark, list(enumerate(cases))))
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_redacts_all_secrets_in_corpus(spark, data_folders):
    rows = read_columns(data_folders["sf0.1"], "documents", "doc_id", "text")
    redacted = dict(
        collect_tuples(queries.redacted_documents(spark, data_folders["sf0.1"]))
    )
    assert sum(bool(re.search("[0-9a-f]{40}", text)) for _, text in rows) > 100
    assert not any(re.search("[0-9a-f]{40}", text) for text in redacted.values())
    assert all(
        redacted[doc_id] == text
        for doc_id, text in rows
        if not re.search("[0-9@]", text)
    )
