from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers

from starsieve.llm import queries, tokens
from starsieve.llm.tokens import Encoder, count_tokens, tokenizer_path
from tests.llm.support import (
    assert_same_rows,
    write_data_dir,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")

FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x00\x85\xa0 ᠎ ​ 　́▁ĠaZ7.'Σİé語😀",
    *["  ", ",", "...", ".\n", "\n\n", "\r\n"],
    *["'s", "'ll", "the", "ΟΔΟΣ", "<|endoftext|>", "<|startoftext|>", "<s>", "<|"],
]


@cache
def whole_text_ids(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_bytes(), name.endswith(".model"))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=400)
@example(["▁  ", "a\u3000  b", "a "])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_splitting_text_preserves_token_ids(name, texts):
    expected = list(map(whole_text_ids(name), texts))
    array = pa.array(texts, pa.string())
    ids, counts = encoder(name).ids(array)
    assert encoder(name).cuts_before == (b" " if name.endswith(".model") else b" \n.,")
    assert ids.tolist() == sum(expected, [])
    assert (
        counts.tolist()
        == encoder(name).counts(array).tolist()
        == list(map(len, expected))
    )


def test_exceeding_batch_size_and_cache_limit_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokens, "BYTES_PER_CALL", 100)
    monkeypatch.setattr(tokens, "REMEMBERED_PARTS", 0)
    text = generate_text(2000, 1) + " " + "x" * 5000
    ids, _ = encoder(VOCABULARIES[1]).ids(pa.array([text]))
    assert ids.tolist() == whole_text_ids(VOCABULARIES[1])(text)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["new york"]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("in", rstrip=True)]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Prepend("_")),
    ],
)
def test_splitting_is_disabled_when_tokenization_crosses_spaces(change):
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARIES[1]))
    change(tokenizer)
    text = "a day in new york city"
    expected = tokenizer.encode(text).ids
    tokenizer.enable_truncation(2)
    custom_encoder = Encoder(tokenizer.to_str().encode(), is_sentencepiece=False)
    assert not custom_encoder.cuts_before
    assert custom_encoder.ids(pa.array([text]))[0].tolist() == expected


def test_token_with_internal_punctuation_restricts_splits_to_spaces():
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARIES[1]))
    tokenizer.add_tokens(["example.org"])
    custom_encoder = Encoder(tokenizer.to_str().encode(), is_sentencepiece=False)
    text = "see example.org, now"
    assert custom_encoder.cuts_before == b" "
    assert (
        custom_encoder.ids(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    )


def test_token_counts_for_edge_cases_and_at_length_limit(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 2048),
        (2, "a " * 2049),
        (3, "x<|endoftext|>y"),
    ]
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    counts = [len(whole_text_ids(VOCABULARIES[0])(text or "")) for _, text in rows]
    expected = [
        (i, len((text or "").encode()), n, n > 2048)
        for (i, text), n in zip(rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_count_tokens_handles_empty_input_and_avoids_shuffle(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    counts_df = count_tokens(empty_df, tokenizer_path(VOCABULARIES[2]))
    assert_same_rows(counts_df, [])
    assert "Exchange" not in get_executed_plan(counts_df)
