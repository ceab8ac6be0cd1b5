"""Test that token counts derived from BPE merges match the SentencePiece encoding length."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from demandcast.llm import plans, token_counts
from demandcast.llm.token_counts import TokenCounter, count_merges, count_tokens
from demandcast.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, vocabulary_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_input_preserved,
    create_corpus_from_texts,
    generate_text,
    create_dirty_corpus,
)

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    ";\r",
    "\t",
    "the",
    "ing",
    "a",
    "aa",
    "==",
    "12",
    "é",
    "🎁",
    "梦",
    "<s>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(plans.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def count(path):
    counter = TokenCounter(Path(path).read_bytes())
    return lambda text: counter.count(text)


def test_document_token_counts_match_sentencepiece(spark, corpus_dir, texts, library):
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(plans.token_counts(spark, corpus_dir), expected)


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map("".join)
)
@settings(max_examples=1000, deadline=None)
def test_token_count_matches_sentencepiece_for_arbitrary_text(count, library, text):
    assert count(text) == len(library.encode(text))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 1, "ab": 1, "cd": 2}) == 2
    assert count_merges("aaaaa", {"aa": 0, "aaaa": 1}) == 3
    assert count_merges("", {}) == 0


def test_word_cache_size_is_bounded(path, library, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 50)
    counter = TokenCounter(Path(path).read_bytes())
    text = generate_text(1, 3000)
    assert counter.count(text) == len(library.encode(text)) and len(counter) <= 50


def test_vocabulary_path_requires_directory_argument_or_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    assert vocabulary_path("a.model", "given") == "given/a.model"
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        vocabulary_path("a.model")


def test_handles_dirty_and_empty_corpora(spark, path):
    input_df = create_dirty_corpus(spark).withColumnRenamed("lang", "n_tokens")
    assert_input_preserved(count_tokens(input_df, path), input_df, "n_tokens")
    assert count_tokens(create_corpus_from_texts(spark, []), path).collect() == []
