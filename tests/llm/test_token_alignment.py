"""Test token alignments against a byte-level comparison of the two tokenizer libraries' output."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandcast.llm import plans
from demandcast.llm.intervals import coalesce
from demandcast.llm.token_alignment import (
    align_tokens,
    summarise_alignments,
    tokenize_both,
)
from demandcast.llm.vocabularies import vocabulary_path
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import create_corpus_from_texts, create_dirty_corpus


@pytest.fixture(scope="module")
def tokenizers(spark):
    return plans.load_production_tokenizers(spark)


@pytest.fixture(scope="module")
def aligned():
    """Return a function mapping text to both tokenizers' token IDs, group start indices and linked token indices."""
    tokenizer_a = Tokenizer.from_file(vocabulary_path(plans.PACKING_VOCABULARY))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=vocabulary_path(plans.COUNTING_VOCABULARY)
    )

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple:
        pieces = [
            piece_to_bytes(piece)
            for piece in tokenizer_b.encode(text or "", out_type=str)
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], [], [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return (
            encoded.ids,
            tokenizer_b.encode(text),
            *align_by_byte(map(len, encoded.tokens), map(len, pieces)),
        )

    return align


def align_by_byte(*token_lengths) -> tuple[list, list]:
    tokens_by_byte = list(
        zip(
            *(
                [i for i, length in enumerate(lengths) for _ in range(length)]
                for lengths in token_lengths
            )
        )
    )
    group_starts = [
        curr
        for prev, curr in pairwise([(-1, -1), *tokens_by_byte])
        if prev[0] != curr[0] and prev[1] != curr[1]
    ]
    return group_starts, sorted(set(tokens_by_byte))


def count_alignment_links(alignments) -> tuple[Counter, dict]:
    counts = Counter((a[i], b[j]) for a, b, _, links in alignments for i, j in links)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return counts, max_counts


def expected_summaries(rows: list[tuple], align) -> list[tuple]:
    alignments = [align(text) for _, text in rows]
    counts, max_counts = count_alignment_links(alignments)
    expected = []
    for (doc_id, _), (a, b, groups, links) in zip(rows, alignments):
        serialised = ";".join(
            f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}"
            for (i, j), (next_i, next_j) in pairwise([*groups, (len(a), len(b))])
        )
        n_best = sum(counts[a[i], b[j]] == max_counts[b[j]] for i, j in links)
        count_sum = sum(counts[a[i], b[j]] for i, j in links)
        digest = serialised and sha256(serialised.encode()).hexdigest()
        expected.append(
            (doc_id, len(a), len(b), len(groups), len(links), n_best, count_sum, digest)
        )
    return expected


@given(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30)))
def test_coalesce_finds_shared_boundaries_and_all_overlaps(boundaries_a, boundaries_b):
    token_lengths = [
        np.diff([0, *sorted(boundaries), 31])
        for boundaries in (boundaries_a, boundaries_b)
    ]
    actual = coalesce(*token_lengths)
    assert (list(zip(*actual[:2])), list(zip(*actual[2:]))) == align_by_byte(
        *token_lengths
    )


def test_summaries_match_reference_tokenizers(spark, corpus_dir, texts, aligned):
    assert_same_rows(
        plans.token_alignments(spark, corpus_dir),
        expected_summaries(list(texts.items()), aligned),
    )


@pytest.mark.parametrize("max_common_pairs", [0, 200])
def test_dirty_corpus_summaries_are_independent_of_broadcast_limit(
    spark, tokenizers, aligned, max_common_pairs
):
    docs = create_dirty_corpus(spark).repartition(3)
    expected = expected_summaries(
        collect_tuples(docs.select("doc_id", "text")), aligned
    )
    assert_same_rows(summarise_alignments(docs, tokenizers, max_common_pairs), expected)


def test_align_tokens_returns_group_and_link_indices(spark, tokenizers, aligned):
    actual = [
        (doc_id, a, b, list(zip(group_a, group_b)), list(zip(link_a, link_b)))
        for doc_id, a, b, group_a, group_b, link_a, link_b in collect_tuples(
            align_tokens(
                tokenize_both(create_dirty_corpus(spark).coalesce(1), tokenizers),
                tokenizers,
            )
        )
    ]
    expected = [
        (row.doc_id, *aligned(row.text)) for row in create_dirty_corpus(spark).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_vocabulary_map_keeps_most_frequent_matches_including_ties(
    spark, corpus_dir, texts, aligned
):
    counts, max_counts = count_alignment_links(map(aligned, texts.values()))
    expected = [
        (id_b, id_a, count)
        for (id_a, id_b), count in counts.items()
        if count == max_counts[id_b]
    ]
    assert_same_rows(plans.vocabulary_map(spark, corpus_dir), expected)


@pytest.mark.parametrize("texts", [[], [None, "", "a▁b"]], ids=["no rows", "no tokens"])
def test_handles_corpus_without_tokens(spark, tokenizers, texts):
    actual = summarise_alignments(create_corpus_from_texts(spark, texts), tokenizers)
    assert_same_rows(actual, [(n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))])
