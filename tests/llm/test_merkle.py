"""Tests that Merkle root hashes distinguish texts and tree diffs locate edits."""

import random
import runpy
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, when

from demandcast.llm import plans
from demandcast.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    create_corpus_from_texts,
    generate_text,
    create_dirty_corpus,
)


def collect_tree_diffs(spark, text_pairs: list[tuple]) -> list:
    texts_df = make_df(spark, "old string, new string", text_pairs)
    trees_df = texts_df.withColumns({"a": merkle_tree("old"), "b": merkle_tree("new")})
    return (
        trees_df.withColumn("difference", compare_trees("a", "b"))
        .select("*", "difference.*")
        .collect()
    )


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "ab",
        "a\n\nb",
        "a\nb\n",
        "a\r\nb",
        "A\nb",
        "\n",
    ] * 2
    rows = fingerprint_documents(create_corpus_from_texts(spark, texts)).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_edits_are_located_and_change_few_sections(spark):
    lines = generate_text(1, 4000).split("\n")
    old = "\n".join(lines)
    new = "\n".join(
        [*lines[:5], "inserted 🎁", "too", *lines[5:150], "changed", *lines[151:]]
    )
    (row,) = collect_tree_diffs(spark, [(old, new)])
    assert [old[start:end] for start, end in row.removed] == [lines[150]]
    assert [new[start:end] for start, end in row.added] == [
        "inserted 🎁\ntoo",
        "changed",
    ]
    old_digests, new_digests = (
        {section.digest for section in tree.sections} for tree in (row.a, row.b)
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 3


def test_tree_diff_matches_brute_force_paragraph_diff(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(3)
    paragraph_pool = ["", " ", *generate_text(2, 200, line_words=9).split("\n")]
    texts = [
        "\n".join(rng.choices(paragraph_pool, k=rng.randint(0, 30))) for _ in range(100)
    ]
    for row in collect_tree_diffs(
        spark,
        [*zip(texts, texts[1:]), (texts[0], texts[0]), (None, ""), ("a\nb", "b\na")],
    ):
        old, new = (Counter((text or "").split("\n")) for text in (row.old, row.new))
        shared_chars, total_chars = (
            sum(len(line) + 1 for line in counts.elements())
            for counts in (old & new, old + new)
        )
        assert row.likeness == pytest.approx(2 * shared_chars / total_chars)
        assert (
            Counter(
                line
                for start, end in row.added
                for line in row.new[start:end].split("\n")
            )
            == new - old
        )


def test_diff_isolates_edited_sentence_within_paragraph(spark):
    old = "First one. Is it the second 🎁? A third! The last, v1.2."
    new = old.replace("A third!", "Something else.")
    (row,) = collect_tree_diffs(spark, [(old, new)])
    assert [old[start:end] for start, end in row.removed] == ["A third!"]
    assert [new[start:end] for start, end in row.added] == ["Something else."]


def test_tree_diff_matches_brute_force_sentence_diff(spark):
    rng = random.Random(4)
    sentence_pool = ["a.", "b!", "c d?", "é 1.5 🎁.", " e."]
    samples = [rng.choices(sentence_pool, k=rng.randint(1, 25)) for _ in range(3000)]
    texts = [
        "".join(sentence + rng.choice("  \n") for sentence in sentences)[:-1]
        for sentences in samples
    ]
    sentence_counts = dict(zip(texts, map(Counter, samples)))
    rows = collect_tree_diffs(spark, list(zip(texts, texts[1:])))
    assert len({row.a.root for row in rows}) == len({row.old for row in rows})
    for row in rows:
        old, new = sentence_counts[row.old], sentence_counts[row.new]
        shared_chars, total_chars = (
            sum(len(sentence) + 1 for sentence in counts.elements())
            for counts in (old & new, old + new)
        )
        assert row.likeness == pytest.approx(2 * shared_chars / total_chars)


def test_trees_saved_by_cli_can_be_reloaded_and_compared(
    spark, sample_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "trees")
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "document_fingerprints", "--data", sample_dir, "--save", path],
    )
    runpy.run_module("demandcast.llm", run_name="__main__")
    updated_df = plans.read_documents(spark, sample_dir).withColumn(
        "text", concat("text", lit("\nnew"))
    )
    joined_df = spark.read.parquet(path).join(updated_df, "doc_id")
    rows = joined_df.select(
        "n_chars", compare_trees("tree", merkle_tree("text"))
    ).collect()
    assert rows and all(
        difference[1:] == ([], [(n_chars + 1, n_chars + 4)])
        for n_chars, difference in rows
    )


def test_null_tree_produces_null_diff(spark):
    trees_df = fingerprint_documents(create_corpus_from_texts(spark, ["a", "b"]))
    diffs_df = trees_df.orderBy("doc_id").select(
        compare_trees("tree", when(col("doc_id") == 1, col("tree")))
    )
    assert [row[0] for row in diffs_df.collect()] == [None, (1, [], [])]


def test_handles_dirty_and_empty_corpora(spark):
    assert_input_preserved(
        fingerprint_documents(create_dirty_corpus(spark)),
        create_dirty_corpus(spark),
        "tree",
        "fingerprint",
    )
    assert fingerprint_documents(create_corpus_from_texts(spark, [])).collect() == []
