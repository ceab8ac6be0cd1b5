"""Tests that the license scan finds every match that a brute-force, word-by-word scan would."""

import math
import random
import re
from collections import Counter

import pytest

from demandcast.llm import plans
from demandcast.llm.license_templates import TEMPLATES, Template
from demandcast.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.helpers import assert_same_rows, physical_plan, run_sql, write_parquet
from tests.llm.corpus import (
    assert_input_preserved,
    collect_by_doc_id,
    make_document,
    create_corpus_from_texts,
    create_dirty_corpus,
)


def test_license_names_match_sql_reference(spark, corpus_dir):
    scanned_df = plans.license_scan(spark, corpus_dir)
    assert_same_rows(
        scanned_df.drop("labels", "score"), run_sql(plans.LICENSE_NAMES_SQL, corpus_dir)
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))


def test_index_finds_all_matches_in_random_license_terms(spark, tmp_path):
    rng = random.Random(1)
    terms = [
        "MIT",
        "mit",
        "MİT",
        "license",
        "License",
        "licenseé",
        "Apache",
        "general public",
        "public",
        "gnu",
        "2",
    ]
    separators = [" ", " ", "\n", "-", "_", ", ", " ", ""]
    texts = [
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(size))
        for size in [*range(80), 20_000]
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        plans.DOCUMENTS,
        [make_document(*pair) for pair in enumerate(texts)],
    )
    scanned_table = plans.license_scan(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        scanned_table.drop_columns(["labels", "score"]),
        run_sql(plans.LICENSE_NAMES_SQL, tmp_path),
    )
    for row in scanned_table.to_pylist():
        assert (
            set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )


def test_labels_and_scores_match_brute_force(spark, tmp_path):
    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    def add_noise(template: Template) -> str:
        return " ".join(
            rng.choices([word, "", f"{word} extra"], [10, 1, 1])[0]
            for word in tokenize(template.text)
        )

    rng = random.Random(2)
    texts = [
        " and ".join(map(add_noise, rng.sample(TEMPLATES, n % 3))) for n in range(90)
    ]
    doc_frequencies = Counter(word for text in texts for word in set(tokenize(text)))

    def score_template(words: list[str], start: int, template: Template) -> float:
        def occurs_near(phrase: list[str], offset: int, tolerance: int) -> bool:
            positions = range(
                max(start + offset - tolerance, 0), start + offset + tolerance + 1
            )
            return any(words[pos : pos + len(phrase)] == phrase for pos in positions)

        for index, key_phrase in enumerate(re.finditer("{(.*?)}", template.text)):
            if not occurs_near(
                tokenize(key_phrase[1]),
                len(tokenize(template.text[: key_phrase.start()])),
                2 if index else 0,
            ):
                return 0.0
        weights = [
            (1 + math.log(91 / (1 + doc_frequencies[word])), word, pos)
            for pos, word in enumerate(tokenize(template.text))
        ]
        coverage = sum(
            weight * occurs_near([word], pos, 2) for weight, word, pos in weights
        ) / sum(row[0] for row in weights)
        return template.certainty * coverage * (coverage >= 0.6)

    expected = []
    for doc_id, words in enumerate(map(tokenize, texts)):
        scores = [
            (score_template(words, start, t), t.label)
            for t in TEMPLATES
            for start in range(-30, len(words))
        ]
        expected.append(
            (
                doc_id,
                ",".join(sorted({label for score, label in scores if score})),
                max(scores)[0],
            )
        )
    write_parquet(
        tmp_path / "documents.parquet",
        plans.DOCUMENTS,
        [make_document(*pair) for pair in enumerate(texts)],
    )
    assert_same_rows(
        plans.license_scan(spark, str(tmp_path)).select("doc_id", "labels", "score"),
        expected,
    )


def test_every_template_matches_its_own_text(spark):
    results = collect_by_doc_id(
        scan_licenses(
            create_corpus_from_texts(spark, [template.text for template in TEMPLATES])
        )
    )
    for index, template in enumerate(TEMPLATES):
        assert (index, template.label, template.certainty) in [
            match[1:] for match in results[index].matches
        ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    # A fictional license.
    template = Template(
        "tea",
        "you may {brew this tea} at home or at work but {never sell it} to anyone",
    )
    texts = [
        "Intro. You may BREW this tea, at home or at work; but never sell it to anyone.",
        "you may brew this tea at home or even at work but never sell it to friends",
        "brew this tea at home or at work but never sell it",
        "you may brew this tea at home or at work but always sell it to anyone",
        "you may brew this tea at home or at work or on a long trip but never sell it to anyone",
        "a b brew this tea c d e f g h never sell it i j",
    ]
    results = collect_by_doc_id(
        scan_licenses(create_corpus_from_texts(spark, texts), [template])
    )
    assert [[match.position for match in results[n].matches] for n in range(6)] == [
        [3],
        [2],
        [0],
        [],
        [],
        [],
    ]
    assert (
        1
        == results[0].matches[0].score
        > results[1].matches[0].score
        > results[2].matches[0].score
    )


def test_idf_counts_documents_not_occurrences(spark):
    idf = inverse_document_frequencies(
        create_corpus_from_texts(spark, ["the mit mit mit", "The", None]),
        {"the", "mit", "gnu"},
    )
    assert idf["gnu"] > idf["mit"] > idf["the"] > 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_corpus_from_texts(spark, []), [Template("vague", "some words")]
        )


def test_handles_dirty_and_empty_corpora(spark):
    assert_input_preserved(
        scan_licenses(create_dirty_corpus(spark)),
        create_dirty_corpus(spark),
        "n_words",
        "matches",
    )
    assert scan_licenses(create_corpus_from_texts(spark, [])).isEmpty()
