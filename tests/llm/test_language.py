"""Tests for language identification, evaluated on held-out documents."""

import zlib

import pytest
import zstandard
from pyspark.sql.functions import col, lit, when

from demandcast.llm import plans
from demandcast.llm.language import MAX_LANGUAGES, fit_dictionaries, identify_language
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_preserved,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    create_corpus_from_texts,
    generate_text,
    create_dirty_corpus,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        make_document(n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "en"] * 15)
    ]
    return make_corpus_df(
        spark,
        [
            *rows,
            make_document(-1, "no label", None),
            make_document(-2, None, "xx"),
            make_document(-3, "1 2", "yy"),
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = plans.read_documents(spark, str(data_root / "sf0.01"))
    predictions_df = plans.language_predictions(spark, str(data_root / "sf0.01"))
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in held_out
    ) >= 0.97 * len(held_out)

    masked_lang = when(
        col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(plans.language_predictions(spark, str(tmp_path)), predictions_df)


def test_predictions_are_robust_to_length_case_and_punctuation(spark, dictionaries):
    assert list(dictionaries) == ["en", "de", "ru"]
    rows = [
        make_document(n, generate_text(100 + n, n, lang), lang)
        for lang in SYLLABLES
        for n in (8, 100, 30_000)
    ]
    rows.append(
        make_document(
            0, generate_text(99, 100, "ru").upper().replace(" ", "!! 42 "), "ru"
        )
    )
    predictions = identify_language(make_corpus_df(spark, rows), dictionaries).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_low_margin_prediction_is_rejected_but_keeps_language(spark, dictionaries):
    identical_dictionaries = {"second": dictionaries["en"], "first": dictionaries["en"]}
    assert identify_language(
        create_corpus_from_texts(spark, [generate_text(1, 50)]), identical_dictionaries
    ).first()[-3:] == ("second", 0, True)
    unseen_lang_row = identify_language(
        create_corpus_from_texts(spark, ["日本語のテキストです" * 3]), dictionaries
    ).first()
    assert unseen_lang_row.rejected and unseen_lang_row.lang_pred in dictionaries


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, texts):
    predictions = collect_by_doc_id(plans.language_predictions(spark, corpus_dir))
    non_alpha_ids = {
        doc_id for doc_id, text in texts.items() if not any(map(str.isalpha, text))
    }
    assert (
        set(predictions) == set(texts)
        and {n for n, row in predictions.items() if row.lang_pred == "und"}
        == non_alpha_ids
    )
    assert all(
        predictions[n].rejected and predictions[n].score == 0 for n in non_alpha_ids
    )


def test_predictions_match_zstd_reference(spark, dictionaries):
    def get_compressed_size(text: str, lang: str) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(level=5, dict_data=dictionary).compress(
                text.encode()
            )
        )

    mixes = [
        (primary, secondary, n_words)
        for primary in SYLLABLES
        for secondary in SYLLABLES
        for n_words in (0, 10, 25)
    ]
    texts = [
        f"{generate_text(n, 100, a, 100)} {generate_text(n, n_words, b, 100)}"
        for n, (a, b, n_words) in enumerate(mixes, 500)
    ]
    for row in identify_language(
        create_corpus_from_texts(spark, texts), dictionaries
    ).collect():
        (best_size, lang), (runner_up_size, _), _ = sorted(
            (get_compressed_size(row.text, lang), lang) for lang in dictionaries
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - best_size / runner_up_size, abs=0.1),
        )


def test_dictionary_includes_last_word_of_long_text(spark):
    assert (
        b"finale"
        in fit_dictionaries(
            create_corpus_from_texts(spark, [generate_text(1, 30_000) + " finale"])
        )["en"].split()
    )


@pytest.mark.parametrize("flood", [None, "404", "Page not found"])
def test_fit_is_robust_to_skew_from_nulls_or_duplicates(spark, labelled, flood):
    duplicates_df = spark.range(200_000).select(
        "id", lit(flood).cast("string"), lit("de"), lit("web"), "id"
    )
    rows = [
        make_document(n, generate_text(300 + n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    predictions = identify_language(
        make_corpus_df(spark, rows),
        fit_dictionaries(labelled.union(duplicates_df), sample_size=12),
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_model_size_is_bounded(spark, labelled):
    small_dictionaries = fit_dictionaries(labelled, sample_size=4, dictionary_bytes=400)
    assert (
        set(small_dictionaries) == set(SYLLABLES)
        and 380 < len(small_dictionaries["en"]) <= 400
    )
    assert (
        len(
            fit_dictionaries(
                create_corpus_from_texts(spark, list("abcdefgh")), sample_size=3
            )["en"].split()
        )
        == 3
    )
    with pytest.raises(ValueError, match="more than"):
        fit_dictionaries(
            make_corpus_df(
                spark,
                [make_document(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)],
            )
        )


def test_handles_dirty_and_empty_corpora(spark):
    predictions_df = identify_language(
        create_dirty_corpus(spark), fit_dictionaries(create_dirty_corpus(spark))
    )
    assert_input_preserved(
        predictions_df, create_dirty_corpus(spark), "lang_pred", "score", "rejected"
    )
    assert fit_dictionaries(make_corpus_df(spark, [])) == {}
    assert identify_language(create_corpus_from_texts(spark, ["text"]), {}).first()[
        -3:
    ] == ("und", 0, True)
    assert identify_language(make_corpus_df(spark, []), {}).isEmpty()
