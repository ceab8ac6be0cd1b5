"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from collections import Counter

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from demandcast.llm import frames, plans
from demandcast.llm.boilerplate import remove_boilerplate, count_sites_per_line
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_input_preserved,
    make_corpus_df,
    make_document,
    create_dirty_corpus,
)


def test_removal_matches_sql_reference(spark, corpus_dir):
    assert_same_rows(
        plans.boilerplate_removal(spark, corpus_dir),
        run_sql(plans.BOILERPLATE_REMOVAL_SQL, corpus_dir),
    )


def test_removal_matches_sql_reference_with_broadcast_disabled(
    spark, data_root, monkeypatch, as_at_scale
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    cleaned_table = plans.boilerplate_removal(
        spark, str(data_root / "sf0.01")
    ).toArrow()
    assert_same_rows(
        cleaned_table, run_sql(plans.BOILERPLATE_REMOVAL_SQL, data_root / "sf0.01")
    )
    assert any(cleaned_table["n_removed"].to_pylist())


def test_removal_matches_python_reference(spark, data_root):
    docs = plans.read_documents(spark, str(data_root / "sf0.01")).collect()
    line_site_pairs = {
        (line.strip(" \t\r"), row.source)
        for row in docs
        for line in row.text.split("\n")
    }
    site_counts = Counter(line for line, _ in line_site_pairs if line)
    expected_lines = {
        row.doc_id: [
            line
            for line in row.text.split("\n")
            if site_counts[line.strip(" \t\r")] < 8
        ]
        for row in docs
    }
    cleaned_df = plans.boilerplate_removal(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, "\n".join(lines)) for doc_id, lines in expected_lines.items()],
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        make_document(1, "Menu\nrefrain\n\nrefrain\ntwo sites\nMenu", source="a"),
        make_document(2, "refrain\n\n  Menu\r\nown\r\n", source="a"),
        *[make_document(3, "Menu\n\ntwo sites", source=None)] * 2,
        make_document(3, "two sites\nMenu", source=None),
        make_document(None, "Menu", source="b"),
        make_document(4, "\nmenu", source="b"),
        make_document(5, None),
    ]
    assert_same_rows(
        remove_boilerplate(make_corpus_df(spark, rows), min_sites=3).select(
            "doc_id", "text", "n_lines", "n_removed"
        ),
        [
            (1, "refrain\n\nrefrain\ntwo sites", 6, 2),
            (2, "refrain\n\nown\r\n", 5, 1),
            *[(3, "\ntwo sites", 3, 1)] * 2,
            (3, "two sites", 2, 1),
            (None, "", 1, 1),
            (4, "\nmenu", 2, 0),
            (5, None, 0, 0),
        ],
    )


def test_spare_mirrors_preserves_mirrored_pages_for_deduplication(spark):
    mirrors = [make_document(n, "Menu\n\nstory", source=str(n)) for n in range(3)]
    cleaned_df = remove_boilerplate(
        make_corpus_df(spark, [*mirrors, make_document(3, "Menu\nown")]),
        3,
        spare_mirrors=True,
    )
    assert_same_rows(
        cleaned_df.select("text", "n_removed"),
        [("Menu\n\nstory", 0)] * 3 + [("own", 1)],
    )


def test_site_counts_are_exact_near_threshold(spark):
    lines_df = (
        spark.range(20, 800, 4)
        .toDF("line")
        .withColumn("site", explode(sequence(lit(1), "line")))
    )
    site_counts = count_sites_per_line(
        lines_df.withColumn("site", xxhash64("line", "site")),
        min_sites=400,
        sketch_bits=8,
    ).collect()
    assert {row.line for row in site_counts if row.n_sites >= 400} == set(
        range(400, 800, 4)
    )
    assert all(
        row.is_exact and row.n_sites == row.line
        for row in site_counts
        if 360 <= row.line <= 440
    )
    assert any(row.n_sites != row.line for row in site_counts)


def test_handles_dirty_and_empty_corpora(spark):
    assert_input_preserved(
        remove_boilerplate(create_dirty_corpus(spark), 2),
        create_dirty_corpus(spark),
        "text",
        "n_lines",
        "n_removed",
    )
    assert remove_boilerplate(make_corpus_df(spark, [])).isEmpty()
