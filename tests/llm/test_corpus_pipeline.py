"""Tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad

import corpus_pipeline
from demandcast.llm.plans import DOCUMENTS
from tests.helpers import write_parquet
from tests.llm.corpus import make_document, generate_text, create_dirty_corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    langs = {n: ("en", "de")[n % 2] for n in range(90)}
    clean_texts = {n: generate_text(n, 100, lang) for n, lang in langs.items()}
    rows = [
        make_document(
            n,
            f"Accept cookies\n{clean_texts[n]}",
            langs[n] if n else None,
            f"site {n % 9}",
        )
        for n in clean_texts
    ]
    # Add a duplicate that is only detectable after boilerplate removal, and texts with no identifiable language.
    rows += [
        make_document(100, clean_texts[2].upper(), "en", "site 0"),
        make_document(101, "1 2 3"),
        make_document(102, None),
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, rows)

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == DOCUMENTS for df in stage_dfs)
    identified, cleaned, deduplicated, mixed = (
        sorted(df.collect()) for df in stage_dfs
    )

    assert {row.doc_id: row.lang for row in identified} == {**langs, 100: "en"}
    assert [(row.text, row.n_chars) for row in cleaned[:-1]] == [
        (text, len(text)) for text in clean_texts.values()
    ]
    assert deduplicated == cleaned[:-1]
    assert (
        set(mixed) < set(deduplicated)
        and max(Counter(mixed).values()) == 2
        and abs(len(mixed) - 135) <= 4
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert len({(row.doc_id, row["copy"], row.piece) for row in packed}) == len(packed)
    assert len({(row.doc_id, row.sequence_id) for row in packed}) == len(packed)


def test_rerun_skips_completed_stages_when_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    first, last = (Mock(side_effect=lambda _, docs, __: docs) for _ in range(2))
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, [make_document(1, "text")])

    def run_pipeline(*stages) -> int:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "last"], stages))
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    with pytest.raises(OSError, match="storage is away"):
        run_pipeline(first, Mock(side_effect=OSError("storage is away")))
    assert (
        run_pipeline(first, last),
        run_pipeline(first, last),
        first.call_count,
        last.call_count,
    ) == (1, 1, 1, 1)
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS,
        [make_document(1, "text"), make_document(2, "more")],
    )
    assert (run_pipeline(first, last), first.call_count, last.call_count) == (2, 2, 2)


def test_every_stage_handles_dirty_corpus(spark):
    def tokenize(text: str | None) -> tuple:
        return tuple((text or "").encode().lower().split())

    *stage_dfs, packed_df = (
        stage(spark, create_dirty_corpus(spark), "")
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == DOCUMENTS.names and df.collect() for df in stage_dfs)
    input_counts = Counter(row[:5] for row in create_dirty_corpus(spark).collect())
    identified, cleaned, deduplicated, mixed = (
        Counter(map(tuple, df.collect())) for df in stage_dfs
    )
    rows_with_letters = [
        row for row in input_counts.elements() if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        identified
        == Counter((n, text, "en", *rest) for n, text, _, *rest in rows_with_letters)
        and cleaned == input_counts
    )
    assert deduplicated <= input_counts and len(deduplicated) == deduplicated.total()
    assert sorted(tokenize(row[1]) for row in deduplicated) == sorted(
        {tokenize(row[1]) for row in input_counts}
    )
    assert mixed <= input_counts + input_counts and all(
        mixed[row] % input_counts[row] == 0 for row in mixed
    )
    assert (
        sum(row.piece == 0 for row in packed_df.collect())
        == create_dirty_corpus(spark).count()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def measure_batch_bytes(spark, n_texts: int, text_bytes: int) -> list[int]:
    """Return the text size in bytes of each Arrow batch sent to Python from a single partition."""
    texts_df = spark.range(n_texts, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [sum(map(len, batch[0].to_pylist()))]})
            for batch in batches
        ),
        "size long",
    )
    return [row.size for row in sizes_df.collect()]


@pytest.mark.parametrize(
    "stage", ["language_id", "simhash_near_dedup", "best_fit_packing"]
)
def test_limits_arrow_batch_size_without_truncating_texts(spark, stage):
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[stage](
        session, session.createDataFrame([make_document(1, "text")], DOCUMENTS), ""
    )
    batch_sizes = measure_batch_bytes(session, 400, 10_000)
    assert max(batch_sizes) < 1 << 20 and sum(batch_sizes) == 4_000_000
    assert measure_batch_bytes(session, 2, 3_000_000) == [3_000_000] * 2


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    corpus_pipeline.pack_sequences(
        session, session.createDataFrame([make_document(1, "text")], DOCUMENTS), ""
    )
    assert measure_batch_bytes(session, 400, 10_000) == [4_000_000]
