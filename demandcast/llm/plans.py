"""Corpus operators configured with production settings, each exposed as a function of ``(spark, data_dir)``.

The data directory must contain the operator's input table: ``documents``, ``conversations`` or ``embeddings``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from demandcast.llm import text
from demandcast.llm.boilerplate import MIN_SITES, remove_boilerplate
from demandcast.llm.conversation_repair import repair_conversations, repaired_turns
from demandcast.llm.embedding_dedup import MIN_COSINE, embedding_groups
from demandcast.llm.language import fit_dictionaries, identify_language
from demandcast.llm.license_templates import NAMES
from demandcast.llm.licenses import LICENSE_WORD, scan_licenses
from demandcast.llm.merkle import fingerprint_documents
from demandcast.llm.mixing import apply_mix, cyclic_weights, plan_mix
from demandcast.llm.packing import pack_pieces, split_into_pieces
from demandcast.llm.quality import assess_quality
from demandcast.llm.simhash import near_duplicate_groups
from demandcast.llm.token_alignment import (
    TokenizerPair,
    count_links,
    summarise_alignments,
    tokenize_both,
)
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.vocabularies import vocabulary_path
from demandcast.sources.catalog import table_path
from demandcast.sources.files import read_raw, read_table, require_columns
from demandcast.sources.schemas import LONG, STRING, make_schema
from demandcast.sources.workspace import materialize

DOCUMENTS = make_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
CONVERSATIONS = make_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
EMBEDDING_COLUMNS = ["vec_id", "embedding", "label"]

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096

# Data mix settings: weights cycled over the sorted sources, budget as a multiple of corpus size, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, table_path(spark, data_dir, "documents"), DOCUMENTS)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table (one row per chat turn) from ``data_dir``."""
    return read_table(
        spark, table_path(spark, data_dir, "conversations"), CONVERSATIONS
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``, preserving the stored precision."""
    path = table_path(spark, data_dir, "embeddings")
    vectors = read_raw(spark, path)
    require_columns(vectors, EMBEDDING_COLUMNS, path)
    return vectors.select(*EMBEDDING_COLUMNS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GPL licence names in each document and report the labels and top score of all matches."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    with_name_matches = scanned.withColumn(
        "names", F.filter("matches", lambda match: match.template < len(NAMES))
    )
    return with_name_matches.select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.position").cast("long").alias("first_word"),
        array_max("names.position").cast("long").alias("last_word"),
        _join_distinct_labels("names.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


LICENSE_NAMES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{LICENSE_WORD}') AS w
    FROM documents),
named AS (
    SELECT doc_id, w, list_transform(range(1, len(w) + 1), lambda i: CASE
        WHEN w[i] = 'mit' AND w[i + 1] = 'license' THEN 'mit'
        WHEN w[i] = 'apache' AND w[i + 1] = 'license' THEN 'apache'
        WHEN w[i] = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl' END) AS found
    FROM split),
placed AS (SELECT *, list_filter(range(len(w)), lambda i: found[i + 1] IS NOT NULL) AS places FROM named)
SELECT doc_id, len(w) AS n_words, len(places) AS n_base, list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
"""


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in many sources and return each document with its original and removed line counts."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed")


BOILERPLATE_REMOVAL_SQL = f"""
WITH split AS (SELECT doc_id, source, text, string_split(text, chr(10)) AS parts FROM documents),
placed AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
bare AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM placed),
widespread AS (
    SELECT core FROM (SELECT DISTINCT core, source FROM bare WHERE core <> '') GROUP BY core
    HAVING count(*) >= {MIN_SITES}),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n
    FROM bare ANTI JOIN widespread USING (core) GROUP BY doc_id)
SELECT doc_id, source, CASE WHEN split.text IS NOT NULL THEN coalesce(kept.text, '') END AS text,
       coalesce(len(parts), 0) AS n_lines, coalesce(len(parts), 0) - coalesce(n, 0) AS n_removed
FROM split LEFT JOIN kept USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails the heuristic rules, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its tokens."""
    docs = read_documents(spark, data_dir)
    chunks = split_into_pieces(docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        docs.count(),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash for comparison with later versions of the corpus."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint", "tree"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the corpus and holding out the rest for evaluation."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    predictions = identify_language(
        docs, fit_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    counted = count_tokens(
        read_documents(spark, data_dir),
        vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    n_bytes = octet_length(text.text_or_empty()).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    doc_sizes = word_sizes(read_documents(spark, data_dir))
    mixed = apply_mix(doc_sizes, plan_production_mix(doc_sizes), MIX_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def word_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and word count (``size``) of each document."""
    return materialize(
        docs.select(
            "doc_id", "source", text.word_count(text.text_or_empty()).alias("size")
        )
    )


def plan_production_mix(doc_sizes: DataFrame) -> DataFrame:
    """Build the data mix plan from document sizes using the production settings."""
    return plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_PASSES
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its connected component of near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation turns after applying the minimum-cost edits that make user and assistant roles alternate."""
    return repaired_turns(repair_conversations(read_conversations(spark, data_dir)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its component's smallest ID, and whether it has that ID."""
    return embedding_groups(read_embeddings(spark, data_dir)).select(
        "vec_id", "n_links", "component_id", "kept"
    )


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= {MIN_COSINE} END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each document's byte-level BPE to SentencePiece token alignment and how typical that alignment is."""
    return summarise_alignments(
        read_documents(spark, data_dir),
        load_production_tokenizers(spark, tokenizer_dir),
    )


def vocabulary_map(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each SentencePiece ID in the corpus to the byte-level BPE IDs it overlaps most often."""
    tokenizers = load_production_tokenizers(spark, tokenizer_dir)
    counts = count_links(
        tokenize_both(read_documents(spark, data_dir), tokenizers), tokenizers
    )
    return counts.filter("is_best").select("id_b", "id_a", "count")


def load_production_tokenizers(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenizerPair:
    """Load the tokenizers used for sequence packing and token counting."""
    paths = [
        vocabulary_path(name, tokenizer_dir)
        for name in (PACKING_VOCABULARY, COUNTING_VOCABULARY)
    ]
    return TokenizerPair(spark, *paths)


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")


PLANS = (
    license_scan,
    boilerplate_removal,
    quality_verdicts,
    packed_pieces,
    document_fingerprints,
    language_predictions,
    token_counts,
    source_mix,
    near_duplicates,
    repaired_conversations,
    embedding_duplicates,
    token_alignments,
    vocabulary_map,
)
