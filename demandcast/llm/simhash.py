"""Near-duplicate detection with SimHash: texts with nearly the same shingles differ in few fingerprint bits.

Fingerprints are deduplicated first, so any number of exact duplicates adds only one code to the search.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    md5,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from demandcast.functions.columns import ColumnOrName, as_column
from demandcast.llm.components import connected_components
from demandcast.llm.frames import (
    materialize_lookup_table,
    restore_columns,
    stash_columns,
)
from demandcast.llm.hamming_links import hamming_links
from demandcast.operators.partitioning import group_totals
from demandcast.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by per-bit majority vote over the XXH64 hashes of the text's shingles. Tied bits are 0.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null text or text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(as_column(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ID in the
    connected component. All texts without words therefore share a component. Rows with a null ID are matched normally;
    ``component_id`` is null only if every ID in the component is null. Duplicate rows are preserved.
    """
    return group_fingerprints(
        _hash_documents(docs, shingle_words), max_distance
    ).withColumnRenamed("code", "fingerprint")


def group_fingerprints(
    hashed: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and 64-bit ``code``."""
    return _with_representatives(hashed, max_distance).select(
        "doc_id", "code", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ID and preserving all columns.

    Null IDs sort last. Rows that share an ID are grouped by their own text, and ties are broken by content so the
    result is deterministic. Only those rows are fingerprinted a second time; all others are filtered by ID alone.
    """
    labelled = _with_representatives(_hash_documents(docs, shingle_words), max_distance)
    labelled = labelled.select(
        _id_key(), "leader", (_member_key() == col("leader")).alias("leads")
    )
    id_stats = labelled.groupBy("id").agg(
        bool_or("leads").alias("leads"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter(~col("leads") | (col("rows") > 1)))

    keyed_docs = stash_columns(docs, "doc_id", "text").select("*", _id_key())
    unaffected_docs = keyed_docs.join(
        materialize_lookup_table(affected_ids.select("id"), row_bytes=64),
        "id",
        "left_anti",
    )

    shared_ids = materialize_lookup_table(
        affected_ids.filter("leads").select("id"), row_bytes=64
    )
    row = struct(*keyed_docs.drop("text").columns)
    candidates = keyed_docs.join(shared_ids, "id", "left_semi").withColumn(
        "code", simhash("text", shingle_words)
    )
    candidates = candidates.groupBy(_member_key().alias("leader")).agg(
        min_by(row, md5(to_json(row))).alias("row")
    )
    representatives = candidates.join(
        labelled.filter("leads").join(shared_ids, "id", "left_semi").distinct(),
        "leader",
    )
    return restore_columns(unaffected_docs, docs).union(
        restore_columns(representatives.select("row.*"), docs)
    )


def _hash_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("code"))
    )


def _with_representatives(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the group's representative: the smallest ``doc_id``, with ties broken by smallest ``code``."""
    codes = materialize(
        hashed.groupBy("code").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("rows")
        )
    )
    roots = connected_components(hamming_links(codes, max_distance)).withColumnRenamed(
        "node", "code"
    )

    with_roots = codes.join(
        materialize_lookup_table(roots, row_bytes=64), "code", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "code"))
    representative = min_by(_member_key(), struct(isnull("doc_id"), "doc_id", "code"))
    groups = group_totals(
        with_roots,
        ["root"],
        representative.alias("leader"),
        F.sum("rows").alias("size"),
    )
    # Most documents are singletons and need no entry in the lookup table.
    labels = with_roots.join(groups.filter(col("size") > 1), "root").select(
        "code", "leader"
    )
    labelled = hashed.join(
        materialize_lookup_table(labels, row_bytes=96), "code", "left"
    )
    return labelled.withColumn("leader", coalesce("leader", _member_key()))


def _member_key() -> Column:
    return struct("doc_id", "code")


def _id_key() -> Column:
    """Build a null-safe join key from ``doc_id``. Null struct fields compare equal in joins."""
    return struct("doc_id").alias("id")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
