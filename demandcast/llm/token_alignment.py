"""Byte-level token alignment between two tokenizers, for cross-vocabulary distillation or mapping.

Tokenizer A is a byte-level BPE file in ``tokenizers`` format, and B is a SentencePiece model. B prepends a space to
the text, so one is added for A too. A *group* is a minimal pair of token spans, one per tokenizer, covering the same
bytes. A *link* is an A token and a B token whose byte ranges overlap.

Texts are tokenized once and never shuffled. Tasks concatenate many texts and align them with vectorized operations.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from demandcast.llm.byte_bpe import Encoder, token_bytes
from demandcast.llm.intervals import Alignment, coalesce
from demandcast.llm.text import text_or_empty
from demandcast.llm.vocabularies import broadcast_file
from demandcast.sources.workspace import materialize

# At 17 bytes per pair, this caps the broadcast table at about 32 MB.
MAX_COMMON_PAIRS = 1_900_000

# Small enough for one chunk's arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 17
_PAIRS_PER_FLUSH = 1 << 21
_SEPARATORS = ",|;"

_DOC_ID = {"doc_id": pa.int64()}
_TOKENS = pa.schema({**_DOC_ID, "ids_a": pa.binary(), "ids_b": pa.binary()})
_ALIGNED = pa.schema(
    _DOC_ID
    | dict.fromkeys(["ids_a", "ids_b", *Alignment._fields], pa.list_(pa.int32()))
)
_COUNTS = pa.schema({"pair": pa.int64(), "count": pa.int64()})
_SUMMARY = pa.schema(
    {
        **_DOC_ID,
        **dict.fromkeys(
            ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], pa.int64()
        ),
        "groups_sha256": pa.string(),
        "rare_pairs": pa.list_(pa.int64()),
    }
)


class TokenizerPair:
    """Tokenizers A and B. Alignment-only tasks need just the byte length of each token."""

    def __init__(
        self, spark: SparkSession, byte_bpe_path: str, sentencepiece_path: str
    ):
        self._files = broadcast_file(spark, byte_bpe_path), broadcast_file(
            spark, sentencepiece_path
        )
        self.lengths_a, self.lengths_b = (
            pc.binary_length(vocab).to_numpy() for vocab in self._spellings()
        )
        self.id_type = np.dtype(
            "<u2" if max(len(self.lengths_a), len(self.lengths_b)) <= 1 << 16 else "<u4"
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of ``doc_id`` and ``text`` into batches of packed token ids."""
        vocabs = self._spellings()
        encoder_a = Encoder(self._files[0].value, special_as_text=True)
        encoder_b = SentencePieceProcessor(model_proto=self._files[1].value)

        def encode_text(text: str) -> list[bytes]:
            encodings = (
                encoder_a.encode(" " + text),
                np.array(encoder_b.encode(text), np.int32),
            )
            expected = b" " + text.encode()
            is_lossless = all(
                _joined(vocab.take(ids)) == expected
                for vocab, ids in zip(vocabs, encodings)
            )
            return [
                ids.astype(self.id_type).tobytes() if is_lossless else b""
                for ids in encodings
            ]

        for chunk in _split_batches(batches, "text"):
            id_columns = zip(*map(encode_text, chunk["text"].to_pylist()))
            yield pa.record_batch(
                [chunk["doc_id"], *map(list, id_columns)], schema=_TOKENS
            )

    def _spellings(self) -> tuple[pa.Array, pa.Array]:
        """Return each tokenizer's token bytes, indexed by token id."""
        model = SentencePieceProcessor(model_proto=self._files[1].value)
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        return pa.array(token_bytes(self._files[0].value), pa.large_binary()), pa.array(
            pieces, pa.large_binary()
        )


def tokenize_both(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize each row into ``doc_id`` and packed ``ids_a`` and ``ids_b``, dropping other columns.

    Special-token strings are treated as plain text. A text yields no tokens if it is null or empty, or if either
    tokenizer fails to round-trip it, as B does when the text contains its space marker. Texts are never truncated.
    Null ids, duplicate ids and duplicate rows are preserved, both here and in downstream functions.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenizers.encode, from_arrow_schema(_TOKENS))


def align_tokens(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the token id arrays and the four zero-based ``Alignment`` arrays for each ``tokenize_both`` row."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches(batches, tokenizers):
            alignment, a, b = batch.alignment, batch.bounds_a, batch.bounds_b
            positions = [
                _to_list_array(
                    bounds,
                    indices - np.repeat(doc_offsets[:-1], np.diff(bounds)),
                    np.int32,
                )
                for bounds, indices, doc_offsets in zip(
                    [batch.group_bounds] * 2 + [batch.link_bounds] * 2,
                    alignment,
                    (a, b, a, b),
                )
            ]
            ids = _to_list_array(a, batch.ids_a, np.int32), _to_list_array(
                b, batch.ids_b, np.int32
            )
            yield pa.record_batch([batch.doc_ids, *ids, *positions], schema=_ALIGNED)

    return tokens.mapInArrow(align_partition, from_arrow_schema(_ALIGNED))


def count_links(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the link ``count`` per (``id_a``, ``id_b``). ``is_best`` flags each B id's top count, including ties.

    Links are pre-aggregated map-side, so even a pair that occurs in every text is shuffled about once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in _align_batches(batches, tokenizers):
            buffer.append(
                pa.table(np.unique(batch.pairs(), return_counts=True), schema=_COUNTS)
            )
            if sum(map(len, buffer)) > 2 * _PAIRS_PER_FLUSH:
                buffer = [_sum_pair_counts(buffer)]
                if len(buffer[0]) > _PAIRS_PER_FLUSH:
                    yield from buffer.pop().to_batches()
        yield from _sum_pair_counts(buffer).to_batches()

    totals = (
        tokens.mapInArrow(count_partition, from_arrow_schema(_COUNTS))
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    id_columns = {"id_a": col("pair") % (1 << 32), "id_b": shiftright("pair", 32)}
    counts = totals.select(
        *[column.cast("int").alias(name) for name, column in id_columns.items()],
        "count",
    )
    # Each window partition has at most one row per entry in A's vocabulary.
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def summarise_alignments(
    docs: DataFrame, tokenizers: TokenizerPair, max_common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Return each row's ``doc_id``, its token, group and link counts, and corpus frequency statistics for its links.

    ``n_best`` counts the links whose pair ``is_best`` in ``count_links``, and ``count_sum`` sums the corpus counts
    of all the row's links. ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``. A text with no
    tokens (see ``tokenize_both``) gets zeros and an empty string. An empty corpus yields no rows.

    Counts for up to ``max_common_pairs`` of the most frequent pairs are broadcast. The remaining pairs are looked
    up with a join, which therefore has no hot keys. The threshold does not affect the result.
    """
    tokens = materialize(tokenize_both(docs, tokenizers))
    pair_key = shiftleft(col("id_b").cast("long"), 32) + col("id_a")
    counts = materialize(
        count_links(tokens, tokenizers).select(
            pair_key.alias("pair"), "count", "is_best"
        )
    )
    is_common = col("count") >= _common_count_threshold(counts, max_common_pairs)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        counts.where(is_common).toArrow()
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_pairs = pd.Index(broadcast_counts.value["pair"].to_numpy())
        # Pairs missing from the broadcast table get index -1, which selects the appended 0.
        weights = [
            np.append(broadcast_counts.value[name].to_numpy(), 0)
            for name in ("is_best", "count")
        ]
        id_strings = _build_id_strings(
            max(len(tokenizers.lengths_a), len(tokenizers.lengths_b))
        )
        for batch in _align_batches(batches, tokenizers):
            pairs = batch.pairs()
            indices = common_pairs.get_indexer(pairs)
            sizes = map(
                np.diff,
                (batch.bounds_a, batch.bounds_b, batch.group_bounds, batch.link_bounds),
            )
            totals = [
                np.diff(np.append(0, np.cumsum(weight[indices]))[batch.link_bounds])
                for weight in weights
            ]
            rare_indices = np.flatnonzero(indices < 0)
            rare_pairs = _to_list_array(
                np.searchsorted(rare_indices, batch.link_bounds),
                pairs[rare_indices],
                np.int64,
            )
            yield pa.record_batch(
                [batch.doc_ids, *sizes, *totals, batch.digests(id_strings), rare_pairs],
                schema=_SUMMARY,
            )

    summaries = tokens.mapInArrow(summarise_partition, from_arrow_schema(_SUMMARY))
    summaries = materialize(summaries.withColumn("row", monotonically_increasing_id()))
    rare_links = summaries.select("row", explode("rare_pairs").alias("pair")).join(
        counts.where(~is_common), "pair"
    )
    rare_totals = rare_links.groupBy("row").agg(
        count_if("is_best").alias("more_best"), F.sum("count").alias("more_counts")
    )
    merged_df = (
        summaries.drop("rare_pairs")
        .join(rare_totals, "row", "left")
        .withColumns(
            {
                "n_best": col("n_best") + F.coalesce("more_best", lit(0)),
                "count_sum": col("count_sum") + F.coalesce("more_counts", lit(0)),
            }
        )
    )
    return merged_df.select(*_SUMMARY.names[:-1])


class _AlignedBatch:
    """A batch of concatenated, aligned documents. Consecutive ``bounds`` offsets delimit each document."""

    def __init__(self, batch: pa.RecordBatch, tokenizers: TokenizerPair):
        self.doc_ids = batch["doc_id"]
        self.ids_a, self.bounds_a = _unpack_ids(batch["ids_a"], tokenizers.id_type)
        self.ids_b, self.bounds_b = _unpack_ids(batch["ids_b"], tokenizers.id_type)
        self.alignment = coalesce(
            tokenizers.lengths_a[self.ids_a], tokenizers.lengths_b[self.ids_b]
        )
        self.group_bounds = np.searchsorted(self.alignment.group_a, self.bounds_a)
        self.link_bounds = np.searchsorted(self.alignment.link_a, self.bounds_a)

    def pairs(self) -> np.ndarray:
        """Pack each link into an int64, with the B id in the high 32 bits and the A id in the low 32 bits."""
        return (
            self.ids_b[self.alignment.link_b] << 32 | self.ids_a[self.alignment.link_a]
        )

    def digests(self, id_strings: pa.Array) -> list[str]:
        """Return the SHA-256 digest of each document's serialized groups."""
        offsets_a = np.append(self.alignment.group_a, len(self.ids_a))
        offsets_b = np.append(self.alignment.group_b, len(self.ids_b))
        indices_a = len(_SEPARATORS) * self.ids_a
        indices_b = len(_SEPARATORS) * self.ids_b
        indices_a[offsets_a[1:] - 1] += _SEPARATORS.index("|")
        indices_b[offsets_b[1:] - 1] += _SEPARATORS.index(";")

        indices = np.empty(len(indices_a) + len(indices_b), np.int64)
        indices[
            np.arange(len(indices_a)) + np.repeat(offsets_b[:-1], np.diff(offsets_a))
        ] = indices_a
        indices[
            np.arange(len(indices_b)) + np.repeat(offsets_a[1:], np.diff(offsets_b))
        ] = indices_b
        serialized = id_strings.take(indices)
        return [
            (
                hashlib.sha256(_joined(serialized[start:end])[:-1]).hexdigest()
                if end > start
                else ""
            )
            for start, end in pairwise((self.bounds_a + self.bounds_b).tolist())
        ]


def _build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup array of every decimal id suffixed with each separator."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS],
        pa.large_binary(),
    )


def _common_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two with at most ``max_pairs`` counts at or above it."""
    cumulative_pairs = 0
    for bit_length, n_pairs in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        cumulative_pairs += n_pairs
        if cumulative_pairs > max_pairs:
            return 1 << bit_length
    return 1


def _align_batches(
    batches: Iterable[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[_AlignedBatch]:
    return (
        _AlignedBatch(chunk, tokenizers) for chunk in _split_batches(batches, "ids_a")
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``_BYTES_PER_BATCH`` bytes in ``column``."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
            // _BYTES_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _joined(values: pa.LargeBinaryArray) -> bytes:
    """Concatenate the values by slicing Arrow's contiguous data buffer."""
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return data[start:end].to_pybytes()


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed.to_pylist()), id_type).astype(np.int64)
    return (
        ids,
        np.append(0, np.cumsum(pc.binary_length(packed).to_numpy()))
        // id_type.itemsize,
    )


def _to_list_array(
    offsets: np.ndarray, values: np.ndarray, dtype: type
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(dtype))


def _sum_pair_counts(counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables([_COUNTS.empty_table(), *counts])
    return (
        combined.group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(_COUNTS.names)
    )
