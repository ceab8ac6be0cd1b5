"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Documents are split into chunks, which are hash-partitioned into shards (the ``lane`` column) of a fixed expected size.
Each shard is packed independently: its chunks are processed in hash order, regardless of length, and never moved once
placed. The result depends only on the input rows, not on the cluster, so task retries produce identical output.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from demandcast.llm.byte_bpe import TOKEN_ID, Encoder
from demandcast.llm.frames import restore_columns, stash_columns
from demandcast.llm.text import text_or_empty
from demandcast.llm.vocabularies import broadcast_file
from demandcast.operators.partitioning import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
OPEN_BINS = 128

# Up to this many copies of a chunk are guaranteed to be packed into different sequences.
SEPARATE_COPIES = 4

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_DOCUMENTS_PER_BATCH = 512
_SEQUENCES_PER_LANE = 1 << 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, chunk and pack documents by running ``split_into_pieces`` followed by ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, eos_id),
        docs.count(),
        capacity,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns only ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``token_ids`` (32-bit
    little-endian). Every chunk after the first is full length. Null or empty text yields just the EOS token, and
    duplicate rows yield duplicate chunks.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)
    eos_token = np.array([eos_id], TOKEN_ID)

    def chunk_tokens(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.concatenate([ids, eos_token])
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_broadcast.value).encode
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                rows = batch.slice(offset, _DOCUMENTS_PER_BATCH).to_pylist()
                chunks = [
                    chunk
                    for row in rows
                    for chunk in chunk_tokens(row["doc_id"], encode(row["text"]))
                ]
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*chunks), _PIECE_TYPES)
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "token_ids"]
                )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def pack_pieces(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
    shard_size: int = 24_000,
    longest_first: bool = False,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``copy`` to each chunk, based on its ``doc_id``, ``piece`` and ``length``.

    Uses one shard per ``shard_size`` of the ``n_documents``; each document has at most one partial chunk. Offsets are
    contiguous from 0. Rows with the same ``doc_id`` and ``piece`` get a zero-based ``copy`` number and go to separate
    shards, so a document is not packed with its own duplicate. Fails if a length is null or outside 1 to
    ``capacity``. If only the layout is needed, drop ``token_ids`` first to avoid shuffling them.

    ``longest_first`` sorts by descending length instead of using the online order. With thousands of ``open_bins``,
    this produces about 1% fewer sequences.
    """
    n_buckets = max(1, math.ceil(n_documents / shard_size))
    stashed = stash_columns(chunks, "doc_id", "piece", "length")
    bucketed = stashed.withColumn(
        "share", pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).cast("int")
    )
    bucketed = bucketed.repartitionById(
        min(n_buckets, get_shuffle_partitions(bucketed)), col("share")
    )
    copy_window = Window.partitionBy("share", "doc_id", "piece").orderBy(
        xxhash64(*stashed.columns)
    )
    numbered = bucketed.withColumn("copy", row_number().over(copy_window) - 1)
    sharded = numbered.withColumn(
        "lane", SEPARATE_COPIES * col("share") + col("copy") % SEPARATE_COPIES
    )
    sort_key = desc("length") if longest_first else xxhash64("doc_id", "piece", "copy")
    sharded = sharded.sortWithinPartitions("lane", sort_key, "doc_id", "piece", "copy")

    @arrow_udf("sequence_id long, offset long")
    def assign_bins(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_shard, bins = None, None
        for shard_ids, lengths in batches:
            assignments = np.empty((2, len(lengths)), np.int64)
            for i, (shard_id, length) in enumerate(
                zip(shard_ids.to_pylist(), lengths.to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    bins = OpenBins(capacity, open_bins, shard_id * _SEQUENCES_PER_LANE)
                assignments[:, i] = bins.place(length)
            yield pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )

    # Each assignment depends on earlier rows. Mark the UDF nondeterministic so filters are not pushed down past it.
    packed = sharded.withColumn(
        "place", assign_bins.asNondeterministic()("lane", "length")
    )
    return restore_columns(
        packed.select("*", "place.*"), chunks, "sequence_id", "offset", "copy"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``n`` of a bitset is set if one has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._spaces = 0
        self._by_space = defaultdict(list)
        self._open = 0

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin ID and offset.

        Opens a new bin if none fits, then closes the fullest bin if the limit is exceeded.
        """
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._open > self._limit:
            self._take(_lowest_bit(self._spaces))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
