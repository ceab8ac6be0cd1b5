"""Verify candidate pairs from a pigeonhole index and reduce the matches to links that preserve connectivity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    col,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from demandcast.llm.frames import broadcast_if_small
from demandcast.llm.pigeonhole import BITS, bucket_entries, fit_partitions
from demandcast.operators.panel import union_panels
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.workspace import materialize

_COMPARISONS_PER_BATCH = 1 << 20
_OVERSIZED_BUCKET_ROW_BYTES = 128


def hamming_links(
    codes: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return links ``a``-``b`` with the same connected components as all code pairs within Hamming ``max_distance``.

    ``codes`` must be materialized and hold distinct ``code`` values. Candidate pairs are compared inside tasks and
    never emitted as rows. Buckets with more than ``bucket_size`` entries are split without losing any pairs, so the
    work per code is bounded however many codes are similar.
    """
    n_codes = max(codes.count(), 1)
    entries = bucket_entries(
        codes, n_codes, fit_partitions(codes, n_codes, max_distance, n_partitions)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_bucket(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            code = columns["code"]
            roots = _local_roots(**columns, max_distance=max_distance)
            is_non_root = roots != np.arange(len(code))
            yield pa.record_batch(
                {"a": code[is_non_root], "b": code[roots[is_non_root]]}
            )

    buckets = repartition_by_keys(
        _split_oversized_buckets(entries, max_distance, bucket_size).drop("free_bits"),
        ["bucket"],
    )
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        verify_candidates, "a long, b long"
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split oversized buckets by reapplying the pigeonhole principle to their free bits, until none is oversized.

    The free bits are assigned round-robin to ``max_distance + 1`` parts, so a matching pair agrees on every bit of at
    least one part. Codes are distinct, so a bucket with few free bits left is guaranteed to be small.
    """
    n_parts, finalized = max_distance + 1, []
    free_bit_masks = F.filter(
        expr(f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"),
        lambda bit: bit.bitwiseAND(col("free_bits")) != 0,
    )

    def build_part_mask(part: int) -> Column:
        part_bits = F.filter(free_bit_masks, lambda _, index: index % n_parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    # An oversized bucket with no probes or no members has no candidate pairs, so it is dropped instead of split.
    parts = when(
        col("has_candidates"), array(*map(build_part_mask, range(n_parts)))
    ).alias("parts")
    while True:
        entries = materialize(entries)
        sizes = entries.groupBy("bucket", "free_bits").agg(
            F.count("*").alias("size"),
            (bool_or("is_member") & bool_or("is_probe")).alias("has_candidates"),
        )
        oversized = sizes.filter(
            (col("size") > bucket_size) & (bit_count("free_bits") >= n_parts)
        )
        oversized = materialize(oversized.select("bucket", "free_bits", parts))
        if not (n_oversized := oversized.count()):
            return union_panels(*finalized, entries)
        oversized = broadcast_if_small(
            oversized, n_oversized * _OVERSIZED_BUCKET_ROW_BYTES
        )
        finalized.append(entries.join(oversized, ["bucket", "free_bits"], "left_anti"))
        exploded = entries.join(oversized, ["bucket", "free_bits"]).withColumn(
            "part", explode("parts")
        )
        entries = exploded.withColumns(
            {
                "bucket": xxhash64(
                    "bucket", "part", col("code").bitwiseAND(col("part"))
                ),
                "free_bits": col("free_bits").bitwiseXOR(col("part")),
            }
        ).select(*entries.columns)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by bucket so that no bucket is split across batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield table[:last_bucket_start]
        pending = table[last_bucket_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _local_roots(
    bucket: np.ndarray,
    code: np.ndarray,
    is_member: np.ndarray,
    is_probe: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return, for each row, the smallest row index in its bucket that it is connected to through verified pairs."""
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(is_probe)
    starts = np.searchsorted(bucket[members], bucket[probes], "left")
    counts = np.searchsorted(bucket[members], bucket[probes], "right") - starts
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_PER_BATCH)) + 1
    )

    roots = np.arange(len(code))
    for probe_batch, start, count in zip(
        *[np.split(values, split_points) for values in (probes, starts, counts)]
    ):
        probe_rows = np.repeat(probe_batch, count)
        member_rows = members[
            np.arange(len(probe_rows))
            + np.repeat(start - (np.cumsum(count) - count), count)
        ]
        is_near = (
            np.bitwise_count((code[probe_rows] ^ code[member_rows]).view(np.uint64))
            <= max_distance
        )
        roots = _union_pairs(roots, probe_rows[is_near], member_rows[is_near])
    return roots


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach larger roots to smaller ones and compress paths until each pair shares a root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
