"""Approximate nearest-neighbour search for each series' most correlated peers across the catalogue.

Comparing all pairs is quadratic. Instead, the series are sorted by a locality-sensitive hash, and each is
compared with its neighbours in that order. The hash records which sampled *pivot* series it correlates with
most, for many small sets of pivots; different sets give different sort orders and so different neighbours.

The search validates its own accuracy. One scan finds the exact top peers for a sample of *probe* series, and
more sort orders are tried until the probes' approximate peers are within the tolerance of that baseline.
Catalogues with less structure need more sort orders; each pass logs the remaining error.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    desc,
    lit,
    posexplode,
    row_number,
    unix_date,
    xxhash64,
)

from demandcast.operators.panel import pack_histories
from demandcast.operators.partitioning import (
    get_shuffle_partitions,
    repartition_by_keys,
)
from demandcast.sources.files import create_local_dataframe
from demandcast.sources.schemas import DOUBLE, INT, STRING, make_schema
from demandcast.sources.workspace import materialize

log = logging.getLogger(__name__)

PEERS_SCHEMA = make_schema(series=STRING, rank=INT, peer=STRING, corr=DOUBLE)

_CANDIDATES_SCHEMA = "series string, peer string, corr double"
_SORT_ORDERS_PER_PASS = 3
_MAX_BLOCK_SIZE = 2048
_ROUNDING_ERROR = 1e-12

# Each digit of a sort key is the index of the most correlated pivot in a small random set.
_KEY_DIGITS = 24
_PIVOTS_PER_DIGIT = 4


class _NormalizedSeries(NamedTuple):
    """Series as mean-centred unit vectors, whose dot products are their correlations."""

    names: np.ndarray
    vectors: np.ndarray


def find_correlated_peers(
    panel: DataFrame,
    k: int = 5,
    tolerance: float = 0.02,
    block_size: int = 256,
    n_pivots: int = 64,
    n_probes: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` ranked peers for each non-constant series over the panel's date range, treating missing days as 0.

    Every ``corr`` is exact. On average it is at most ``tolerance`` below that of the true top peers, with a
    margin of three standard errors of the probe sample.
    """
    spark = panel.sparkSession
    first_day, last_day = panel.agg(
        F.min(unix_date("ds")), F.max(unix_date("ds"))
    ).first()
    calendar = range(0) if first_day is None else range(first_day, last_day + 1)
    max_units = array_max("units")
    min_units = array_min("units")
    has_variance = (min_units < max_units) | (
        (max_units != 0) & (F.size("units") < len(calendar))
    )
    histories = materialize(
        pack_histories(repartition_by_keys(panel)).filter(has_variance)
    )

    # Pivots are candidates for every series, so having more than k guarantees k peers per series.
    n_pivots = max(n_pivots, k + 1)
    sample = (
        histories.orderBy(xxhash64("series", lit(seed)))
        .limit(n_pivots + n_probes)
        .toArrow()
    )
    if len(sample) < 2:
        return create_local_dataframe(spark, [], PEERS_SCHEMA)
    pivots = _normalize_histories(sample[:n_pivots], calendar)
    probes = _normalize_histories(sample[-n_probes:], calendar)
    baseline_corr = _mean_corr(
        _select_top_peers(_scan_probe_peers(probes, histories, calendar, k), k)
    )
    is_probe = col("series").isin(list(baseline_corr))

    peers = create_local_dataframe(spark, [], PEERS_SCHEMA)
    current_block_size = block_size
    n_series = histories.count()
    for attempt in itertools.count():
        # Cap the partition count so that each task can get a full block.
        n_partitions = min(
            get_shuffle_partitions(histories),
            math.ceil(n_series * _SORT_ORDERS_PER_PASS / current_block_size),
        )
        sorted_histories = _sort_by_random_keys(
            histories, pivots, calendar, seed + attempt, n_partitions
        )
        candidates = _find_block_candidates(
            sorted_histories, pivots, calendar, k, current_block_size
        )
        peers = materialize(
            _select_top_peers(candidates.unionByName(peers.drop("rank")), k)
        )
        current_corr = _mean_corr(peers.filter(is_probe))
        errors = np.array(
            [baseline_corr[name] - current_corr[name] for name in baseline_corr]
        )
        bound = errors.mean() + 3 * errors.std() / np.sqrt(len(errors))
        log.info(
            "pass %d: the peers found are within %.4f of the best (tolerance %g)",
            attempt + 1,
            bound,
            tolerance,
        )
        if bound <= max(tolerance, _ROUNDING_ERROR):
            return peers
        current_block_size = max(
            current_block_size, min(2 * current_block_size, _MAX_BLOCK_SIZE)
        )


def _select_top_peers(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("series").orderBy(desc("corr"), "peer"))
    unique_pairs = candidates.groupBy("series", "peer").agg(F.max("corr").alias("corr"))
    return (
        unique_pairs.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select(*PEERS_SCHEMA.names)
    )


def _mean_corr(probe_peers: DataFrame) -> dict[str, float]:
    return dict(probe_peers.groupBy("series").agg(avg("corr")).collect())


def _scan_probe_peers(
    probes: _NormalizedSeries, histories: DataFrame, calendar: range, k: int
) -> DataFrame:
    """Find each probe's top peers within every block of the catalogue."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, _MAX_BLOCK_SIZE):
            yield _find_nearest_peers(probes, _normalize_histories(block, calendar), k)

    return histories.mapInArrow(scan_partition, _CANDIDATES_SCHEMA)


def _sort_by_random_keys(
    histories: DataFrame,
    pivots: _NormalizedSeries,
    calendar: range,
    seed: int,
    n_partitions: int,
) -> DataFrame:
    """Replicate the histories once per sort order and sort them. Keys are salted to avoid skew from similar series."""
    shape = (_SORT_ORDERS_PER_PASS, _KEY_DIGITS, _PIVOTS_PER_DIGIT)
    pivot_sets = np.random.default_rng(seed).integers(len(pivots.names), size=shape)
    digit_weights = _PIVOTS_PER_DIGIT ** np.arange(_KEY_DIGITS, dtype=np.int64)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, _MAX_BLOCK_SIZE):
            pivot_corr = (
                _normalize_histories(block, calendar).vectors @ pivots.vectors.T
            )
            keys = pivot_corr[:, pivot_sets].argmax(axis=-1) @ digit_weights
            yield from block.append_column("keys", pa.array(keys.tolist())).to_batches()

    keyed = histories.mapInArrow(
        add_keys, "series string, days array<int>, units array<long>, keys array<long>"
    )
    order_by = ["order", "key", xxhash64("series", "order", lit(seed))]
    # Materialize, because range partitioning reads its input an extra time to sample it.
    return (
        materialize(keyed)
        .select(*histories.columns, posexplode("keys").alias("order", "key"))
        .repartitionByRange(n_partitions, *order_by)
        .sortWithinPartitions(*order_by)
    )


def _find_block_candidates(
    sorted_histories: DataFrame,
    pivots: _NormalizedSeries,
    calendar: range,
    k: int,
    block_size: int,
) -> DataFrame:
    """Find each series' top peers among the pivots and its own block of consecutive series."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_size):
            queries = _normalize_histories(block, calendar)
            names, unique_idx = np.unique(
                np.concatenate([queries.names, pivots.names]), return_index=True
            )
            yield _find_nearest_peers(
                queries,
                _NormalizedSeries(
                    names, np.vstack([queries.vectors, pivots.vectors])[unique_idx]
                ),
                k,
            )

    return sorted_histories.mapInArrow(search_blocks, _CANDIDATES_SCHEMA)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows; the last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _normalize_histories(histories: pa.Table, calendar: range) -> _NormalizedSeries:
    days = histories["days"].combine_chunks()
    units = histories["units"].combine_chunks()
    vectors = np.zeros((len(days), len(calendar)))
    row_idx = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    vectors[row_idx, days.flatten().to_numpy() - calendar.start] = (
        units.flatten().to_numpy()
    )
    vectors -= vectors.mean(axis=1, keepdims=True)
    return _NormalizedSeries(
        histories["series"].to_numpy(),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def _find_nearest_peers(
    queries: _NormalizedSeries, candidates: _NormalizedSeries, k: int
) -> pa.RecordBatch:
    """Find each query's most correlated candidates, taking the top ``k + 1`` and then dropping any self-match."""
    corr = queries.vectors @ candidates.vectors.T
    n_nearest = min(k + 1, len(candidates.names))
    peer_idx = np.argpartition(-corr, n_nearest - 1, axis=1)[:, :n_nearest].ravel()
    query_idx = np.repeat(np.arange(len(queries.names)), n_nearest)
    is_not_self = queries.names[query_idx] != candidates.names[peer_idx]
    query_idx = query_idx[is_not_self]
    peer_idx = peer_idx[is_not_self]
    return pa.record_batch(
        {
            "series": pa.array(queries.names[query_idx], pa.string()),
            "peer": pa.array(candidates.names[peer_idx], pa.string()),
            "corr": np.clip(corr[query_idx, peer_idx], -1, 1),
        }
    )
