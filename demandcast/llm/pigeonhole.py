"""Exact Hamming-distance search among 64-bit codes, by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and give each a threshold of -1 or more, such that the thresholds, each plus one,
add up to the distance plus one. Two codes within the distance are then within the threshold in some partition.
Correlated bits are put together, so that crowding shows up in few partitions, and each code spends its
thresholds where it expects the fewest candidates. Estimates only steer the work; no link depends on them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

BITS = 64

# Shuffling and sorting one probe costs about as much as comparing this many codes.
PROBE_COST = 100
# Candidate counts are estimated from exact histograms over this many bits at a time.
_HISTOGRAM_BITS = 11
_CODES_AT_ONCE = 1024


@dataclass(frozen=True)
class Partition:
    """Some bits, and for each slice of them the share of all codes at each distance from each value."""

    bits: tuple[int, ...]
    slices: Sequence[tuple[Sequence[int], np.ndarray]]

    def flips(self, threshold: int) -> np.ndarray:
        """Every way to change one to ``threshold`` of the bits."""
        chosen = (
            some
            for count in range(1, threshold + 1)
            for some in combinations(self.bits, count)
        )
        return np.array([_mask(some) for some in chosen], np.uint64)

    def costs(self, codes: np.ndarray, n_codes: int) -> np.ndarray:
        """Per code, the estimated candidates plus the cost of the probes, for thresholds from -1 up."""
        first, *others = [
            shares[_extract_bits(codes, bits)] for bits, shares in self.slices
        ]
        distances = range(first.shape[1])
        for other in others:
            first = np.stack(
                [(first[:, : d + 1] * other[:, d::-1]).sum(axis=1) for d in distances],
                axis=1,
            )
        probes = np.array([math.comb(len(self.bits), d) for d in distances])
        return np.pad(
            np.cumsum(n_codes * first + PROBE_COST * probes, axis=1), ((0, 0), (1, 0))
        )


def fit_partitions(
    codes: DataFrame, n_codes: int, max_distance: int, count: int | None = None
) -> list[Partition]:
    """Partitions for all distinct values of ``code``. Two passes sum a fixed number of counts each."""
    count = count or _optimal_partition_count(n_codes, max_distance)

    def both_set(batch: np.ndarray) -> np.ndarray:
        bits = ((batch[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1).astype(
            np.float64
        )
        return (bits.T @ bits).ravel()

    groups = group_correlated_bits(
        _sum_count_vectors(codes, both_set, BITS * BITS).reshape(BITS, BITS) / n_codes,
        count,
    )
    sliced = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in groups
    ]
    slices = [bits.tolist() for group in sliced for bits in group]
    width = 1 << _HISTOGRAM_BITS

    def histograms(batch: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(batch, bits), minlength=width)
                for bits in slices
            ]
        )

    shares = (
        _sum_count_vectors(codes, histograms, len(slices) * width).reshape(-1, width)
        / n_codes
    )
    tables = iter(
        [
            (bits, _shares_by_distance(own, len(bits), max_distance))
            for bits, own in zip(slices, shares)
        ]
    )
    return [
        Partition(tuple(group), [next(tables) for _ in parts])
        for group, parts in zip(groups, sliced)
    ]


def group_correlated_bits(both_set: np.ndarray, count: int) -> list[list[int]]:
    """Groups of equal size, each grown greedily from the bits that agree or disagree with it most often.

    ``both_set`` has the share of codes in which two bits are both 1. Lopsided bits count as correlated too.
    """
    ones = np.diag(both_set)
    dependence = np.abs(1 - 2 * (ones[:, None] + ones[None, :] - 2 * both_set))
    free, groups = list(range(BITS)), []
    for places in np.array_split(range(BITS), count):
        group = []
        for _ in places:
            group.append(
                free.pop(
                    int(dependence[np.ix_(free, group or free)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """For each partition and code, the threshold in the cheapest valid allocation, by dynamic programming.

    ``costs[p][code, u]`` is the cost of threshold ``u - 1`` in partition ``p``. The ``u`` must add up to the largest.
    """
    n_codes, choices = costs[0].shape
    best, taken = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : total + 1] + best[:, total::-1] for total in range(choices)
        ]
        taken.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        best = np.stack([option.min(axis=1) for option in options], axis=1)

    left, units = np.full(n_codes, choices - 1), []
    for choice in reversed(taken):
        units.append(choice[np.arange(n_codes), left])
        left = left - units[-1]
    return np.stack([left, *reversed(units)]) - 1


def bucket_entries(
    codes: DataFrame, n_codes: int, partitions: Sequence[Partition]
) -> DataFrame:
    """Each ``code`` in its own ``bucket`` of every partition, and in the buckets that it probes.

    ``is_member`` and ``is_probe`` say which, and ``free_bits`` marks the bits outside the partition. Any two codes
    within the distance meet as member and probe.
    """

    def rows(
        mask: np.uint64,
        values: np.ndarray,
        batch: np.ndarray,
        is_member: bool,
        is_probe,
    ) -> pa.RecordBatch:
        numbers = {"free_bits": ~mask, "value": values & mask, "code": batch}
        columns = {name: cells.view(np.int64) for name, cells in numbers.items()}
        columns |= {"is_member": is_member, "is_probe": is_probe}
        return pa.record_batch(
            {
                name: np.broadcast_to(cells, values.shape).ravel()
                for name, cells in columns.items()
            }
        )

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _code_arrays(batches):
            allocation = allocate_thresholds(
                [partition.costs(batch, n_codes) for partition in partitions]
            )
            for partition, thresholds in zip(partitions, allocation):
                mask = np.uint64(_mask(partition.bits))
                yield rows(mask, batch, batch, True, thresholds >= 0)
                for threshold in np.unique(thresholds[thresholds > 0]):
                    wide = batch[thresholds == threshold, None]
                    yield rows(
                        mask, wide ^ partition.flips(threshold), wide, False, True
                    )

    schema = (
        "free_bits long, value long, code long, is_member boolean, is_probe boolean"
    )
    placed = codes.select("code").mapInArrow(entries, schema)
    # Should two buckets share a hash, that only adds candidates.
    return placed.withColumn("bucket", xxhash64("free_bits", "value")).drop("value")


def _optimal_partition_count(n_codes: int, max_distance: int) -> int:
    """The number of partitions that would be cheapest for so many evenly spread codes: wider ones for more codes."""

    def cost(count: int) -> float:
        width = BITS // count
        probes = np.cumsum([0, *(math.comb(width, d) for d in range(max_distance + 1))])
        own = probes * (PROBE_COST + n_codes / 2**width)
        return (
            count * PROBE_COST
            + own[allocate_thresholds([own[None, :]] * count) + 1].sum()
        )

    return min(range(1, max_distance + 2), key=cost)


def _sum_count_vectors(codes: DataFrame, counts_of, size: int) -> np.ndarray:
    """The sum over all codes of a vector of ``size`` counts. A task sends one vector, and the cluster adds them."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(counts_of, _code_arrays(batches)), np.zeros(size)).astype(
            np.int64
        )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "count": total[cells]})

    sums = (
        codes.select("code")
        .mapInArrow(partial_sums, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), minlength=size)


def _shares_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    flips = [
        values[np.bitwise_count(values) == distance]
        for distance in range(max_distance + 1)
    ]
    return np.stack(
        [histogram[values[:, None] ^ some].sum(axis=1) for some in flips], axis=1
    )


def _code_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        codes = batch["code"].to_numpy().view(np.uint64)
        yield from (
            codes[first : first + _CODES_AT_ONCE]
            for first in range(0, len(codes), _CODES_AT_ONCE)
        )


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """The chosen bits of each code, packed into a small number."""
    return sum(((codes >> bit) & 1) << place for place, bit in enumerate(bits)).astype(
        np.int64
    )
