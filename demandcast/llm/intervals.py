"""Align two tokenizations of the same bytes by merging overlapping token intervals into minimal groups."""

from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """Token indices in each sequence: the first token of each group, and the overlapping pair for each link."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align two token sequences given their token lengths, which must be positive and have the same total.

    Multiple texts may be concatenated: both sequences have a boundary between texts, so no group spans two texts.
    """
    ends = np.concatenate(
        [np.cumsum(lengths_a, dtype=np.int64), np.cumsum(lengths_b, dtype=np.int64)]
    )
    starts = ends - np.concatenate([lengths_a, lengths_b])
    is_b = np.arange(len(ends)) >= len(lengths_a)
    order = np.lexsort((is_b, starts))

    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])

    # Within a group, each new token overlaps the other sequence's latest token. This yields every overlap exactly once.
    b_counts = np.cumsum(is_b[order])
    group_idx = np.flatnonzero(is_group_start)
    link_idx = np.flatnonzero(~is_group_start)
    return Alignment(
        group_idx - b_counts[group_idx],
        b_counts[group_idx],
        link_idx - b_counts[link_idx],
        b_counts[link_idx] - 1,
    )
