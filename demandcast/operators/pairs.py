"""Pairwise correlation between the members of a group, such as the series of one product family.

A self-join on date would shuffle a row for every pair and day. Instead, each member's history is packed into
one row, and each group's correlation matrix is split into tiles computed by matrix multiplication. A skewed
group with a large share of all series becomes many tiles of bounded size, distributed across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from demandcast.functions.columns import all_not_null
from demandcast.operators.panel import pack_histories
from demandcast.operators.partitioning import (
    TILE_KEYS,
    replicate_to_tiles,
    assign_blocks,
)

BLOCK_SIZE = 256

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-6


def series_correlation(
    panel: DataFrame,
    groups: DataFrame,
    member_col: str = "series",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Correlate units over overlapping days for each pair of members in a group, omitting pairs with no overlap.

    ``groups`` has one row per ``member_col``. Its other columns are the group keys; if there are none, all
    members form one group. The result has the group keys, ``<member_col>_a``, ``<member_col>_b``, ``n_days``
    and ``corr``, where the ``_a`` member sorts after the ``_b`` member.
    """
    group_keys = [name for name in groups.columns if name != member_col]
    blocks = assign_blocks(groups, member_col, group_keys, block_size)
    tiled = replicate_to_tiles(
        pack_histories(panel, [member_col]).join(blocks, member_col), group_keys
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        block_ids = tile["_block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == tile[key][0].as_py()) for key in TILE_KEYS
        )
        left_idx, right_idx, n_days, corr = _correlate_tile(
            *_history_matrix(tile), rows, columns
        )
        return pa.table(
            {
                **{name: tile[name].take(left_idx) for name in group_keys},
                "_one": tile[member_col].take(left_idx),
                "_other": tile[member_col].take(right_idx),
                "n_days": n_days,
                "corr": pa.array(corr, from_pandas=True),
            }
        )

    group_fields = [
        f"{name} {dtype}" for name, dtype in groups.dtypes if name != member_col
    ]
    schema = ", ".join(
        [*group_fields, "_one string", "_other string", "n_days long", "corr double"]
    )
    pairs = tiled.groupBy(*group_keys, *TILE_KEYS).applyInArrow(correlate_tile, schema)
    return pairs.select(
        *group_keys,
        greatest("_one", "_other").alias(f"{member_col}_a"),
        least("_one", "_other").alias(f"{member_col}_b"),
        "n_days",
        "corr",
    )


def family_correlation(panel: DataFrame, series_params: DataFrame) -> DataFrame:
    """Compute ``series_correlation`` within each product family."""
    return series_correlation(
        panel,
        series_params.where(all_not_null("family_id")).select("family_id", "series"),
    )


def department_correlation(panel: DataFrame, series_params: DataFrame) -> DataFrame:
    """Compute ``series_correlation`` between the departments' daily totals."""
    valid_params = series_params.where(all_not_null("department"))
    totals = (
        panel.join(valid_params, "series")
        .groupBy("department", "ds")
        .agg(F.sum("units").alias("units"))
    )
    return series_correlation(
        totals, valid_params.select("department").distinct(), "department"
    )


def _history_matrix(histories: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack histories into a zero-filled units matrix and a presence mask, with one column per observed day."""
    days = histories["days"].combine_chunks()
    units = histories["units"].combine_chunks()
    unique_days, col_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    values = np.zeros((len(days), len(unique_days)))
    present = np.zeros(values.shape, dtype=bool)
    values[row_idx, col_idx], present[row_idx, col_idx] = (
        units.flatten().to_numpy(),
        True,
    )
    return values, present


def _correlate_tile(
    values: np.ndarray, present: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple:
    """Return the member indices, overlapping day count and correlation (NaN if undefined) of each pair in a tile."""
    mask = present.astype(float)
    # Centring on an integer keeps the sums both small and exact.
    centred = (values - np.rint(values.sum(axis=1) / mask.sum(axis=1))[:, None]) * mask
    x = centred[rows]
    mask_x = mask[rows]
    y = centred[columns].T
    mask_y = mask[columns].T

    overlap = mask_x @ mask_y
    on_diagonal = np.array_equal(rows, columns)
    pair_idx = np.nonzero(np.triu(overlap, 1) if on_diagonal else overlap)
    n = overlap[pair_idx]
    sum_x = (x @ mask_y)[pair_idx]
    sum_y = (mask_x @ y)[pair_idx]
    squares_x = n * (x**2 @ mask_y)[pair_idx]
    squares_y = n * (mask_x @ y**2)[pair_idx]
    scatter_x = squares_x - sum_x**2
    scatter_y = squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (n * (x @ y)[pair_idx] - sum_x * sum_y) / np.sqrt(scatter_x * scatter_y)

    left_idx = rows[pair_idx[0]]
    right_idx = columns[pair_idx[1]]
    is_unstable = (scatter_x < _CONDITIONING_THRESHOLD * squares_x) | (
        scatter_y < _CONDITIONING_THRESHOLD * squares_y
    )
    for pair in np.flatnonzero(is_unstable):
        pair_values = values[[left_idx[pair], right_idx[pair]]][
            :, present[left_idx[pair]] & present[right_idx[pair]]
        ]
        corr[pair] = (
            np.corrcoef(pair_values)[0, 1]
            if np.ptp(pair_values, axis=1).all()
            else np.nan
        )
    return left_idx, right_idx, n.astype(np.int64), np.clip(corr, -1, 1)
