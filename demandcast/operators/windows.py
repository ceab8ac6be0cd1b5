"""Lags, differences and rolling statistics within each series of a panel.

Offsets count rows, not days. A result is null if any of its input values is missing. All operators use
the same window spec, so chaining them shuffles and sorts the panel only once.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    greatest,
    lag,
    least,
    lit,
    rint,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DecimalType

from demandcast.functions.columns import sum_columns, all_not_null
from demandcast.operators.panel import SERIES_KEYS, series_window

# Default feature lookbacks, in rows.
LAGS = (1, 7, 14, 21, 28, 35)
WINDOWS = (7, 14, 28)
DIFFS = (1, 7, 28)
REVENUE_WINDOWS = (7, 28)

STATS = ("mean", "std", "max", "min")

# Partial aggregates that each statistic requires per block of rows.
_BLOCK_AGGREGATES = {
    "mean": {"sum": F.sum},
    "std": {"sum": F.sum, "variance": var_pop},
    "max": {"max": F.max},
    "min": {"min": F.min},
}


class RollingSpec(NamedTuple):
    """Defines output column ``name`` as ``stat`` of ``value`` over the ``size`` rows preceding the current row."""

    name: str
    stat: str
    value: str
    size: int


def unit_windows(
    sizes: Sequence[int], stats: Sequence[str] = STATS, value: str = "units"
) -> list[RollingSpec]:
    """Build the specs for ``roll_<stat>_<size>d``."""
    return [
        RollingSpec(f"roll_{stat}_{size}d", stat, value, size)
        for size in sizes
        for stat in stats
    ]


def revenue_windows(sizes: Sequence[int]) -> list[RollingSpec]:
    """Build the specs for rolling mean revenue, ``roll_revenue_<size>d``."""
    return [
        RollingSpec(f"roll_revenue_{size}d", "mean", "revenue", size) for size in sizes
    ]


def lag_features(
    panel: DataFrame,
    lags: Sequence[int] = LAGS,
    keys: Sequence[str] = SERIES_KEYS,
    value: str = "units",
) -> DataFrame:
    """Add ``lag_<k>d``, the value ``k`` rows earlier."""
    window = series_window(keys)
    return panel.withColumns({f"lag_{k}d": lag(value, k).over(window) for k in lags})


def lagged_diffs(
    panel: DataFrame,
    periods: Sequence[int] = DIFFS,
    keys: Sequence[str] = SERIES_KEYS,
    value: str = "units",
) -> DataFrame:
    """Add ``diff_<k>d``, the ``k``-row difference lagged by one row."""
    window = series_window(keys)
    previous = lag(value, 1).over(window)
    return panel.withColumns(
        {f"diff_{k}d": previous - lag(value, k + 1).over(window) for k in periods}
    )


def trend_index(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``trend_idx``, the zero-based row index within each series."""
    return panel.withColumn(
        "trend_idx", (row_number().over(series_window(keys)) - 1).cast("long")
    )


def rolling_features(
    panel: DataFrame, requests: Sequence[RollingSpec], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the requested rolling statistics.

    Spark recomputes a sliding frame for every row, so only the shortest frame is aggregated. Multiples of it
    are merged from lagged copies of that block, e.g. 28 rows from four blocks of 7.
    """
    window = series_window(keys)
    # Decimal sums are several times slower than double sums. Doubles scaled to whole cents still sum exactly.
    scale_factors = {
        f.name: 10**f.dataType.scale
        for f in panel.schema
        if isinstance(f.dataType, DecimalType)
    }
    cents_cols = {
        f"_{name}_cents": rint(col(name).cast("double") * scale)
        for name, scale in scale_factors.items()
    }

    min_size = min((spec.size for spec in requests), default=0)
    block_aggs: dict[tuple[str, int], dict] = defaultdict(dict)
    block_counts: dict[tuple[str, int], int] = defaultdict(int)
    stat_cols = {}
    for name, stat, value, size in requests:
        width = min_size if size % min_size == 0 else size
        block = (f"_{value}_cents" if value in scale_factors else value, width)
        block_aggs[block].update(_BLOCK_AGGREGATES[stat])
        block_counts[block] = max(block_counts[block], size // width)
        stat_col = _merge_block_stats(
            stat, [_block_name(*block, i) for i in range(size // width)], width
        )
        stat_cols[name] = (
            stat_col / scale_factors[value] if value in scale_factors else stat_col
        )

    base_blocks = {
        _block_name(*block, 0): _aggregate_block(*block, aggs, window)
        for block, aggs in block_aggs.items()
    }
    lagged_blocks = {
        _block_name(value, width, i): lag(_block_name(value, width, 0), i * width).over(
            window
        )
        for (value, width), count in block_counts.items()
        for i in range(1, count)
    }
    features = (
        panel.withColumns(cents_cols)
        .withColumns(base_blocks)
        .withColumns(lagged_blocks)
        .withColumns(stat_cols)
    )
    return features.drop(*cents_cols, *base_blocks, *lagged_blocks)


def rolling_mean(
    panel: DataFrame, sizes: Sequence[int] = WINDOWS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``roll_mean_<n>d``, the mean units over the previous ``n`` rows."""
    return rolling_features(panel, unit_windows(sizes, ["mean"]), keys)


def rolling_std(
    panel: DataFrame, sizes: Sequence[int] = WINDOWS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``roll_std_<n>d``, the sample standard deviation of units over the previous ``n`` rows."""
    return rolling_features(panel, unit_windows(sizes, ["std"]), keys)


def rolling_max(
    panel: DataFrame, sizes: Sequence[int] = WINDOWS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``roll_max_<n>d``, the maximum units over the previous ``n`` rows."""
    return rolling_features(panel, unit_windows(sizes, ["max"]), keys)


def rolling_min(
    panel: DataFrame, sizes: Sequence[int] = WINDOWS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``roll_min_<n>d``, the minimum units over the previous ``n`` rows."""
    return rolling_features(panel, unit_windows(sizes, ["min"]), keys)


def rolling_revenue(
    panel: DataFrame,
    sizes: Sequence[int] = REVENUE_WINDOWS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``roll_revenue_<n>d``, the mean revenue over the previous ``n`` rows."""
    return rolling_features(panel, revenue_windows(sizes), keys)


def moving_average(
    panel: DataFrame, size: int = 7, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``ma_<size>d`` for charts only. It includes the current row, so it would leak the target as a feature."""
    frame = series_window(keys).rowsBetween(1 - size, 0)
    mean = when(F.count("units").over(frame) == size, avg("units").over(frame))
    return panel.withColumn(f"ma_{size}d", mean)


def rolling_stat_from_array(spec: RollingSpec) -> Column:
    """Compute the rolling statistic for a series' next row, where ``spec.value`` is an array of its latest values."""
    _, stat, value, size = spec
    recent = F.slice(value, -size, size)
    if stat in ("max", "min"):
        return array_max(recent) if stat == "max" else array_min(recent)

    def finish(total: Column) -> Column:
        sum_of_squares = aggregate(
            recent, lit(0.0), lambda acc, x: acc + (x - total / size) ** 2
        )
        return total / size if stat == "mean" else sqrt(sum_of_squares / (size - 1))

    return aggregate(recent, lit(0.0), lambda acc, x: acc + x, finish)


def _block_name(value: str, width: int, offset: int) -> str:
    return f"_{value}_block{width}_{offset}"


def _aggregate_block(value: str, width: int, aggs: dict, window: WindowSpec) -> Column:
    """Return a struct of ``aggs`` over the previous ``width`` rows, or null if any value is missing."""
    frame = window.rowsBetween(-width, -1)
    block_stats = struct(
        *[agg_func(value).over(frame).alias(name) for name, agg_func in aggs.items()]
    )
    return when(F.count(value).over(frame) == width, block_stats)


def _merge_block_stats(stat: str, blocks: list[str], width: int) -> Column:
    """Merge the partial aggregates of adjacent equal-width blocks into one statistic."""
    if stat in ("max", "min"):
        extremes = [col(f"{block}.{stat}") for block in blocks]
        if len(blocks) == 1:
            return extremes[0]
        return when(
            all_not_null(*blocks),
            greatest(*extremes) if stat == "max" else least(*extremes),
        )

    size = width * len(blocks)
    sums = [col(f"{block}.sum") for block in blocks]
    mean = sum_columns(sums).cast("double") / size
    if stat == "mean":
        return mean
    # Law of total variance: within-block variance plus the variance of the block means.
    within_var = sum_columns(col(f"{block}.variance") for block in blocks)
    between_var = sum_columns((block_sum / width - mean) ** 2 for block_sum in sums)
    return sqrt(try_divide((within_var + between_var) * width, lit(size - 1)))
