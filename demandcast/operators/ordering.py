"""Global ordering without a global window: sorting, row numbers, running sums, top-k and exact quantiles.

An unpartitioned window moves the whole table through one task. These operators range-partition the rows
instead, and only exchange the size of each partition.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from demandcast.functions.columns import ColumnOrName, any_of
from demandcast.operators.panel import SERIES_KEYS, deduplicate
from demandcast.sources.workspace import materialize

DATE_ORDER = ("ds", "series")

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def sort_panel(df: DataFrame, by: Sequence[ColumnOrName] = DATE_ORDER) -> DataFrame:
    """Sort rows across partitions, so that output files are in sort order when listed by name."""
    return df.repartitionByRange(*by).sortWithinPartitions(*by)


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows with a leading 1-based rank column. Each task keeps only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def preview(df: DataFrame, n: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the first ``n`` distinct rows by date and series, numbered in ``row_no``."""
    # These rows all fall on the first n dates, so only those dates need to be shuffled for deduplication.
    nth_date = (
        df.select("ds").distinct().orderBy("ds").limit(n).select(F.max("ds")).scalar()
    )
    order_by = ["ds", *keys]
    return top_k(
        deduplicate(df.filter(col("ds") <= nth_date), order_by), order_by, n, "row_no"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number. ``order_by`` must not produce ties."""
    local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    # Range boundaries are randomly sampled, so materialize: counting and numbering must see the same partitions.
    partitioned = materialize(
        sort_panel(df, order_by).withColumns(
            {"_range": spark_partition_id(), "_place": local_index}
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(output_col, partition_offset + col("_place")).drop(
        "_range", "_place"
    )


class GroupWindows:
    """Window aggregates for groups known to be small. Methods take ``self.rows``, optionally with added columns."""

    def __init__(self, df: DataFrame, keys: Sequence[str], value: str) -> None:
        self.rows = df
        self._group = Window.partitionBy(*keys)
        self._value = value

    def with_totals(
        self, df: DataFrame, agg_func: Callable[[ColumnOrName], Column], **exprs: Column
    ) -> DataFrame:
        """Add each expression's aggregate over the row's group. ``agg_func`` must be ``sum``, ``min`` or ``max``."""
        return df.withColumns(
            {name: agg_func(expr).over(self._group) for name, expr in exprs.items()}
        )

    def with_running_sum(
        self, df: DataFrame, weight_col: str, output_col: str
    ) -> DataFrame:
        """Add the per-group running sum of one of the original columns, ordered by value and including ties."""
        return df.withColumn(
            output_col, F.sum(weight_col).over(self._group.orderBy(self._value))
        )


class RangePartitionedWindows:
    """Equivalent of ``GroupWindows`` for groups too large for a single task.

    Rows are range-partitioned by group and value, then materialized. Each partition is aggregated separately, and
    only the partial aggregates, one per group and partition, go through a group-wide window.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], value: str) -> None:
        self._keys, self._value = list(keys), value
        self.rows = materialize(
            df.repartitionByRange(*keys, value).withColumn(
                "_range", spark_partition_id()
            )
        )

    def with_totals(
        self, df: DataFrame, agg_func: Callable[[ColumnOrName], Column], **exprs: Column
    ) -> DataFrame:
        partial = df.groupBy(*self._keys, "_range").agg(
            *[agg_func(expr).alias(name) for name, expr in exprs.items()]
        )
        group_window = Window.partitionBy(*self._keys)
        return self._joined(
            df, partial, {name: agg_func(name).over(group_window) for name in exprs}
        )

    def with_running_sum(
        self, df: DataFrame, weight_col: str, output_col: str
    ) -> DataFrame:
        sizes = self.rows.groupBy(*self._keys, "_range").agg(
            F.sum(weight_col).alias("_size")
        )
        offset = F.sum("_size").over(
            Window.partitionBy(*self._keys).orderBy("_range")
        ) - col("_size")
        local_sum = F.sum(weight_col).over(
            Window.partitionBy(*self._keys, "_range").orderBy(self._value)
        )
        return self._joined(df, sizes, {output_col: offset}).withColumn(
            output_col, col(output_col) + local_sum
        )

    def _joined(
        self, df: DataFrame, summaries: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        # Null struct fields compare equal, so a struct key makes the join null-safe.
        join_key = struct(*self._keys, "_range").alias("_cell")
        lookup = summaries.select(
            join_key, *[column.alias(name) for name, column in columns.items()]
        )
        return df.select("*", join_key).join(lookup, "_cell").drop("_cell")


def exact_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column per named quantile.

    Spark's ``percentile`` collects all distinct values of a group in one task. This range-partitions the value
    counts instead, and sorts only the few partitions that contain a quantile position.
    """
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(group, value)
        .agg(count("*").alias("_count"))
    )
    partitioned = materialize(
        counts.repartitionByRange(group, value).withColumn(
            "_range", spark_partition_id()
        )
    )

    positions = {
        name: probability * (col("_n") - 1) for name, probability in quantiles.items()
    }
    group_window = Window.partitionBy(group)
    range_stats = partitioned.groupBy(group, "_range").agg(
        F.sum("_count").alias("_size")
    )
    range_stats = range_stats.withColumns(
        {
            "_n": F.sum("_size").over(group_window),
            "_offset": F.sum("_size").over(group_window.orderBy("_range"))
            - col("_size"),
        }
    )
    covers_position = [
        _range_covers_position(pos, col("_offset"), col("_size"))
        for pos in positions.values()
    ]
    candidates = partitioned.join(
        range_stats.filter(any_of(covers_position)), [group, "_range"]
    )

    running_count = F.sum("_count").over(
        Window.partitionBy(group, "_range").orderBy(value)
    )
    indexed = candidates.withColumn(
        "_start", col("_offset") + running_count - col("_count")
    )

    def interpolate(position: Column) -> Column:
        neighbour = when(
            _range_covers_position(position, col("_start"), col("_count")), col(value)
        )
        return F.min(neighbour) + (F.max(neighbour) - F.min(neighbour)) * F.max(
            position % 1
        )

    return indexed.groupBy(group).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def _range_covers_position(position: Column, start: Column, size: Column) -> Column:
    """Check whether ``[start, start + size)`` contains the floor or ceiling of ``position``."""
    return (start <= ceil(position)) & (floor(position) < start + size)
