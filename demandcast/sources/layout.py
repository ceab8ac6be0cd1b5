"""Partition a panel by month and series bucket to enable partition pruning by date range or series.

Directories use Hive-style names such as ``ds_month=2024-01-01/series_bucket=3``, which most tools read as partition
columns. The bucket is the CRC-32 of the UTF-8 series name modulo the bucket count, so other tools can compute it too.
"""

import datetime
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    format_string,
    greatest,
    lit,
    octet_length,
    raise_error,
)

from demandcast.functions.columns import ColumnOrName, any_of, as_column
from demandcast.functions.dates import month_start
from demandcast.sources.schemas import DATE, INT, make_schema

PARTITION_SCHEMA = make_schema(ds_month=DATE, series_bucket=INT)
MONTH, BUCKET = PARTITION_SCHEMA.names

# With two years of history, this yields Parquet feature files of about 60 MB.
ROWS_PER_BUCKET = 16_000_000
MIN_BUCKETS = 8

# Each task sorts its rows by month before writing. This many feature rows take about 250 MB.
ROWS_PER_TASK = 500_000

MAX_BROADCAST_BYTES = 32 << 20
# Estimated broadcast size of one (series, start date) row, excluding the series name.
_BYTES_PER_START = 64


def series_bucket(n_buckets: int, series: ColumnOrName = "series") -> Column:
    """Return the zero-based hash bucket of a series."""
    return (
        crc32(coalesce(as_column(series).cast("string"), lit(""))) % n_buckets
    ).cast("int")


@dataclass(frozen=True)
class Layout:
    """Table layout with one partition per month and series bucket, each sorted by series and date."""

    buckets: int

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError("a layout needs at least one bucket")

    @classmethod
    def for_rows(cls, n_rows: int, current: "Layout | None" = None) -> "Layout":
        """Choose a layout that keeps partition sizes roughly constant regardless of the number of series.

        Reuse ``current`` until it is off by a factor of two, so a growing table is only rebucketed when it doubles.
        """
        n_buckets = max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET))
        return (
            current
            if current and n_buckets / 2 < current.buckets < n_buckets * 2
            else cls(n_buckets)
        )

    def deal(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Add ``BUCKET`` and repartition by it, so windows over bucket and series need no further shuffle.

        If ``n_rows`` is too large for one task per bucket, range-partition by bucket and series. Each partition
        directory then has one file per range, and file name order matches series order.
        """
        bucketed_df = df.withColumn(BUCKET, series_bucket(self.buckets))
        n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
        if n_tasks <= self.buckets:
            return bucketed_df.repartitionById(self.buckets, col(BUCKET))
        return bucketed_df.repartitionByRange(n_tasks, BUCKET, "series")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the ``PARTITION_SCHEMA`` columns, rebalance by them unless already bucketed, and sort within partitions.

        Adaptive query execution splits skewed partitions across multiple tasks.
        """
        partitioned_df = df.withColumn(MONTH, _partition_month())
        if BUCKET not in df.columns:
            partitioned_df = partitioned_df.withColumn(
                BUCKET, series_bucket(self.buckets)
            ).hint("rebalance", MONTH, BUCKET)
        return partitioned_df.sortWithinPartitions(MONTH, BUCKET, "series", "ds")

    def folder(self) -> Column:
        """Return each row's partition path relative to the table root."""
        return format_string(
            f"{MONTH}=%s/{BUCKET}=%d",
            _partition_month().cast("string"),
            series_bucket(self.buckets),
        )


@dataclass(frozen=True)
class SeriesStartDates:
    """Filter for any number of series, each with its own start date.

    ``starts`` has the columns ``series`` and ``since``; a null ``since`` selects the full history. It is evaluated
    more than once, so materialize it first.
    """

    starts: DataFrame

    def of(self, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Return the rows of the listed series on or after their start dates.

        With a layout, each bucket is scanned only from its earliest required month. If the start dates are small
        enough to broadcast, based on a size estimate, unmatched rows are dropped before any shuffle.
        """
        since = greatest("since", lit(datetime.date.min.isoformat()).cast(DATE))
        starts_df = self.starts.select(
            col("series").alias("_series"), since.alias("_since")
        )
        by_bucket = starts_df.groupBy(
            series_bucket(layout.buckets if layout else 1, "_series").alias("bucket")
        )
        size_bytes = F.sum(coalesce(octet_length("_series"), lit(0)) + _BYTES_PER_START)
        bucket_stats = by_bucket.agg(
            month_start(F.min("_since")).cast("string").alias("month"),
            size_bytes.alias("size"),
        ).collect()
        if layout:
            buckets_by_start_month = defaultdict(list)
            for stats in bucket_stats:
                buckets_by_start_month[stats.month].append(stats.bucket)
            predicates = [
                (col(MONTH) >= month) & col(BUCKET).isin(buckets)
                for month, buckets in buckets_by_start_month.items()
            ]
            df = df.filter(any_of(predicates))
        if sum(stats.size for stats in bucket_stats) <= MAX_BROADCAST_BYTES:
            starts_df = broadcast(starts_df)
        return df.join(
            starts_df,
            (col("series") == col("_series")) & (col("ds") >= col("_since")),
            "left_semi",
        )


@dataclass(frozen=True)
class PanelFilter:
    """Filter a panel by the date range ``[since, before)`` and by ``series``. Unset fields match all rows.

    ``series`` is a short list of names, a DataFrame of any size with a ``series`` column, or ``SeriesStartDates``.
    """

    since: datetime.date | None = None
    before: datetime.date | None = None
    series: Sequence[str] | DataFrame | SeriesStartDates | None = None

    def of(self, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Return the matching rows. With a layout, prune partitions using the ``PARTITION_SCHEMA`` columns."""
        if layout:
            df = df.filter(self._folders(layout))
        if self.since:
            df = df.filter(col("ds") >= self.since)
        if self.before:
            df = df.filter(col("ds") < self.before)
        if isinstance(self.series, DataFrame):
            return SeriesStartDates(
                self.series.select("series", lit(None).cast(DATE).alias("since"))
            ).of(df, layout)
        if isinstance(self.series, SeriesStartDates):
            return self.series.of(df, layout)
        return (
            df if self.series is None else df.filter(col("series").isin(*self.series))
        )

    def _folders(self, layout: Layout) -> Column:
        predicate = lit(True)
        if self.since:
            predicate &= col(MONTH) >= self.since.replace(day=1)
        if self.before:
            predicate &= col(MONTH) < self.before
        if isinstance(self.series, Sequence):
            predicate &= col(BUCKET).isin(
                *[series_bucket(layout.buckets, lit(name)) for name in self.series]
            )
        return predicate


NO_FILTER = PanelFilter()


def _partition_month() -> Column:
    return month_start(
        coalesce("ds", raise_error("a row without a date has no month to be stored in"))
    )
