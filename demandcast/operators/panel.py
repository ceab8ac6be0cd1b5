"""Build and filter panels: tables with at most one row per series and date ``ds``.

However many rows a feed has for a series, its panel has at most one per day. This bound lets other operators
safely put a series' history in a single window partition or array.
"""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from demandcast.functions.columns import all_not_null, any_of
from demandcast.operators.partitioning import repartition_by_keys

SERIES_KEYS = ("series",)
SERIES_DAY_KEYS = ("series", "ds")

# Dates before the cutoff form the training set; dates on or after it form the test set.
CUTOFF = datetime.date(2024, 1, 1)

# Friday to Sunday of the Black Friday weekends in the sales history.
BLACK_FRIDAY_WEEKENDS = (
    (datetime.date(2022, 11, 25), datetime.date(2022, 11, 27)),
    (datetime.date(2023, 11, 24), datetime.date(2023, 11, 26)),
)

# Fill values for missing days. The price stays null.
ZERO_SALES_FILL = {"units": 0, "revenue": 0}

Day = datetime.date | Column


def series_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("ds")


def calendar_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a per-series window ordered by epoch day, so that ``rangeBetween`` counts calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("ds"))


def deduplicate(df: DataFrame, keys: Sequence[str] = SERIES_DAY_KEYS) -> DataFrame:
    """Keep one row per key, assuming that rows with the same ``keys`` are exact duplicates.

    Duplicates are dropped map-side before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return df.dropDuplicates(list(keys))


def drop_null_units(df: DataFrame) -> DataFrame:
    """Drop rows where ``units`` is null."""
    return df.filter(col("units").isNotNull())


def filter_series(
    df: DataFrame, value: str | None = None, key: str = "series"
) -> DataFrame:
    """Return the rows where ``key`` equals ``value``, or all rows if ``value`` is None."""
    return df if value is None else df.filter(col(key) == value)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any ``subset`` column. Checks all columns by default."""
    return df.filter(all_not_null(*(subset or df.columns)))


def temporal_split(
    df: DataFrame, cutoff: datetime.date = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and the rest. Compute window features first, as they span the cutoff."""
    return df.filter(col("ds") < cutoff), df.filter(col("ds") >= cutoff)


def split_label(cutoff: datetime.date = CUTOFF) -> Column:
    """Return 'train' for dates before the cutoff, otherwise 'test'."""
    return when(col("ds") < cutoff, "train").otherwise("test")


def event_slice(
    df: DataFrame,
    month: int = 11,
    date_ranges: Sequence[tuple[datetime.date, datetime.date]] = BLACK_FRIDAY_WEEKENDS,
) -> DataFrame:
    """Filter to one month of every year, adding ``year`` and an ``in_event`` flag for days in ``date_ranges``."""
    in_event = any_of(col("ds").between(start, end) for start, end in date_ranges)
    return df.filter(F.month("ds") == month).withColumns(
        {"year": year("ds"), "in_event": in_event}
    )


def union_panels(*panels: DataFrame) -> DataFrame:
    """Union panels by column name, filling missing columns with null."""
    return reduce(
        lambda acc, panel: acc.unionByName(panel, allowMissingColumns=True), panels
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast ``revenue`` to double for display. It is stored and summed as a decimal."""
    return df.withColumn("revenue", col("revenue").cast("double"))


def column_bounds(df: DataFrame, column: str = "ds") -> tuple[Column, Column]:
    """Return the column's min and max as scalar subqueries, which Spark evaluates in a single scan."""
    return df.select(F.min(column)).scalar(), df.select(F.max(column)).scalar()


def within_bounds_of(df: DataFrame, column: str = "ds") -> Column:
    """Check whether the column is within its ``column_bounds`` in ``df``. This filter enables Parquet data skipping."""
    return col(column).between(*column_bounds(df, column))


def calendar_spine(
    panel: DataFrame,
    start: Day | None,
    end: Day,
    fill_values: Mapping[str, float],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Densify the panel to one row per day from ``start`` to ``end``, so that a row lag equals a day lag.

    If ``start`` is None, each series begins on its own first day. Added rows have ``is_filled`` true, the
    ``fill_values`` and null elsewhere. Each row generates the missing days that follow it, so no calendar
    join is needed and the result is already partitioned for the window features.
    """
    window, ds = series_window(keys), col("ds")
    first_day = ds
    if start is not None:
        first_day = when(lag(ds).over(window).isNull(), start).otherwise(
            greatest(ds, lit(start))
        )
    last_day = least(date_sub(lead(ds).over(window), 1), lit(end))
    spine = (
        repartition_by_keys(panel, keys)
        .withColumns({"_first": first_day, "_last": last_day})
        .filter(col("_first") <= col("_last"))
        .withColumn("_offset", explode(sequence(lit(0), datediff("_last", "_first"))))
        .withColumn("_day", date_add("_first", col("_offset")))
    )
    is_filled = col("_day") != ds
    value_cols = [
        when(is_filled, fill_values.get(name)).otherwise(col(name)).alias(name)
        for name in panel.columns
        if name not in (*keys, "ds")
    ]
    return spine.select(
        col("_day").alias("ds"), *keys, *value_cols, is_filled.alias("is_filled")
    )


def with_next_day(
    panel: DataFrame, null_cols: Sequence[str] = (), keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Append a row, flagged ``is_next``, for the day after each series' last date.

    The new row is null in ``null_cols`` and copies the remaining columns from the last row.
    """
    is_last = lead("ds").over(series_window(keys)).isNull()
    is_next = col("is_next")
    flagged = panel.withColumn(
        "is_next", when(is_last, lit([False, True])).otherwise(lit([False]))
    )
    return flagged.withColumn("is_next", explode("is_next")).withColumns(
        {
            "ds": date_add("ds", is_next.cast("int")),
            **{name: when(~is_next, col(name)) for name in null_cols},
        }
    )


def pack_histories(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Collect each series into one row with date-ordered arrays of non-null ``units`` and their epoch ``days``."""
    record = struct(unix_date("ds").alias("days"), "units")
    histories = (
        drop_null_units(panel)
        .groupBy(*keys)
        .agg(sort_array(collect_list(record)).alias("_history"))
    )
    return histories.select(*keys, "_history.days", "_history.units")
