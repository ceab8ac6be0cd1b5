"""Multiplicative demand planning model: series level x growth x month, weekday and event factors."""

import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    inline,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    weekday,
)

from demandcast.functions import dates
from demandcast.functions.columns import all_not_null
from demandcast.functions.metrics import error_band, error_pct
from demandcast.functions.numeric import clip_lower, finite_or_null, round_even
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.files import create_local_dataframe
from demandcast.sources.schemas import DOUBLE, STRING, make_schema
from demandcast.sources.workspace import materialize

# The planning period. Growth is measured from its first day.
PLAN_START = datetime.date(2022, 1, 1)
PLAN_END = datetime.date(2024, 3, 31)

_MONTHS, _WEEKDAYS, _WEEKS_OF_MONTH = 12, 7, 5


class CalendarFactors(NamedTuple):
    """Manually maintained ``factor`` lookup tables, each with one row per key."""

    by_month: DataFrame
    by_weekday: DataFrame
    by_event: DataFrame


def apply_calendar_factors(df: DataFrame, factors: CalendarFactors) -> DataFrame:
    """Add ``week_of_month`` and the month, weekday and event factors for ``ds``. The event factor defaults to 1."""
    is_valid_month = col("month_no").between(1, _MONTHS)
    # Out-of-range keys match no date. Dropping them caps the broadcast tables at 12, 7 and 60 rows.
    months = factors.by_month.filter(is_valid_month).selectExpr(
        "month_no AS _month", "factor AS month_factor"
    )
    weekdays = factors.by_weekday.filter(
        col("dow").between(0, _WEEKDAYS - 1)
    ).selectExpr("dow AS _dow", "factor AS weekday_factor")
    events = factors.by_event.filter(
        is_valid_month & col("week_of_month").between(1, _WEEKS_OF_MONTH)
    ).selectExpr("month_no AS _month", "week_of_month", "factor AS event_factor")
    return (
        df.withColumns(
            {
                "_month": month("ds"),
                "_dow": weekday("ds"),
                "week_of_month": dates.week_of_month(),
            }
        )
        .join(broadcast(months), "_month", "left")
        .join(broadcast(weekdays), "_dow", "left")
        .join(broadcast(events), ["_month", "week_of_month"], "left")
        .withColumn("event_factor", coalesce("event_factor", lit(1.0)))
        .select(
            *df.columns,
            "week_of_month",
            "month_factor",
            "weekday_factor",
            "event_factor",
        )
    )


def remove_calendar_effects(panel: DataFrame, factors: CalendarFactors) -> DataFrame:
    """Add the calendar factors and ``adjusted_units``: units divided by the product of those factors."""
    effect = finite_or_null(
        col("month_factor") * col("weekday_factor") * col("event_factor")
    )
    return apply_calendar_factors(panel, factors).withColumn(
        "adjusted_units", try_divide("units", effect)
    )


def baseline_demand(
    series_params: DataFrame,
    factors: CalendarFactors,
    start: datetime.date = PLAN_START,
    end: datetime.date = PLAN_END,
) -> DataFrame:
    """Compute ``planned_units`` and ``planned_revenue`` for every series and day in the period."""
    spine = repartition_by_keys(series_params).withColumn(
        "ds", explode(sequence(lit(start), lit(end)))
    )
    planned = apply_calendar_factors(spine, factors).withColumn(
        "planned_units", _planned_units(start)
    )
    revenue = round_even(col("planned_units") * finite_or_null("price"), 2)
    return planned.select(
        "series", "ds", "planned_units", revenue.alias("planned_revenue")
    )


def plan_vs_actual(
    panel: DataFrame,
    series_params: DataFrame,
    factors: CalendarFactors,
    start: datetime.date = PLAN_START,
) -> DataFrame:
    """Total actual and planned units per series and month over days that have both, adding the error and its band."""
    monthly_totals = (
        apply_calendar_factors(panel.join(series_params, "series"), factors)
        .withColumn("planned_units", _planned_units(start))
        .filter(all_not_null("units", "planned_units"))
        .groupBy("series", dates.month_start().alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            F.sum("units").alias("actual_total"),
            F.sum("planned_units").alias("plan_total"),
        )
    )
    return monthly_totals.withColumn(
        "error_pct", error_pct("actual_total", "plan_total")
    ).withColumn("band", error_band())


def fit_calendar_factors(panel: DataFrame, n_sweeps: int = 10) -> DataFrame:
    """Estimate units as series level x month x weekday by iterative proportional fitting.

    Returns ``kind``, ``name`` and ``estimate``, with each set of multipliers normalized to a mean of 1. Days with
    negative units (net returns) are excluded. The panel is scanned once and reduced to one row per series; each
    sweep aggregates those rows and collects one value per month and weekday. The series levels stay distributed.
    """
    if n_sweeps < 1:
        raise ValueError("fitting takes at least one sweep")
    cell_idx = (month("ds") - 1) * _WEEKDAYS + weekday("ds")
    profiles = materialize(
        panel.filter(col("units") >= 0)
        .groupBy("series", cell_idx.alias("cell"))
        .agg(count("*").alias("days"), F.sum(col("units").cast("double")).alias("sold"))
        .groupBy("series")
        .agg(
            F.sum("sold").alias("total"),
            collect_list(struct("cell", "days", "sold")).alias("cells"),
        )
    )
    units_sold, observed = _calendar_grid(profiles, col("sold"))

    month_factors = np.ones(_MONTHS)
    weekday_factors = np.ones(_WEEKDAYS)
    for _ in range(n_sweeps):
        levels = profiles.withColumn(
            "level", _series_level(np.outer(month_factors, weekday_factors))
        )
        exposure, _ = _calendar_grid(levels, col("level") * col("days"))
        month_factors = _safe_divide(units_sold.sum(axis=1), exposure @ weekday_factors)
        weekday_factors = _safe_divide(units_sold.sum(axis=0), month_factors @ exposure)

    factor_rows, scale = [], 1.0
    for kind, values, mask, offset in (
        ("month", month_factors, observed.any(1), 1),
        ("weekday", weekday_factors, observed.any(0), 0),
    ):
        mean = float(values[mask].mean()) if values[mask].any() else 1.0
        factor_rows += [
            (kind, str(i + offset), float(values[i] / mean))
            for i in np.flatnonzero(mask)
        ]
        scale *= mean
    factors = create_local_dataframe(
        panel.sparkSession,
        factor_rows,
        make_schema(kind=STRING, name=STRING, estimate=DOUBLE),
    )
    return factors.union(levels.select(lit("series"), "series", col("level") * scale))


def _planned_units(start: datetime.date) -> Column:
    """Compute a day's planned units as an integer of at least 1, or null if any input is missing."""
    seasonal = (
        col("base") * col("month_factor") * col("weekday_factor") * col("event_factor")
    )
    growth = 1 + col("trend") * datediff("ds", lit(start))
    return clip_lower(finite_or_null(seasonal * growth), 1).try_cast("long")


def _series_level(multipliers: np.ndarray) -> Column:
    """Compute a series' level: total units divided by its day count weighted by the month x weekday multipliers."""
    weights = expr(
        f"array({', '.join(f'{value!r}D' for value in multipliers.ravel().tolist())})"
    )
    weighted_days = aggregate(
        "cells", lit(0.0), lambda acc, c: acc + c["days"] * weights[c["cell"]]
    )
    return coalesce(try_divide("total", weighted_days), lit(0.0))


def _calendar_grid(profiles: DataFrame, value: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return a month x weekday grid of ``value`` summed over all series, and a mask of the observed cells."""
    sums = np.zeros((_MONTHS, _WEEKDAYS))
    observed = np.zeros((_MONTHS, _WEEKDAYS), dtype=bool)
    for cell_idx, cell_sum in (
        profiles.select("*", inline("cells"))
        .groupBy("cell")
        .agg(F.sum(value))
        .collect()
    ):
        sums.flat[cell_idx], observed.flat[cell_idx] = cell_sum, True
    return sums, observed


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
