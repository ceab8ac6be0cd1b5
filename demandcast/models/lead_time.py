"""Direct multi-horizon forecasts one to four weeks ahead. Each horizon has its own model, so errors do not compound.

The models are ridge regressions pooled across all series. They are fitted from aggregated moments, so training uses
every historical (origin, target day) pair without materializing or shuffling the pairs.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    inline,
    lit,
    log1p,
    month,
    pmod,
    struct,
    unix_date,
    year,
)
from pyspark.sql.types import ArrayType

from demandcast.functions.columns import sum_columns
from demandcast.functions.dates import holiday_flag, week_of_month
from demandcast.functions.numeric import clip_lower
from demandcast.operators.encoding import build_vocabulary
from demandcast.operators.features import with_department
from demandcast.operators.panel import CUTOFF, SERIES_DAY_KEYS, drop_null_units
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.files import create_local_dataframe
from demandcast.sources.schemas import DOUBLE, INT, STRING, make_schema

ORIGIN = CUTOFF - datetime.timedelta(days=1)
HORIZONS = range(7, 31)

# A series can be forecast from an origin if it has non-null units for this many consecutive days ending there.
ACTIVE_DAYS = 35
_LEVEL_WEEKS = 4
_WEEKS_PER_MONTH = 5

# The first weight is the intercept, which differs by department.
LEAD_TIME_WEIGHTS = make_schema(
    horizon=INT, department=STRING, n_pairs=DOUBLE, weights=ArrayType(DOUBLE)
)


def multi_horizon_forecast(
    panel: DataFrame,
    series_params: DataFrame,
    origin: datetime.date = ORIGIN,
    horizons: range = HORIZONS,
) -> DataFrame:
    """Return ``pred`` and ``actual`` units at each horizon for every series that is active at the origin.

    Forecasts use no data after the origin. With no training pairs, they fall back to the series' recent level.
    """
    sales = drop_null_units(panel).select(*SERIES_DAY_KEYS, "units")
    history = sales.filter(col("ds") <= origin)
    seasonality = seasonal_index(history)
    weights_df = fit_horizons(history, series_params, seasonality, horizons)

    def get_sales_between(start_offset: int, end_offset: int) -> DataFrame:
        return sales.filter(
            col("ds").between(
                *(
                    origin + datetime.timedelta(days)
                    for days in (start_offset, end_offset)
                )
            )
        )

    features_df = (
        _build_forecast_origins(
            get_sales_between(1 - ACTIVE_DAYS, 0), series_params, seasonality, horizons
        )
        .withColumn("horizon", explode(lit(list(horizons))))
        .withColumn("ds", date_add("origin", col("horizon")))
        .select("*", *_calendar_features(seasonality))
    )
    join_condition = (
        features_df.horizon == weights_df.horizon
    ) & features_df.department.eqNullSafe(weights_df.department)
    log_ratio = sum_columns(
        col("weights")[i] * feature for i, feature in enumerate(_input_features())
    )
    pred = clip_lower(expm1(col("log_level") + log_ratio))
    forecasts = (
        features_df.join(weights_df, join_condition)
        .drop(weights_df.horizon)
        .select("series", "horizon", "ds", pred.alias("pred"))
    )
    joined_df = forecasts.join(
        get_sales_between(min(horizons), max(horizons)), list(SERIES_DAY_KEYS), "left"
    )
    return joined_df.select(
        "series", "horizon", "ds", col("units").alias("actual"), "pred"
    )


def seasonal_index(history: DataFrame) -> list[float]:
    """Return the average lift in log sales over the series mean for each week of each month, or 0 if unobserved."""
    weekly_sales = history.groupBy("series", _week_of_year().alias("week")).agg(
        avg(_log_units("units")).alias("sales")
    )
    lift = col("sales") - avg("sales").over(Window.partitionBy("series"))
    lift_by_week = dict(
        weekly_sales.withColumn("lift", lift).groupBy("week").avg("lift").collect()
    )
    return [lift_by_week.get(week, 0.0) for week in range(12 * _WEEKS_PER_MONTH)]


def fit_horizons(
    history: DataFrame,
    series_params: DataFrame,
    seasonality: list[float],
    horizons: range = HORIZONS,
    penalty: float = 10.0,
) -> DataFrame:
    """Fit ``LEAD_TIME_WEIGHTS`` per horizon and department, collecting one small moment matrix for each."""
    training_pairs = (
        _build_forecast_origins(history, series_params, seasonality, horizons)
        .select("*", inline("later"))
        .withColumn("horizon", datediff("ds", "origin"))
    )
    columns = [*_input_features(), col("log_units") - col("log_level")]
    upper_indices = np.triu_indices(len(columns))
    sums = array(*[F.sum(columns[i] * columns[j]) for i, j in zip(*upper_indices)])
    departments = [None, *build_vocabulary(series_params, "department")]
    sums_by_group = {
        row[:2]: row[2]
        for row in training_pairs.groupBy("horizon", "department").agg(sums).collect()
    }

    rows = []
    for horizon in horizons:
        moments = np.zeros((len(departments), len(columns), len(columns)))
        for matrix, department in zip(moments, departments):
            matrix[upper_indices] = matrix.T[upper_indices] = sums_by_group.get(
                (horizon, department), 0
            )
        weights = _fit_ridge(moments, penalty).tolist()
        rows += [
            (horizon, *fit)
            for fit in zip(departments, moments[:, 0, 0].tolist(), weights)
        ]
    return create_local_dataframe(history.sparkSession, rows, LEAD_TIME_WEIGHTS)


def _fit_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Fit shared slopes and regularized per-department intercepts from the moments of (1, features, target)."""
    totals = moments[:, 0]
    regularized_counts = moments[:, 0, 0] + penalty
    centred = moments.sum(axis=0) - (totals.T / regularized_counts) @ totals
    shared_weights = np.linalg.solve(
        centred[:-1, :-1] + penalty * np.eye(len(centred) - 1), centred[:-1, -1]
    )
    weights = np.tile(shared_weights, (len(moments), 1))
    weights[:, 0] += (
        totals[:, -1] - totals[:, :-1] @ shared_weights
    ) / regularized_counts
    return weights


def _build_forecast_origins(
    history: DataFrame,
    series_params: DataFrame,
    seasonality: list[float],
    horizons: range,
) -> DataFrame:
    """Return one row per active series and day, with deseasonalized recent sales and the target days in ``later``."""
    window = Window.partitionBy("series").orderBy("day_number")
    daily_df = with_department(repartition_by_keys(history), series_params).select(
        "*", *_calendar_features(seasonality)
    )
    daily_df = daily_df.withColumns(
        {
            "day_number": unix_date("ds"),
            "net": col("units") / exp("season"),
            "day": struct(
                "ds",
                "season",
                "is_holiday",
                "year",
                _log_units("units").alias("log_units"),
            ),
        }
    )
    lag_cols = [f"net_{lag}" for lag in range(7 * _LEVEL_WEEKS)]
    windowed_df = daily_df.withColumns(
        {
            "span": datediff("ds", F.lag("ds", ACTIVE_DAYS - 1).over(window)),
            "later": collect_list("day").over(
                window.rangeBetween(min(horizons), max(horizons))
            ),
            **{
                name: F.lag("net", lag).over(window)
                for lag, name in enumerate(lag_cols)
            },
        }
    )

    def log_mean(names: list[str]) -> Column:
        return _log_units(expr(" + ".join(names)) / len(names))

    return windowed_df.filter(col("span") == ACTIVE_DAYS - 1).select(
        "series",
        "department",
        col("ds").alias("origin"),
        col("year").alias("origin_year"),
        log_mean(lag_cols).alias("log_level"),
        log_mean(lag_cols[:7]).alias("log_last_week"),
        array(*[log_mean(lag_cols[lag::7]) for lag in range(7)]).alias("log_weekdays"),
        "later",
    )


def _calendar_features(seasonality: list[float]) -> list[Column]:
    lift = lit(seasonality)[_week_of_year()]
    return [
        lift.alias("season"),
        holiday_flag().alias("is_holiday"),
        year("ds").alias("year"),
    ]


def _input_features() -> list[Column]:
    """Return the features for target day ``ds`` as of the origin. Sales are relative to the trailing four-week level."""
    level = col("log_level")
    return [
        lit(1.0),
        col("season"),
        col("is_holiday").cast("double"),
        # The seasonal index absorbs the annual trend, so it drops by a year's growth at the year boundary.
        (col("year") - col("origin_year")).cast("double"),
        level,
        col("log_last_week") - level,
        col("log_weekdays")[pmod(-col("horizon"), lit(7))] - level,
    ]


def _week_of_year() -> Column:
    return (month("ds") - 1) * _WEEKS_PER_MONTH + week_of_month() - 1


def _log_units(units: Column | str) -> Column:
    return log1p(clip_lower(units))
