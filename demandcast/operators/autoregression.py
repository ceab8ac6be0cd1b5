"""Per-series partial autocorrelation and recursive autoregressive forecasts.

Each series' units are collected into one array, skipping missing days, and the recursions run as higher-order array
functions on that row. Each operator therefore takes a single pass, regardless of the lag count or forecast horizon.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    avg,
    col,
    collect_list,
    count,
    date_add,
    desc,
    lit,
    pandas_udf,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from demandcast.functions.columns import evaluate_once
from demandcast.functions.numeric import clip_lower
from demandcast.functions.statistics import is_non_constant
from demandcast.operators.panel import SERIES_KEYS, drop_null_units
from demandcast.operators.partitioning import repartition_by_keys

MIN_DAYS = 36

# Two-sided 95% quantile of the normal distribution.
_Z_95 = 1.96


def pacf(
    panel: DataFrame, nlags: int = 35, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute partial autocorrelation (Yule-Walker) at lags 0 to ``nlags``, with its 95% significance ``band``.

    Constant series and those with at most ``nlags`` values are omitted.
    """
    fitted_df = _fit_yule_walker(panel, nlags, nlags + 1, keys)
    pacf_df = fitted_df.select(
        *keys,
        posexplode(array_prepend("fit.partials", 1.0)).alias("lag", "pacf"),
        (_Z_95 / sqrt("n")).alias("band"),
    )
    return pacf_df.withColumn(
        "significant", (col("lag") > 0) & (F.abs("pacf") > col("band"))
    )


def autoregressive_forecast(
    panel: DataFrame,
    order: int = 7,
    days: int = 30,
    min_days: int = MIN_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Forecast each non-constant series of at least ``min_days`` values recursively with an AR(``order``) model."""
    fitted_df = _fit_yule_walker(panel, order, max(min_days, order + 1), keys)
    initial_lags = reverse(F.slice("centred", -order, order))
    preds = _forecast_recursively(
        initial_lags, order, days, lambda lags: _dot(col("fit.weights"), lags)
    )
    return _explode_forecast_horizons(
        fitted_df, transform(preds, lambda x: clip_lower(x + col("mean"))), keys
    )


def recursive_baseline_forecast(
    panel: DataFrame,
    window_size: int = 7,
    days: int = 30,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Forecast each series with the moving average of its last ``window_size`` values, including earlier forecasts."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("ds")))
    units_newest_first = sort_array(collect_list(struct("ds", "units")), asc=False)[
        "units"
    ]
    latest_df = (
        drop_null_units(panel)
        .withColumn("_recency", recency_rank)
        .where(col("_recency") <= window_size)
        .groupBy(*keys)
        .agg(
            F.max("ds").alias("last_ds"),
            units_newest_first.cast("array<double>").alias("latest"),
        )
        .where(size("latest") == window_size)
    )
    preds = _forecast_recursively(
        col("latest"),
        window_size,
        days,
        lambda lags: clip_lower(_sum(lags) / window_size),
    )
    return _explode_forecast_horizons(latest_df, preds, keys)


def _fit_yule_walker(
    panel: DataFrame, order: int, min_days: int, keys: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``mean``, ``last_ds``, the ``centred`` values and the autoregressive ``fit`` for each series."""
    history_df = (
        repartition_by_keys(drop_null_units(panel), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg("units").alias("mean"),
            F.max("ds").alias("last_ds"),
            is_non_constant("units").alias("varies"),
            sort_array(collect_list(struct("ds", "units")))["units"].alias("values"),
        )
        .where(col("varies") & (col("n") >= min_days))
    )

    # This is the only O(lags * days) step. Use a pandas UDF, as array functions are ten times slower here.
    @pandas_udf("array<double>")
    def autocovariances(centred: pd.Series) -> pd.Series:
        return centred.map(lambda x: np.correlate(np.pad(x, (0, order)), x) / len(x))

    return (
        history_df.withColumn(
            "centred", transform("values", lambda value: value - col("mean"))
        )
        .withColumn("covariances", evaluate_once(autocovariances("centred")))
        .withColumn("fit", evaluate_once(_durbin_levinson(col("covariances"), order)))
    )


def _durbin_levinson(covariances: Column, order: int) -> Column:
    """Solve the Yule-Walker equations order by order (Durbin 1960, "The fitting of time-series models").

    Returns a struct of ``weights``, the coefficients for lags 1 to ``order``, and ``partials``, the partial
    autocorrelations (the last coefficient at each order).
    """

    def fit_next_order(fit: Column, k: Column) -> Column:
        explained_cov = _dot(fit["weights"], reverse(F.slice(covariances, 2, k - 1)))
        partial_corr = (covariances[k] - explained_cov) / fit["error"]
        return transform(
            array(partial_corr),
            lambda reflection_coef: update_fit(fit, reflection_coef),
        )[0]

    def update_fit(fit: Column, reflection_coef: Column) -> Column:
        updated_weights = zip_with(
            fit["weights"],
            reverse(fit["weights"]),
            lambda a, b: a - reflection_coef * b,
        )
        return struct(
            array_append(updated_weights, reflection_coef).alias("weights"),
            array_append(fit["partials"], reflection_coef).alias("partials"),
            (fit["error"] * (1 - reflection_coef * reflection_coef)).alias("error"),
        )

    empty_array = array().cast("array<double>")
    initial_fit = struct(
        empty_array.alias("weights"),
        empty_array.alias("partials"),
        covariances[0].alias("error"),
    )
    return aggregate(sequence(lit(1), lit(order)), initial_fit, fit_next_order)


def _forecast_recursively(
    initial_lags: Column, n_lags: int, days: int, predict: Callable[[Column], Column]
) -> Column:
    """Forecast the next ``days`` values in date order.

    ``initial_lags`` and the array passed to ``predict`` are ordered newest first.
    """

    def prepend_forecast(acc: Column, _: Column) -> Column:
        return array_prepend(acc, predict(F.slice(acc, 1, n_lags)))

    return reverse(
        F.slice(
            aggregate(sequence(lit(1), lit(days)), initial_lags, prepend_forecast),
            1,
            days,
        )
    )


def _explode_forecast_horizons(
    df: DataFrame, preds: Column, keys: Sequence[str]
) -> DataFrame:
    exploded_df = df.select(
        *keys, "last_ds", posexplode(preds).alias("_step", "forecast")
    )
    horizon = col("_step") + 1
    return exploded_df.select(
        *keys,
        horizon.alias("horizon"),
        date_add("last_ds", horizon).alias("ds"),
        "forecast",
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _sum(zip_with(left, right, lambda a, b: a * b))
