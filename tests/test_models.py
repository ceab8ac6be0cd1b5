"""Tests for trained models on holdout data. Ensembles are kept small so that the tests run in seconds."""

import datetime
import json
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from demandcast.functions import metrics
from demandcast.jobs.features import read_features
from demandcast.models import lead_time, per_series
from demandcast.operators.features import (
    build_features,
    filter_complete_rows,
)
from demandcast.operators.panel import temporal_split
from demandcast.plans import forecasting
from demandcast.plans.inputs import load_sales_panel, materialize_features
from demandcast.sources import schemas
from demandcast.sources.catalog import load
from tests import awkward_shop
from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    make_df,
    make_sales_df,
    make_sales_rows,
    collect_tuples,
)

FIRST_DAY = datetime.date(2023, 6, 1)
LAST_DAY = datetime.date(2024, 2, 29)
SERIES_LEVELS = {"small": 60, "medium": 90, "large": 140}
WEEKDAY_FACTORS = (0.5, 0.6, 0.8, 1.0, 1.2, 1.6, 1.3)


def make_seasonal_sales() -> list[tuple]:
    """Generate three series with the same weekly seasonality, one too short to model and one with null units."""
    rng = random.Random(5)
    days = [day(t, FIRST_DAY) for t in range((LAST_DAY - FIRST_DAY).days + 1)]
    units = {
        name: [
            int(SERIES_LEVELS[name] * WEEKDAY_FACTORS[ds.weekday()]) + rng.randint(0, 2)
            for ds in days
        ]
        for name in SERIES_LEVELS
    }
    return make_sales_rows(
        {**units, "short": [3] * 20, "unknown": [None] * 60}, FIRST_DAY
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    series_params = [
        ("small", "a.b", 1, 1.0, 1.0, 0.0),
        ("large", "cat_c", 1, 1.0, 1.0, 0.0),
    ]
    tables = {"daily_sales": make_seasonal_sales() * 2, "series_params": series_params}
    return awkward_shop.write(tmp_path_factory.mktemp("seasonal"), tables)


@pytest.fixture(scope="module")
def table(spark, shop, tmp_path_factory):
    return materialize_features(spark, shop, str(tmp_path_factory.mktemp("features")))


def compute_mae(df, pred_col, actual_col="actual") -> float:
    return df.agg(metrics.mae(actual_col, pred_col)).first()[0]


def compute_baseline_mae(table) -> float:
    return compute_mae(
        temporal_split(filter_complete_rows(*table))[1], "roll_mean_28d", "units"
    )


def test_lead_time_forecasts_beat_28_day_mean_without_leakage(spark, sample_dir):
    forecasts_df = forecasting.multi_horizon_forecast(spark, sample_dir)
    panel_df = load_sales_panel(spark, sample_dir)
    recent_df = panel_df.filter(
        col("ds").between(day(-27, lead_time.ORIGIN), lead_time.ORIGIN)
    )
    comparison_df = forecasts_df.join(
        recent_df.groupBy("series").agg(avg("units").alias("level")), "series"
    )
    assert compute_mae(comparison_df, "pred") < 0.5 * compute_mae(
        comparison_df, "level"
    )
    assert set(collect_column(forecasts_df, "horizon")) == set(range(7, 31))

    history_df = panel_df.filter(col("ds") <= lead_time.ORIGIN)
    history_only_forecasts_df = lead_time.multi_horizon_forecast(
        history_df, load(spark, sample_dir, "series_params")
    )
    assert_same_rows(
        history_only_forecasts_df.drop("actual"), forecasts_df.drop("actual")
    )


def test_each_horizon_trains_on_all_eligible_origins(spark):
    sales_df = make_sales_df(spark, {"a": [3] * 100, "b": [5] * 80})
    fitted_df = lead_time.fit_horizons(
        sales_df,
        make_df(spark, schemas.SERIES_PARAMS, []),
        lead_time.seasonal_index(sales_df),
    )
    assert collect_tuples(fitted_df.select("horizon", "n_pairs")) == [
        (h, 180 - 2 * (34 + h)) for h in range(7, 31)
    ]


def test_only_active_series_get_lead_time_forecasts(spark, awkward_dir, awkward_tables):
    observed = {
        (series, ds)
        for ds, series, units, *_ in awkward_tables["daily_sales"]
        if units is not None
    }
    active = {
        name
        for name, _ in observed
        if all((name, day(-t, lead_time.ORIGIN)) in observed for t in range(35))
    }
    rows = forecasting.multi_horizon_forecast(spark, awkward_dir).collect()
    assert sorted((row.series, row.horizon) for row in rows) == [
        (s, h) for s in sorted(active) for h in range(7, 31)
    ]
    assert all(0 <= row.pred < np.inf for row in rows)


def test_per_series_models_are_accurate_and_independent(spark, shop, table):
    all_series_df = forecasting.per_series_models(spark, shop)
    assert set(collect_tuples(all_series_df.select("series", "n_train"))) == {
        (name, 179) for name in SERIES_LEVELS
    }
    assert compute_mae(all_series_df, "pred") < 0.1 * compute_baseline_mae(table)

    features_df, spec = table
    single_series_df = per_series.per_series_forecasts(
        features_df.filter(col("series") == "small"), spec
    )
    assert_same_rows(single_series_df, all_series_df.filter(col("series") == "small"))
    assert per_series.per_series_forecasts(features_df, spec, min_days=180).isEmpty()


def test_per_series_models_handle_constant_and_spiky_series(spark, awkward_dir):
    rows = forecasting.per_series_models(spark, awkward_dir).collect()
    assert {row.pred for row in rows if row.series == "constant"} == {7}
    assert all(0 <= row.pred < np.inf for row in rows)
