"""Test query plans against small inputs with hand-computed expected results."""

import datetime
import math

import pytest

from demandcast.plans import evaluation, exploration, forecasting, planning, stock
from tests import awkward_shop
from tests.helpers import assert_same_rows, day, make_sales_rows

# January has a month factor of 2. 1 January 2022 is a Saturday, and only weekends have a day-of-week factor.
FACTORS = {
    "month_factors": [(1, 2.0)],
    "weekday_factors": [(5, 1.5), (6, 0.5)],
    "event_factors": [(1, 2, 4.0)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(spark, awkward_shop.write(tmp_path, tables))


def noon_timestamp(offset: int) -> datetime.datetime:
    return datetime.datetime.combine(day(offset), datetime.time(12))


def make_daily_sales(
    units_by_day: dict[int, int | None], series: str = "a"
) -> list[tuple]:
    return [
        row
        for offset, units in units_by_day.items()
        for row in make_sales_rows({series: [units]}, day(offset))
    ]


def test_holiday_uplift(run):
    sales = make_sales_rows({"a": [10, 20, 45, None, 75]}, datetime.date(2022, 5, 6))
    assert_same_rows(
        run(exploration.holiday_uplift, daily_sales=sales * 2),
        [("a", 2022, "mothers_day", 2, 60, 15, 4)],
    )


def test_series_trend_accounts_for_date_gaps(run):
    sales = make_daily_sales({0: 1, 1: 3, 2: None, 5: 11}) + make_daily_sales(
        {0: 4}, "one day"
    )
    assert_same_rows(
        run(exploration.series_trend, daily_sales=sales), [("a", 3, 5, 2, 0.4)]
    )


def test_apply_calendar_factors_deseasonalizes_units(run):
    assert_same_rows(
        run(
            planning.apply_calendar_factors,
            daily_sales=make_daily_sales({0: 30, 2: 7, 8: 20}),
            **FACTORS
        ),
        [
            ("a", day(0), 30, 1, 2, 1.5, 1, 10),
            ("a", day(2), 7, 1, 2, None, 1, None),
            ("a", day(8), 20, 2, 2, 0.5, 4, 5),
        ],
    )


def test_plan_vs_actual(run):
    # Planned units are 10 x 2 x 1.5 = 30 and 10 x 2 x 0.5 x 4 x (1 + 0.125 x 8) = 80. Monday has no planned value.
    tables = {
        "daily_sales": make_daily_sales({0: 40, 2: 7, 8: 60}),
        "series_params": [("a", None, None, 10.0, None, 0.125)],
    }
    assert_same_rows(
        run(planning.plan_vs_actual, **tables, **FACTORS),
        [("a", day(0), 2, 100, 110, 10, "over")],
    )


def test_best_model_per_series(run):
    forecasts = [
        (day(0), "mean", 10, 8, 13),
        (day(0), "gb", 10, 9, 5),
        (day(0), "tie", 10, 12, 12),
    ]
    assert_same_rows(
        run(
            evaluation.best_model_per_series,
            forecasts=[*forecasts, (day(1), "gb", 10, None, 10)],
        ),
        [
            ("mean", 1, 2, 3, 0.5, "ensemble"),
            ("gb", 1, 1, 5, 3, "gb"),
            ("tie", 1, 2, 2, 2, "rf"),
        ],
    )


def test_naive_baseline_skill(run):
    forecasts = [(day(7), "a", 20, None, 18), (day(8), "a", 20, None, 0)]
    result_df = run(
        evaluation.naive_baseline_skill,
        forecasts=forecasts,
        daily_sales=make_daily_sales({0: 24, 6: 10, 7: 20}),
    )
    assert_same_rows(result_df, [("a", 1, 2, 10, 4, 0.5)])


def test_accuracy_by_horizon(run):
    scores = [
        (1, 0, 0, 99.0),
        (1, 0, 1, 7.0),
        (1, 0, 2, -5.0),
        (2, 1, 2, 4.0),
        (3, 1, 2, math.nan),
    ]
    rows = [
        (run_id, noon_timestamp(run_day), day(target_day), "a", None, score)
        for run_id, run_day, target_day, score in scores
    ]
    result_df = run(
        evaluation.accuracy_by_horizon,
        model_scores=rows,
        daily_sales=make_daily_sales({0: 1, 1: 10, 2: 0}),
    )
    assert_same_rows(result_df, [(1, 2, 3.5, math.sqrt(12.5), 30), (2, 1, 0, 0, None)])


def test_forecast_anomaly_alerts_flags_single_outlier(run):
    # The residuals have mean -1 and standard deviation 4.
    forecasts = [(day(t), "a", 20 if t else 4, None, 20) for t in range(16)]
    result_df = run(evaluation.forecast_anomaly_alerts, forecasts=forecasts)
    assert_same_rows(result_df, [("a", day(0), 4, 20, -16, -3.75, "drop")])


def test_costliest_forecast_misses(run):
    forecasts = [
        (day(0), "cheap", 10, None, 4),
        (day(1), "cheap", 10, None, 14),
        (day(0), "dear", 1, None, 2),
    ]
    params = [
        ("cheap", "d", None, None, 2.0, None),
        ("dear", "d", None, None, 50.0, None),
    ]
    result_df = run(
        evaluation.costliest_forecast_misses, forecasts=forecasts, series_params=params
    )
    assert_same_rows(
        result_df, [("d", 1, "dear", 0, 1, 50), ("d", 2, "cheap", 6, 4, 20)]
    )


def test_recursive_baseline_forecast_uses_previous_predictions(run):
    result_df = run(
        forecasting.recursive_baseline_forecast,
        daily_sales=make_sales_rows({"a": [99, 0, 0, 0, 0, 0, 0, 49]}),
    )
    assert_same_rows(
        result_df.filter("horizon <= 3"),
        [("a", 1, day(8), 7), ("a", 2, day(9), 8), ("a", 3, day(10), 64 / 7)],
    )


def test_stockout_spans_missing_dates(run):
    # Day 2 has zero sales with stock on hand, days 3 to 5 are out of stock, and day 7 is missing data, not a stockout.
    stock_rows = [
        (day(offset), "a", on_hand, 0)
        for offset, on_hand in {0: 9, 3: 0, 4: None, 6: 50}.items()
    ]
    result_df = run(
        stock.stockout_spells,
        daily_sales=make_daily_sales({0: 3, 1: 5, 2: 0, 6: 1, 8: 1}),
        stock_levels=stock_rows,
    )
    assert_same_rows(result_df, [("a", day(2), day(5), 4, 3, 4, 12, 30)])


def test_excess_stock(run):
    stock_rows = [
        (day(0), "a", 200, 0),
        (day(1), "a", -7, 0),
        (day(2), "a", None, 0),
        (day(31), "a", 5, 0),
    ]
    tables = {
        "daily_sales": make_daily_sales({0: 1, 9: 3}),
        "series_params": [("a", None, None, None, 1.5, None)],
    }
    assert_same_rows(
        run(stock.excess_stock, stock_levels=stock_rows * 2, **tables),
        [
            ("a", day(0), 2, 100, 2, 50, 40, 60),
            ("a", day(31), 1, 5, None, None, None, None),
        ],
    )


def test_replenishment_orders(run):
    scores = {5: 99.0, 6: 2.5, 7: -1.0, 8: 3.5, 9: math.inf, 35: 1.0, 36: 99.0}
    rows = [
        (1, noon_timestamp(5), day(offset), series, None, score)
        for series in "ab"
        for offset, score in scores.items()
    ]
    stock_rows = [
        (day(1), "a", 2, 1),
        (day(5), "a", None, 70),
        (day(6), "a", 80, 0),
        (day(6), "b", 80, 0),
    ]
    assert_same_rows(
        run(stock.replenishment_orders, model_scores=rows * 2, stock_levels=stock_rows),
        [
            (1, "a", day(5), 4, 7, day(1), 2, 1, 4, day(8)),
            (1, "b", day(5), 4, 7, None, None, None, None, None),
        ],
    )
