"""Tests for gap filling, filtering, splitting, global ordering and exact quantiles."""

import random

import numpy as np
import pytest

from demandcast.operators import ordering, panel, profile, windows
from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    make_df,
    make_sales_df,
    collect_tuples,
)


@pytest.fixture
def gappy(spark):
    return make_df(
        spark,
        "ds date, series string, units long",
        [(day(1), "a", 5), (day(2), "a", None), (day(4), "a", 7)],
    )


@pytest.mark.parametrize(
    ("start", "end", "units"),
    [
        (day(0), day(5), [0, 5, None, 0, 7, 0]),
        (None, day(4), [5, None, 0, 7]),
        (day(3), day(3), [0]),
        (day(6), day(7), [0, 0]),
        (day(-2), day(-1), [0, 0]),
    ],
)
def test_calendar_spine_covers_exact_date_range(gappy, start, end, units):
    assert (
        collect_column(
            panel.calendar_spine(gappy, start, end, panel.ZERO_SALES_FILL), "units"
        )
        == units
    )


def test_gap_filling_aligns_lags_with_calendar_days(gappy):
    filled_df = panel.calendar_spine(
        gappy, *panel.column_bounds(gappy), panel.ZERO_SALES_FILL
    )
    assert collect_column(windows.lag_features(gappy, [2]), "lag_2d")[-1] == 5
    assert collect_column(windows.lag_features(filled_df, [3]), "lag_3d")[-1] == 5


@pytest.mark.parametrize(
    ("choice", "count"), [("a", 1), ("A", 0), ("Todas", 2), (None, 3)]
)
def test_filter_series(spark, choice, count):
    assert (
        panel.filter_series(
            make_sales_df(spark, {"a": [1], "Todas": [1, 2]}), choice
        ).count()
        == count
    )


def test_temporal_split_puts_cutoff_date_in_test_set(gappy):
    train_df, test_df = panel.temporal_split(gappy, day(2))
    assert (collect_column(train_df, "ds"), collect_column(test_df, "ds")) == (
        [day(1)],
        [day(2), day(4)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_at_scale):
    values = random.Random(1).sample(range(10**6), 500)
    numbered_df = ordering.number_rows(
        make_df(spark, "x long", [(x,) for x in values]), ["x"], "n"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, [(x, n) for n, x in enumerate(sorted(values), 1)])


def test_exact_quantiles_match_numpy_across_partitions(spark, as_at_scale):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-50, 50) for _ in range(998)],
        "one hot value": [3.0] * 700 + [float(rng.randint(0, 9)) for _ in range(400)],
        "pair": [1.0, 2.0],
        "single": [4.0],
    }
    probs = {f"p{percent}": percent / 100 for percent in (0, 10, 25, 50, 75, 99, 100)}
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    result_df = ordering.exact_quantiles(
        make_df(spark, "name string, x double", rows), "name", "x", probs
    )
    assert_same_rows(
        result_df,
        [
            (name, *np.quantile(values, list(probs.values())))
            for name, values in groups.items()
        ],
    )


def test_quartiles_interpolate_between_partitions(spark, as_at_scale):
    summary_df = profile.describe_columns(
        make_df(spark, "x long", [(1,), (2,), (3,), (10,)]), ["x"]
    )
    assert collect_tuples(summary_df.select("q25", "q50", "q75")) == [(1.75, 2.5, 4.75)]
