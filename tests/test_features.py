"""Test window features, categorical encoding and the training matrix."""

import json

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from demandcast.operators import encoding, features, windows
from demandcast.operators.features import STANDARD_FEATURES, FeatureSpec
from demandcast.operators.panel import (
    ZERO_SALES_FILL,
    column_bounds,
    calendar_spine,
    drop_incomplete,
)
from demandcast.plans.inputs import compute_features, load_sales_panel
from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    make_df,
    make_sales_df,
    collect_tuples,
)


def test_feature_values_for_quadratic_series(spark):
    panel = windows.moving_average(
        make_sales_df(spark, {"squares": [t * t for t in range(40)]})
    )
    row = features.history_features(panel).where(col("ds") == day(35)).first()
    assert (row.lag_1d, row.lag_7d, row.lag_35d) == (1156, 784, 0)
    assert (row.roll_mean_7d, row.roll_min_7d, row.roll_max_7d) == (965, 784, 1156)
    assert row.roll_std_7d == pytest.approx(133.987562)
    assert (row.diff_1d, row.diff_7d, row.diff_28d) == (67, 427, 1120)
    assert (row.trend_idx, row.roll_revenue_7d, row.ma_7d) == (35, 965 * 2.5, 1028)


@pytest.mark.parametrize(
    ("operator", "name", "stat", "price"),
    [
        (windows.rolling_mean, "mean", "mean", 1),
        (windows.rolling_std, "std", "std", 1),
        (windows.rolling_max, "max", "max", 1),
        (windows.rolling_min, "min", "min", 1),
        (windows.rolling_revenue, "revenue", "mean", 2.5),
    ],
)
def test_rolling_statistics_match_pandas_for_mixed_window_sizes(
    spark, operator, name, stat, price
):
    units = [None if t == 20 else (t * 37) % 11 - 3 for t in range(45)]
    window_sizes = [3, 5, 6, 12]
    actual = (
        operator(make_sales_df(spark, {"a": units}), window_sizes)
        .orderBy("ds")
        .toArrow()
        .to_pandas()
    )
    for size in window_sizes:
        expected = (
            (pd.Series(units, dtype=float) * price).shift().rolling(size).agg(stat)
        )
        assert actual[f"roll_{name}_{size}d"].tolist() == pytest.approx(
            expected.tolist(), nan_ok=True
        )


def test_rolling_std_is_numerically_stable_for_large_values(spark):
    result = windows.rolling_std(make_sales_df(spark, {"flat": [10**12 + 1] * 30}))
    assert collect_column(result, "roll_std_28d")[-1] == 0


@settings(max_examples=5, deadline=None, database=None)
@given(
    units=st.lists(st.integers(-5, 500), min_size=40, max_size=60),
    changed=st.integers(0, 39),
)
def test_no_leakage_from_current_day_future_days_or_other_series(spark, units, changed):
    perturbed_units = units[:changed] + [value + 1000 for value in units[changed:]]
    features_df = features.build_features(
        make_sales_df(spark, {"a": units, "b": perturbed_units}).repartition(3),
        STANDARD_FEATURES,
    )
    feature_rows = collect_tuples(
        features_df.where(col("ds") <= day(changed))
        .orderBy("series", "ds")
        .select(*STANDARD_FEATURES.columns)
    )
    assert feature_rows[: changed + 1] == feature_rows[changed + 1 :]


def test_complete_features_require_36_rows_per_series(spark):
    panel = make_sales_df(spark, {"35": [1] * 35, "36": [1] * 36})
    assert collect_tuples(
        features.filter_complete_days(panel).select("series", "ds")
    ) == [("36", day(35))]


def test_completeness_filters_match_drop_incomplete(spark, awkward_dir):
    features_df, spec = compute_features(spark, awkward_dir)
    expected = drop_incomplete(features_df).select("series", "ds").toArrow()
    assert_same_rows(
        features.filter_complete_rows(features_df, spec).select("series", "ds"),
        expected,
    )
    assert_same_rows(
        features.filter_complete_days(load_sales_panel(spark, awkward_dir)).select(
            "series", "ds"
        ),
        expected,
    )


def test_lag_features_support_composite_keys(spark):
    rows = [
        (brand, "big", day(t), 10 * n + t)
        for n, brand in enumerate("xy")
        for t in range(2)
    ]
    panel = make_df(spark, "brand string, size string, ds date, sold long", rows)
    lagged = windows.lag_features(panel, [1], keys=["brand", "size"], value="sold")
    assert collect_column(lagged, "lag_1d", order="sold") == [None, 0, None, 10]


def test_custom_spec_and_keys_on_gap_filled_panel(spark):
    keys = ["store", "sku_id"]
    rows = [
        ("north", 1, day(0), 4, 10.0),
        ("north", 1, day(364), 6, 15.0),
        ("south", 1, day(9), 1, 2.5),
    ]
    daily = make_df(
        spark, "store string, sku_id long, ds date, units long, revenue double", rows
    )
    filled = calendar_spine(daily, *column_bounds(daily), ZERO_SALES_FILL, keys)
    features_df = features.build_features(
        filled, FeatureSpec(lags=(1, 7, 364)), keys
    ).where(col("ds") == day(364))
    assert_same_rows(
        features_df.select("store", "lag_364d", "cat"),
        [("north", 4, []), ("south", 0, [])],
    )


def test_training_matrix_stores_feature_names_in_metadata(spark, awkward_dir):
    matrix = features.training_matrix(*compute_features(spark, awkward_dir))
    names = matrix.schema["inputs"].metadata["names"]
    assert len(names) == len(matrix.first().inputs) == 35 + 5
    assert names[0] == "dow" and names[34:36] == [
        "roll_revenue_28d",
        "cat_Livros, Jogos",
    ]
    assert not {"ds", "units", "avg_price", "revenue"} & set(names)


def test_one_hot_encoding_round_trips_edge_case_categories(spark):
    categories = ["Café & Tea", "a.b", "A.B", "cat_food", "x`cat_y", "", None]
    df = make_df(spark, "name string", [(name,) for name in categories])
    vocabulary = encoding.build_vocabulary(df, "name")
    assert vocabulary == sorted(categories[:-1])
    decoded = encoding.decode_one_hot(
        encoding.one_hot("name", vocabulary), encoding.indicator_names(vocabulary)
    )
    assert [row[0] for row in df.select(decoded).collect()] == categories


def test_build_vocabulary_raises_when_max_size_is_exceeded(spark):
    with pytest.raises(ValueError, match="coarser attribute"):
        encoding.build_vocabulary(spark.range(10), "id", max_size=9)


def test_feature_spec_round_trips_through_json_and_rejects_leakage():
    spec = FeatureSpec(lags=(2,), diffs=(40,), departments=("a", "b"))
    assert FeatureSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec
    assert (STANDARD_FEATURES.depth, spec.depth) == (35, 41)
    with pytest.raises(ValueError, match="leak"):
        FeatureSpec(lags=(0,))
