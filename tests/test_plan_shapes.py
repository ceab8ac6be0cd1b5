"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from demandcast.jobs.features import write_features
from demandcast.models.lead_time import multi_horizon_forecast
from demandcast.operators import features
from demandcast.plans import correlation, dashboard, evaluation, planning, sales, stock
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources import outputs
from demandcast.sources.catalog import load
from tests.helpers import physical_plan

pytestmark = pytest.mark.usefixtures("as_at_scale")


def get_shuffle_keys(df) -> list[set[str]]:
    """Return the partitioning columns of each hash shuffle, last shuffle first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", physical_plan(df))
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


@pytest.mark.parametrize(
    "plan",
    [
        correlation.department_correlation,
        correlation.series_correlation,
        dashboard.overview,
        dashboard.residual_histogram,
        dashboard.series_scorecard,
        evaluation.naive_baseline_skill,
        sales.calendar_spine,
        stock.excess_stock,
        stock.stockout_spells,
    ],
)
def test_no_cross_join_forced_broadcast_or_row_wise_udf(spark, sample_dir, plan):
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython", physical_plan(plan(spark, sample_dir))
    )


def test_all_features_share_one_shuffle_and_one_sort(spark, sample_dir):
    features_df = features.build_features(
        load_sales_panel(spark, sample_dir), features.STANDARD_FEATURES
    )
    assert get_shuffle_keys(features_df) == [{"series"}, {"series", "ds"}]
    assert (
        physical_plan(features_df).count(" Sort ["),
        physical_plan(features_df).count(" Window ["),
    ) == (1, 2)


def test_feature_job_has_two_shuffles_and_no_joins(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(outputs, "publish_table", lambda df, *_, **__: df)
    written_df = write_features(
        load_sales_panel(spark, sample_dir),
        load(spark, sample_dir, "series_params"),
        "unused",
    )
    assert re.findall(
        r"Exchange (\w+)partitioning|Join", physical_plan(written_df)
    ) == ["range", "hash"]
    assert physical_plan(written_df).count(" Sort [") == 1


def test_lead_time_forecasts_push_down_date_filters(spark, sample_dir):
    forecasts_df = multi_horizon_forecast(
        load_sales_panel(spark, sample_dir), load(spark, sample_dir, "series_params")
    )
    plan = forecasts_df._sc._jvm.PythonSQLUtils.explainString(
        forecasts_df._jdf.queryExecution(), "formatted"
    )
    assert plan.count("daily_sales.parquet") == 2
    assert (
        "GreaterThanOrEqual(ds,2023-11-27)" in plan
        and "GreaterThanOrEqual(ds,2024-01-07)" in plan
    )


def test_only_calendar_tables_are_broadcast(spark, sample_dir):
    plan = physical_plan(planning.plan_vs_actual(spark, sample_dir))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 1)


def test_department_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(evaluation.costliest_forecast_misses(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
