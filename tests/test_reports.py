"""Tests for reports and model run documents against hand-computed results."""

import datetime
import json
from decimal import Decimal

import pytest

from demandcast.operators import alerts, reports
from demandcast.operators.panel import CUTOFF
from demandcast.plans import dashboard
from demandcast.sources import schemas
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    run_sql,
    make_sales_df,
    collect_tuples,
)


def create_forecasts_df(spark, errors):
    return make_df(
        spark,
        schemas.FORECASTS,
        [(day(t, CUTOFF), "a", 100 + e, 0, 100) for t, e in enumerate(errors)],
    )


def create_model_runs_df(spark, *documents):
    finished_at = datetime.datetime(2024, 1, 1)
    return make_df(
        spark,
        schemas.MODEL_RUNS,
        [(run_id, finished_at, doc) for run_id, doc in enumerate(documents)],
    )


def test_revenue_join_does_not_duplicate_forecasts(spark):
    forecasts_df = make_df(
        spark,
        schemas.FORECASTS,
        [(CUTOFF, "a", 10, 0, 11), (CUTOFF, "unsold", 0, 0, 1)],
    )
    sales_df = make_df(
        spark, schemas.SALES, [(CUTOFF, "a", 1, 1.0, Decimal("1.25"))] * 2
    )
    assert_same_rows(
        reports.series_scorecard(forecasts_df, sales_df),
        [("a", 10, 11, 2, 10.0, "over"), ("unsold", 0, 1, 0, None, None)],
    )


def test_single_series_report_has_no_total_rows(spark):
    weekly_df = reports.weekly_actual_vs_forecast(
        create_forecasts_df(spark, [1, 2]), series="a", pred="pred_gb"
    )
    assert collect_tuples(weekly_df) == [(False, "a", CUTOFF, "01/01/2024", 203, 0)]


@pytest.mark.parametrize(
    ("orient", "text"),
    [("arrays", '{"y":[null,5]}'), ("records", '[{"y":null},{"y":5}]')],
)
def test_json_payload_orientations(spark, orient, text):
    report_df = make_df(spark, "x int, units long", [(2, 5), (1, None)])
    assert collect_tuples(
        reports.json_payload(report_df, [], "x", {"y": "units"}, orient)
    ) == [(text,)]


def test_no_alert_at_exactly_three_standard_deviations(spark):
    baseline = [0, 2] * 6 + [1] * 16
    panel_df = make_sales_df(
        spark, {"on the line": [*baseline, 3], "past it": [*baseline, 4]}
    )
    assert_same_rows(
        alerts.detect_demand_anomalies(panel_df),
        [("past it", day(28), 4, 1.0, 2 / 3, "surge")],
    )


def test_diagnostic_payloads_match_source_reports(spark, awkward_dir, empty_dir):
    top_features = run_sql(
        f"{dashboard.TOP_FEATURE_REPORT_SQL} ORDER BY rank", awkward_dir
    ).to_pylist()
    bins = run_sql(
        f"{dashboard.RESIDUAL_HISTOGRAM_SQL} ORDER BY bin", awkward_dir
    ).to_pydict()
    expected = {"residuals": {"bins": bins["center"], "counts": bins["n"]}}
    for row in top_features:
        chart = expected.setdefault(
            f"importance/{row['run_id']}", {"features": [], "importances": []}
        )
        chart["features"].append(row["label_text"])
        chart["importances"].append(row["importance_pct"])

    charts = dashboard.diagnostic_chart_payloads(spark, awkward_dir).collect()
    assert {row.chart: json.loads(row.payload) for row in charts} == expected
    for row in charts:
        assert list(row[1:5]) == [
            expected[row.chart].get(name) for name in row.__fields__[1:5]
        ]
    assert dashboard.diagnostic_chart_payloads(spark, empty_dir).isEmpty()
