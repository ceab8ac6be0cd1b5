"""Dashboard aggregates of actual vs. forecast units. ``pred`` names the forecast column to report."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_distinct,
    grouping,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from demandcast.functions.dates import day_label, week_start
from demandcast.functions.metrics import error_band, error_pct
from demandcast.functions.numeric import scale_money, total, round_money
from demandcast.operators.ordering import number_rows
from demandcast.operators.panel import CUTOFF, SERIES_KEYS, filter_series, union_panels
from demandcast.operators.runs import newest_run

# Dashboard selector label for the total across all series.
ALL_SERIES = "Todas"


def overview(forecasts: DataFrame, runs: DataFrame, model: str = "rf") -> DataFrame:
    """Return one row with the latest valid run's metrics and train/test split, plus the forecast grand totals."""
    totals = forecasts.agg(
        total("actual").alias("total_actual"),
        total(f"pred_{model}").alias("total_pred"),
        count_distinct("series").alias("n_series"),
    )
    latest_run = newest_run(runs, model).select(struct("*")).scalar()
    return totals.withColumn("_run", latest_run).select("_run.*", *totals.columns)


def series_selector(forecasts: DataFrame) -> DataFrame:
    """Return the distinct series for the dashboard selector, with their ``position`` when sorted by name."""
    return number_rows(forecasts.select("series").distinct(), ["series"], "position")


def daily_actual_vs_forecast(
    forecasts: DataFrame, series: str | None = None, pred: str = "pred_rf"
) -> DataFrame:
    """Sum actual and forecast units per day, for one series or across all series."""
    return (
        filter_series(forecasts, series)
        .groupBy("ds")
        .agg(*_actual_and_forecast_totals(pred))
    )


def series_actual_vs_forecast(
    forecasts: DataFrame, pred: str = "pred_rf", keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum actual and forecast units per series."""
    return forecasts.groupBy(*keys).agg(*_actual_and_forecast_totals(pred))


def weekly_actual_vs_forecast(
    forecasts: DataFrame, series: str | None = None, pred: str = "pred_rf"
) -> DataFrame:
    """Sum actual and forecast units per series and week, adding all-series totals unless ``series`` is given."""
    return _aggregate_weekly(forecasts, series, _actual_and_forecast_totals(pred))


def weekly_sales_history(panel: DataFrame, series: str | None = None) -> DataFrame:
    """Sum units and revenue per series and week, adding all-series totals unless ``series`` is given."""
    revenue_k = scale_money(total("revenue"), power=3, places=1)
    return _aggregate_weekly(
        panel,
        series,
        [total("units").alias("units"), revenue_k.alias("revenue_thousands")],
    )


def attach_revenue(
    forecasts: DataFrame,
    sales: DataFrame,
    since: datetime.date = CUTOFF,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Left-join daily ``revenue`` from ``since`` onward. Revenue is pre-aggregated to avoid join fan-out."""
    join_keys = [*keys, "ds"]
    daily_revenue = (
        sales.filter(col("ds") >= since)
        .groupBy(*join_keys)
        .agg(F.sum("revenue").alias("revenue"))
    )
    return forecasts.join(daily_revenue, join_keys, "left")


def forecast_totals(
    daily_df: DataFrame, pred: str = "pred_rf", keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum ``actual``, forecast and ``revenue`` per series, and add the percentage forecast error."""
    totals = daily_df.groupBy(*keys).agg(
        total("actual").alias("actual_total"),
        total(pred).alias("pred_total"),
        round_money(total("revenue")).alias("revenue"),
    )
    return totals.withColumn("error_pct", error_pct("actual_total", "pred_total"))


def series_scorecard(
    forecasts: DataFrame,
    panel: DataFrame,
    since: datetime.date = CUTOFF,
    pred: str = "pred_rf",
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the forecast error, revenue and error ``band`` for each series."""
    daily_df = attach_revenue(forecasts, panel, since, keys)
    return forecast_totals(daily_df, pred, keys).withColumn("band", error_band())


def json_payload(
    report: DataFrame,
    keys: Sequence[str],
    order_col: str,
    fields: Mapping[str, str],
    orient: str = "arrays",
) -> DataFrame:
    """Build one JSON ``payload`` per chart identified by ``keys``, with its points sorted by ``order_col``.

    ``fields`` maps JSON field names to columns. The payload is an object of parallel ``'arrays'`` or a list of
    ``'records'``. Each chart is collected into one value, so ``order_col`` must have bounded cardinality (e.g. weeks).
    """
    point = struct(*[col(column).alias(name) for name, column in fields.items()])
    points = sort_array(collect_list(struct(order_col, point.alias("point"))))["point"]
    layouts = {
        "arrays": struct(*[points[name].alias(name) for name in fields]),
        "records": points,
    }
    if orient not in layouts:
        raise ValueError(f"orient must be one of {', '.join(layouts)}")
    return report.groupBy(*keys).agg(
        to_json(layouts[orient], {"ignoreNullFields": "false"}).alias("payload")
    )


def weekly_chart_payloads(forecasts: DataFrame, pred: str = "pred_rf") -> DataFrame:
    """Build the weekly actual vs. forecast chart payload for each selector option."""
    fields = {"labels": "week_label", "real": "actual", "pred": "pred"}
    weekly = weekly_actual_vs_forecast(forecasts, pred=pred)
    return json_payload(weekly, ["is_total", "series"], "week_start", fields)


def sales_history_payloads(panel: DataFrame) -> DataFrame:
    """Build the sales history chart payload for each selector option."""
    fields = {
        "labels": "week_label",
        "units": "units",
        "revenue_thousands": "revenue_thousands",
    }
    # Cast to decimal so large amounts are not serialized in scientific notation.
    revenue_decimal = col("revenue_thousands").cast("decimal(28,1)")
    weekly = weekly_sales_history(panel).withColumn(
        "revenue_thousands", revenue_decimal
    )
    return json_payload(weekly, ["is_total", "series"], "week_start", fields)


def diagnostic_chart_payloads(
    importances: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Build the arrays and JSON ``payload`` for each run's feature importance ``chart`` and the residual histogram."""

    def build_charts(
        df: DataFrame, chart_name: Column, order_col: str, **fields: str
    ) -> DataFrame:
        points = sort_array(collect_list(struct(order_col, *fields.values())))
        charts = df.groupBy(chart_name.alias("chart")).agg(
            *[points[src].alias(name) for name, src in fields.items()]
        )
        return charts.withColumn("payload", to_json(struct(*fields)))

    importance_chart_name = concat(lit("importance/"), col("run_id").cast("string"))
    return union_panels(
        build_charts(
            importances,
            importance_chart_name,
            "rank",
            features="label_text",
            importances="importance_pct",
        ),
        build_charts(histogram, lit("residuals"), "bin", bins="center", counts="n"),
    ).select("chart", "features", "importances", "bins", "counts", "payload")


def _actual_and_forecast_totals(pred: str) -> list[Column]:
    return [total("actual").alias("actual"), total(pred).alias("pred")]


def _aggregate_weekly(
    df: DataFrame, series: str | None, measures: list[Column]
) -> DataFrame:
    """Compute per-series and total rows in one aggregation. ``is_total`` distinguishes them even if names collide."""
    grouping_sets = [["series", "week_start"]] + (
        [["week_start"]] if series is None else []
    )
    weekly = (
        filter_series(df, series)
        .withColumn("week_start", week_start())
        .groupingSets(grouping_sets, "series", "week_start")
        .agg((grouping("series") == 1).alias("is_total"), *measures)
    )
    return weekly.select(
        "is_total",
        when(col("is_total"), ALL_SERIES).otherwise(col("series")).alias("series"),
        "week_start",
        day_label("week_start").alias("week_label"),
        *weekly.columns[-len(measures) :],
    )
