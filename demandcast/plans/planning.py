"""Build the baseline demand plan and compare it with actual sales."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import planning
from demandcast.plans import sql
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources.catalog import load

_FACTOR_JOINS = """
LEFT JOIN month_factors m ON m.month_no = month(ds)
LEFT JOIN weekday_factors w ON w.dow = isodow(ds) - 1
LEFT JOIN event_factors e ON e.month_no = month(ds) AND e.week_of_month = (day(ds) + 6) // 7
"""
_PLANNED_UNITS = """
base * m.factor * w.factor * coalesce(e.factor, 1) * (1 + trend * (ds - DATE '2022-01-01')) AS demand,
CASE WHEN isfinite(demand) THEN greatest(trunc(demand), 1)::BIGINT END AS planned_units
"""


def apply_calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the demand plan's calendar factors to daily sales and compute calendar-adjusted units."""
    sales = load_sales_panel(spark, data_dir).select("series", "ds", "units")
    return planning.remove_calendar_effects(
        sales, _load_calendar_factors(spark, data_dir)
    )


APPLY_CALENDAR_FACTORS_SQL = f"""
WITH days AS (
    SELECT series, ds, units, ((day(ds) + 6) // 7)::INT AS week_of_month, m.factor AS month_factor,
           w.factor AS weekday_factor, coalesce(e.factor, 1) AS event_factor,
           month_factor * weekday_factor * event_factor AS effect
    FROM {sql.DEDUPLICATED_SALES} {_FACTOR_JOINS}
)
SELECT * EXCLUDE (effect), CASE WHEN isfinite(effect) THEN units / nullif(effect, 0) END AS adjusted_units FROM days
"""


def baseline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned daily units and revenue for each series from its base level, trend and calendar factors."""
    return planning.baseline_demand(
        load(spark, data_dir, "series_params"), _load_calendar_factors(spark, data_dir)
    )


BASELINE_DEMAND_SQL = f"""
WITH days AS (SELECT *, {sql.date_spine("DATE '2022-01-01'", "DATE '2024-03-31'")} AS ds FROM series_params)
SELECT series, ds, planned_units,
       CASE WHEN isfinite(price) THEN {sql.rounded("planned_units * price", 2)} END AS planned_revenue
FROM (SELECT series, ds, price, {_PLANNED_UNITS} FROM days {_FACTOR_JOINS})
"""


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned demand with actual sales by series and month, flagging errors above 5%."""
    series_params = load(spark, data_dir, "series_params")
    return planning.plan_vs_actual(
        load_sales_panel(spark, data_dir),
        series_params,
        _load_calendar_factors(spark, data_dir),
    )


PLAN_VS_ACTUAL_SQL = f"""
WITH days AS (
    SELECT series, ds, units, {_PLANNED_UNITS} FROM {sql.DEDUPLICATED_SALES} JOIN series_params USING (series) {_FACTOR_JOINS}
)
SELECT series, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_days,
       sum(units)::BIGINT AS actual_total, sum(planned_units)::BIGINT AS plan_total,
       {sql.error_pct("actual_total", "plan_total")} AS error_pct, {sql.ERROR_BAND} AS band
FROM days WHERE units + planned_units IS NOT NULL GROUP BY series, month_start
"""


def fit_calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series base levels and month and weekday factors for the demand plan from actual sales."""
    return planning.fit_calendar_factors(load_sales_panel(spark, data_dir))


def _load_calendar_factors(
    spark: SparkSession, data_dir: str
) -> planning.CalendarFactors:
    tables = ("month_factors", "weekday_factors", "event_factors")
    return planning.CalendarFactors(*[load(spark, data_dir, table) for table in tables])
