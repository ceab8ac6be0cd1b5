"""Query plans that combine warehouse stock levels with sales and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import stock
from demandcast.plans import sql
from demandcast.sources.catalog import load
from demandcast.sources.outputs import publish_table
from demandcast.sources.workspace import resolve_output_dir

_COUNTS = "(SELECT DISTINCT * FROM stock_levels WHERE on_hand IS NOT NULL)"


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive zero-sales days in series that normally sell, and estimate sales lost to stockouts."""
    return stock.detect_stockouts(
        load(spark, data_dir, "daily_sales"), load(spark, data_dir, "stock_levels")
    )


STOCKOUT_SPELLS_SQL = f"""
WITH spine AS (
    SELECT series, {sql.date_spine("min(ds)", "max(ds)")} AS ds
    FROM (SELECT series, ds FROM daily_sales UNION SELECT series, ds FROM stock_levels) GROUP BY series
),
days AS (
    SELECT series, ds, coalesce(on_hand <= 0, false) AS sold_out, coalesce(units = 0, sold_out) AS idle,
           avg(units) OVER w AS mean_units, avg(revenue::DOUBLE) OVER w AS mean_revenue
    FROM (FROM spine LEFT JOIN {sql.DEDUPLICATED_SALES} USING (series, ds)) ASOF LEFT JOIN {_COUNTS} USING (series, ds)
    WINDOW w AS (PARTITION BY series ORDER BY ds ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
idle AS (SELECT *, ds - (row_number() OVER (PARTITION BY series ORDER BY ds))::INT AS spell FROM days WHERE idle)
SELECT series, min(ds) AS start_ds, max(ds) AS end_ds, count(*) AS n_days, count(*) FILTER (sold_out) AS n_sold_out,
       first(mean_units ORDER BY ds) AS normal_units, n_sold_out * normal_units AS lost_units,
       n_sold_out * first(mean_revenue ORDER BY ds) AS lost_revenue
FROM idle GROUP BY series, spell HAVING normal_units >= 1
"""


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover and the value of stock exceeding 30 days of sales, per series and month."""
    tables = [
        load(spark, data_dir, name)
        for name in ("daily_sales", "stock_levels", "series_params")
    ]
    return stock.excess_stock(*tables)


EXCESS_STOCK_SQL = f"""
WITH held AS (
    SELECT series, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_days,
           avg(greatest(on_hand, 0)) AS mean_stock
    FROM {_COUNTS} GROUP BY ALL
),
sold AS (
    SELECT series, date_trunc('month', ds)::DATE AS month_start, greatest(avg(units), 0) AS mean_units
    FROM {sql.DEDUPLICATED_SALES} WHERE units IS NOT NULL GROUP BY ALL
)
SELECT held.*, mean_units, mean_stock / nullif(mean_units, 0) AS days_of_cover,
       if(mean_units IS NULL, NULL, greatest(mean_stock - 30 * mean_units, 0)) AS excess_units,
       if(isfinite(price), excess_units * price, NULL) AS excess_value
FROM held LEFT JOIN sold USING (series, month_start) LEFT JOIN series_params USING (series)
"""


def replenishment_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order quantities and run-out dates from each run's 30-day forecasts and stock as of the order date."""
    orders = stock.replenishment_orders(
        load(spark, data_dir, "model_scores"), load(spark, data_dir, "stock_levels")
    )
    return publish_table(
        orders, f"{resolve_output_dir(spark, output_dir, 'replenishment')}/orders"
    )


REPLENISHMENT_ORDERS_SQL = f"""
WITH runs AS (SELECT run_id, series, max(scored_at)::DATE AS order_ds FROM model_scores GROUP BY ALL),
counts AS (
    SELECT series, ds AS stock_ds, greatest(on_hand, 0) AS on_hand, greatest(on_order, 0) AS on_order FROM {_COUNTS}
),
stocked AS (
    SELECT runs.*, stock_ds, on_hand, on_order
    FROM runs ASOF LEFT JOIN counts ON runs.series = counts.series AND order_ds >= stock_ds
),
ahead AS (
    SELECT run_id, series, ds, {sql.rounded(sql.clean_score("score_rf"))}::BIGINT AS units,
           sum(units) OVER (PARTITION BY run_id, series ORDER BY ds) AS so_far
    FROM (SELECT DISTINCT * FROM model_scores) JOIN runs USING (run_id, series)
    WHERE isfinite(score_rf) AND ds - order_ds BETWEEN 1 AND 30
)
SELECT run_id, series, order_ds, count(units) AS n_days, {sql.total("units")} AS demand, stock_ds, on_hand, on_order,
       if(on_hand IS NULL, NULL, greatest(demand - on_hand - on_order, 0)) AS order_units,
       min(ds) FILTER (so_far > on_hand) AS runout_ds
FROM stocked LEFT JOIN ahead USING (run_id, series) GROUP BY run_id, series, order_ds, stock_ds, on_hand, on_order
"""
