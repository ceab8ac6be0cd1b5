"""Stockouts, excess stock and replenishment orders, derived from sales, forecasts and warehouse closing stock.

The tables are unioned and reduced to one row per series and day in a single aggregation. This deduplicates resent
rows map-side and avoids a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from demandcast.functions.columns import all_not_null
from demandcast.functions.dates import month_start
from demandcast.functions.numeric import (
    clip_lower,
    finite_or_null,
    total,
    score_to_demand,
    round_units,
)
from demandcast.operators.accuracy import SCORE_KEY
from demandcast.operators.panel import (
    SERIES_DAY_KEYS,
    calendar_window,
    deduplicate,
    union_panels,
)

COVER_DAYS = 30
BASELINE_DAYS = 28


def detect_stockouts(
    sales: DataFrame, stock: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Find spells of consecutive idle days and estimate lost sales, for series that averaged at least one unit a day.

    A day is sold out if the last known stock is 0 or less. It is idle if it has zero sales, or if its sales are
    unknown and it is sold out. The loss per sold-out day is the mean sales of the ``baseline_days`` before the spell.
    """
    window, ds = calendar_window(), col("ds")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_sold_out = coalesce(
        last("on_hand", ignorenulls=True).over(cumulative_window) <= 0, lit(False)
    )
    daily = _combine_sales_and_stock(
        sales.select(*SERIES_DAY_KEYS, "units", "revenue"), stock
    ).withColumns(
        {
            "sold_out": is_sold_out,
            "days_to_next": coalesce(datediff(lead(ds).over(window), ds), lit(1)),
        }
    )
    # Stock is forward-filled across a date gap, so one extra row on its first day can represent the whole gap.
    in_gap = explode(
        when(col("days_to_next") > 1, lit([False, True])).otherwise(lit([False]))
    )
    intervals = daily.withColumn("in_gap", in_gap).select(
        "series",
        date_add(ds, col("in_gap").cast("int")).alias("ds"),
        when(col("in_gap"), col("days_to_next") - 1).otherwise(1).alias("days"),
        "sold_out",
        *[when(~col("in_gap"), col(name)).alias(name) for name in ("units", "revenue")],
    )
    is_idle = coalesce(col("units") == 0, col("sold_out"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    with_baseline = intervals.withColumns(
        {
            "spell": count_if(~is_idle).over(cumulative_window),
            "normal_units": avg("units").over(baseline_window),
            "normal_revenue": avg(col("revenue").cast("double")).over(baseline_window),
        }
    )
    spells = (
        with_baseline.filter(is_idle)
        .groupBy("series", "spell")
        .agg(
            F.min(ds).alias("start_ds"),
            F.max(date_add(ds, col("days") - 1)).alias("end_ds"),
            F.sum("days").alias("n_days"),
            total(when(col("sold_out"), col("days"))).alias("n_sold_out"),
            *[
                min_by(name, ds).alias(name)
                for name in ("normal_units", "normal_revenue")
            ],
        )
    )
    loss_cols = {
        f"lost_{name}": col("n_sold_out") * col(f"normal_{name}")
        for name in ("units", "revenue")
    }
    return (
        spells.filter(col("normal_units") >= 1)
        .withColumns(loss_cols)
        .drop("spell", "normal_revenue")
    )


def excess_stock(
    sales: DataFrame,
    stock: DataFrame,
    series_params: DataFrame,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Compute days of cover and stock in excess of ``cover_days`` of sales, per series and month with a stock count.

    Negative stock and negative mean sales are clipped to 0, and missing days are excluded. The excess is valued at
    list price.
    """
    daily = _combine_sales_and_stock(sales.select(*SERIES_DAY_KEYS, "units"), stock)
    monthly = daily.groupBy("series", month_start().alias("month_start")).agg(
        count("on_hand").alias("n_days"),
        F.sum(clip_lower("on_hand")).alias("held"),
        count("units").alias("n_sales_days"),
        clip_lower(F.sum("units")).alias("sold"),
    )
    mean_stock = try_divide("held", "n_days")
    mean_units = try_divide("sold", "n_sales_days")
    # Use a common denominator to avoid floating-point error when stock exactly covers sales.
    numerator = _as_decimal("held") * col("n_sales_days") - cover_days * _as_decimal(
        "sold"
    ) * col("n_days")
    excess = try_divide(
        clip_lower(numerator).cast("double"), col("n_days") * col("n_sales_days")
    )
    return (
        monthly.filter(col("n_days") > 0)
        .join(series_params.select("series", "price"), "series", "left")
        .select(
            "series",
            "month_start",
            "n_days",
            mean_stock.alias("mean_stock"),
            mean_units.alias("mean_units"),
            try_divide(mean_stock, mean_units).alias("days_of_cover"),
            excess.alias("excess_units"),
            (excess * finite_or_null("price")).alias("excess_value"),
        )
    )


def replenishment_orders(
    scores: DataFrame, stock: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Compute the order quantity for ``cover_days`` of demand and the projected stockout date, per run and series.

    Orders are placed on the scoring date. Demand is the random forest forecast in whole units. Stock is the latest
    count on or before that date, however old; without one, the order quantity and stockout date are null.
    """
    daily_forecast = struct(
        "ds", round_units(score_to_demand("score_rf")).alias("units")
    )
    runs = (
        deduplicate(scores, SCORE_KEY)
        .groupBy("run_id", "series")
        .agg(
            to_date(F.max("scored_at")).alias("ds"),
            sort_array(collect_list(daily_forecast)).alias("days"),
        )
    )
    horizon = F.filter(
        "days",
        lambda day: datediff(day.ds, "ds").between(1, cover_days)
        & day.units.isNotNull(),
    )
    quantities = [
        greatest(name, lit(0)).alias(name) for name in ("on_hand", "on_order")
    ]
    stock_counts = deduplicate(stock.filter(all_not_null("on_hand"))).select(
        *SERIES_DAY_KEYS,
        struct(col("ds").alias("stock_ds"), *quantities).alias("stock"),
    )

    # As-of join: union stock counts with runs and forward-fill. A count sorts before runs on the same date.
    asof_window = (
        Window.partitionBy("series")
        .orderBy("ds", "run_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs_with_stock = (
        union_panels(runs.withColumn("days", horizon), stock_counts)
        .withColumn("stock", last("stock", ignorenulls=True).over(asof_window))
        .filter(all_not_null("run_id"))
    )

    def accumulate_demand(acc: Column, day: Column) -> Column:
        demand = acc.demand + day.units
        runout_ds = coalesce(acc.runout_ds, when(demand > col("stock.on_hand"), day.ds))
        return struct(demand.alias("demand"), runout_ds.alias("runout_ds"))

    outlook = aggregate(
        "days", expr("struct(0L AS demand, date(NULL) AS runout_ds)"), accumulate_demand
    )
    return runs_with_stock.withColumn("outlook", outlook).select(
        "run_id",
        "series",
        col("ds").alias("order_ds"),
        size("days").cast("long").alias("n_days"),
        "outlook.demand",
        "stock.*",
        clip_lower(
            col("outlook.demand") - col("stock.on_hand") - col("stock.on_order")
        ).alias("order_units"),
        "outlook.runout_ds",
    )


def _combine_sales_and_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return one row per series and day present in either table, with the sales columns and ``on_hand``."""
    unioned = union_panels(sales, stock.select(*SERIES_DAY_KEYS, "on_hand"))
    return unioned.groupBy(*SERIES_DAY_KEYS).agg(
        *[F.max(name).alias(name) for name in unioned.drop(*SERIES_DAY_KEYS).columns]
    )


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(20,0)")
