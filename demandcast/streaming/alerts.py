"""Demand alerts raised as daily sales arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    floor,
    inline,
    struct,
    unix_date,
)

from demandcast.operators.alerts import BASELINE_DAYS, detect_demand_anomalies
from demandcast.operators.panel import SERIES_DAY_KEYS, drop_null_units
from demandcast.sources.schemas import DATE, DOUBLE, LONG, STRING, make_schema
from demandcast.streaming.runtime import Reader, StreamJob

ALERTS_SCHEMA = make_schema(
    series=STRING,
    ds=DATE,
    units=LONG,
    mean_28d=DOUBLE,
    std_28d=DOUBLE,
    direction=STRING,
)


def emit_demand_alerts(
    job: StreamJob, sales: DataFrame, threshold: float = 3
) -> Reader:
    """Append one row to ``alerts`` for each series and day with a sales spike or drop.

    A late row can complete the baseline of any past day, so state is never evicted. History is split into
    four-week blocks, each of which also includes the previous block. An incoming row therefore updates two state
    entries of at most 56 days, regardless of series length, and ``collect_set`` removes its duplicates.
    """
    block_id = floor(unix_date("ds") / BASELINE_DAYS)
    blocks = (
        drop_null_units(sales)
        .withColumn("block", explode(array(block_id, block_id + 1)))
        .groupBy("series", "block")
        .agg(collect_set(struct("ds", "units")).alias("days"))
    )
    alerts_table = job.table("alerts", ALERTS_SCHEMA, SERIES_DAY_KEYS)

    def append_new_alerts(batch_df: DataFrame) -> None:
        # Days carried over from the previous block lack a full 28-day baseline, so only one block evaluates each day.
        daily_sales = batch_df.select("series", "block", inline("days"))
        anomalies = detect_demand_anomalies(
            daily_sales, threshold, keys=["series", "block"]
        ).persist()
        try:
            if anomalies.count():
                alerts_table.insert_missing(anomalies)
        finally:
            anomalies.unpersist()

    job.on_changes("alerts", blocks, append_new_alerts)
    return alerts_table.read
