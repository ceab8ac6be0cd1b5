"""Late-arriving and restated daily sales. The last revision received takes precedence; ties go to the highest id."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from demandcast.functions.columns import all_not_null
from demandcast.operators.panel import SERIES_DAY_KEYS, union_panels
from demandcast.sources.schemas import LOCAL_TIME, LONG, SALES, STRING, make_schema

# Each row stores its current revision, so an older revision arriving out of order cannot overwrite it.
REVISED_SALES_SCHEMA = make_schema(
    SALES, revision_id=LONG, received_at=LOCAL_TIME, outcome=STRING, units_before=LONG
)


def get_revisions_missing_keys(revisions: DataFrame) -> DataFrame:
    """Return revisions that cannot be applied because their series or date is null."""
    return revisions.filter(~all_not_null(*SERIES_DAY_KEYS))


def get_latest_revisions(revisions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest revision per series and day, plus any ``extra_aggs``. Supports streaming input."""
    latest = F.max(
        struct("received_at", "revision_id", "units", "avg_price", "revenue")
    )
    daily = (
        revisions.filter(all_not_null(*SERIES_DAY_KEYS))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(latest.alias("_newest"), *extra_aggs)
    )
    return daily.select("*", "_newest.*").drop("_newest")


def merge_sales_by_precedence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named sales tables into one row per series and day, recording each row's ``source_table``.

    Later tables take precedence. Within a table, delivered files resolve to the last line of the last file by name,
    and revisions resolve to the latest revision. Rows with a null series or date are dropped.
    """
    ranked = [
        df.withColumn("_table", lit(priority))
        for priority, df in enumerate(tables.values())
    ]
    unioned = union_panels(*ranked).filter(all_not_null(*SERIES_DAY_KEYS))
    order_cols = [
        name
        for name in ("file_name", "line_no", "received_at", "revision_id")
        if name in unioned.columns
    ]
    top_record = F.max(struct("_table", *order_cols, "units", "avg_price", "revenue"))
    daily = (
        unioned.groupBy(*SERIES_DAY_KEYS)
        .agg(top_record.alias("_winner"))
        .select(*SERIES_DAY_KEYS, "_winner.*")
    )
    return daily.select(
        *SALES.names, lit(list(tables))[col("_table")].alias("source_table")
    )


def with_revision_columns(panel: DataFrame) -> DataFrame:
    """Add default revision columns so an unrevised sales panel matches ``REVISED_SALES_SCHEMA``."""
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in REVISED_SALES_SCHEMA[len(SALES) :]
    }
    return panel.withColumns({**null_cols, "outcome": lit("kept")})


def filter_newer_revisions(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Keep updates newer than any stored revision of their key, with the target row, if any, in ``before``."""
    before = target.select(
        *SERIES_DAY_KEYS, struct(*target.drop(*SERIES_DAY_KEYS).columns).alias("before")
    )
    is_newer = struct("received_at", "revision_id") > struct(
        "before.received_at", "before.revision_id"
    )
    return updates.join(before, list(SERIES_DAY_KEYS), "left").filter(
        col("before.revision_id").isNull() | is_newer
    )


def build_upsert_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``target``, matching ``REVISED_SALES_SCHEMA``.

    ``outcome`` and ``units_before`` are relative to the original delivery, however often a row is revised.
    """
    # Semi-join first to avoid shuffling the target when the updates are small enough to broadcast.
    matched = target.join(updates, list(SERIES_DAY_KEYS), "left_semi")
    outcome = col("before.outcome")
    upserts = filter_newer_revisions(updates, matched).withColumns(
        {
            "outcome": when(outcome.isin("kept", "updated"), "updated").otherwise(
                "inserted"
            ),
            "units_before": when(outcome == "kept", col("before.units")).otherwise(
                col("before.units_before")
            ),
        }
    )
    return upserts.select(*REVISED_SALES_SCHEMA.names)
