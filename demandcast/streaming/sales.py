"""Sales tables, updated incrementally from incoming files, the order feed and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from demandcast.functions.columns import all_not_null
from demandcast.jobs.sales import merge_revisions, get_or_create_sales_table
from demandcast.operators import orders, revisions
from demandcast.operators.panel import SERIES_DAY_KEYS
from demandcast.sources import sales_lines
from demandcast.sources.schemas import SALES
from demandcast.streaming.runtime import Reader, StreamJob, deduplicate_stream


def load_sales_files(job: StreamJob, lines: DataFrame) -> Reader:
    """Append valid lines to ``sales`` and invalid lines to ``quarantine``.

    Return a reader for the per-file ``load_report``.
    """
    parsed = sales_lines.parse_sales_lines(lines)
    job.append("sales", sales_lines.accepted_lines(parsed))
    job.append("quarantine", sales_lines.rejected_lines(parsed))
    return job.upsert("load_report", sales_lines.load_report(lines), ["file_name"])


def aggregate_daily_sales(job: StreamJob, lines: DataFrame) -> Reader:
    """Maintain ``daily`` totals per series. Late lines update their sale date's total, and duplicates are ignored."""
    sales = deduplicate_stream(orders.dated_lines(lines), ["line_id"])
    return job.upsert("daily", orders.daily_totals(sales), SERIES_DAY_KEYS)


def close_sales_weeks(
    job: StreamJob,
    lines: DataFrame,
    days_until_close: int = orders.DAYS_UNTIL_WEEK_CLOSES,
) -> Reader:
    """Maintain ``weekly`` totals as of each week's close, and append lines received after it to ``late_lines``.

    Lateness is derived from each line's own timestamps, because a watermark would make it depend on batching.
    """
    sales = lines.filter(all_not_null(*orders.SALE_COLUMNS))
    job.append(
        "late_lines",
        deduplicate_stream(sales.filter(orders.is_late(days_until_close)), ["line_id"]),
    )
    deduplicated = deduplicate_stream(
        sales.select("line_id", "sold_at", "received_at", *orders.SALE_COLUMNS),
        ["line_id"],
    )
    return job.upsert(
        "weekly",
        orders.weekly_totals_at_close(deduplicated, days_until_close),
        ["series", "week_start"],
    )


def apply_revisions(
    job: StreamJob, revision_stream: DataFrame, panel: DataFrame
) -> Reader:
    """Merge incoming revisions into the ``sales`` table, which is initialized from the panel.

    Revisions with a missing series or date go to ``quarantine``. Return a reader for the revised days, including
    ``n_revisions`` and ``units_before``.
    """
    job.append(
        "quarantine",
        deduplicate_stream(
            revisions.get_revisions_missing_keys(revision_stream), ["revision_id"]
        ),
    )
    sales_table = get_or_create_sales_table(panel, job.output_dir)
    deduplicated = deduplicate_stream(revision_stream, ["revision_id"])
    latest_revisions = revisions.get_latest_revisions(
        deduplicated, count("*").alias("n_revisions")
    )
    revisions_table = job.table("revisions", latest_revisions.schema, SERIES_DAY_KEYS)

    def merge_batch(batch_df: DataFrame) -> None:
        merge_revisions(sales_table, revisions_table.upsert(batch_df))

    def read_revised_days() -> DataFrame:
        counts = revisions_table.read().select(*SERIES_DAY_KEYS, "n_revisions")
        revised_sales = (
            sales_table.read()
            .filter(all_not_null("revision_id"))
            .join(counts, list(SERIES_DAY_KEYS))
        )
        return revised_sales.select(
            *SALES.names, "revision_id", "n_revisions", "units_before"
        )

    job.on_changes("sales", latest_revisions, merge_batch)
    return read_revised_days
