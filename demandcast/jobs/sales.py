"""Jobs that maintain the sales tables: file ingestion, order rollups, revision upserts and exports."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from demandcast.concurrency import run_concurrently
from demandcast.operators import orders, revisions
from demandcast.operators.ordering import sort_panel
from demandcast.operators.panel import SERIES_DAY_KEYS, deduplicate, within_bounds_of
from demandcast.sources import sales_lines, schemas
from demandcast.sources.files import (
    conform_to_schema,
    create_local_dataframe,
    read_sales,
)
from demandcast.sources.layout import NO_FILTER, PanelFilter
from demandcast.sources.outputs import is_published, publish_table, read_published
from demandcast.sources.schemas import LONG, STRING, make_schema
from demandcast.sources.stored_table import StoredTable
from demandcast.sources.workspace import materialize

EXPORT_FILE_ROWS = 5_000_000


def ingest_sales_files(
    raw_lines: DataFrame, output_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Load valid lines into ``sales`` and invalid lines into ``quarantine``, skipping any already ingested."""
    spark = raw_lines.sparkSession
    key = sales_lines.LINE_KEY
    sales_table = StoredTable(
        spark, f"{output_dir}/sales", sales_lines.ACCEPTED_LINES, key
    )
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", sales_lines.REJECTED_LINES, key
    )
    parsed = materialize(sales_lines.parse_sales_lines(raw_lines))
    file_filter = within_bounds_of(raw_lines, "file_name")
    run_concurrently(
        spark,
        [
            partial(
                sales_table.insert_missing,
                sales_lines.accepted_lines(parsed),
                among=file_filter,
            ),
            partial(
                quarantine_table.insert_missing,
                sales_lines.rejected_lines(parsed),
                among=file_filter,
            ),
        ],
    )
    return sales_table, quarantine_table


def roll_up_order_lines(order_lines: DataFrame, output_dir: str) -> list[DataFrame]:
    """Overwrite ``daily`` with daily totals and ``quarantine`` with lines that are not valid sales. Return both."""
    return run_concurrently(
        order_lines.sparkSession,
        [
            partial(
                publish_table,
                orders.roll_up_order_lines(order_lines),
                f"{output_dir}/daily",
                schemas.ORDER_DAYS,
            ),
            partial(
                publish_table,
                orders.unusable_lines(order_lines),
                f"{output_dir}/quarantine",
            ),
        ],
    )


def get_or_create_sales_table(panel: DataFrame, output_dir: str) -> StoredTable:
    """Return the ``sales`` table that revisions are merged into, initializing it from the panel on the first run."""
    table = StoredTable(
        panel.sparkSession,
        f"{output_dir}/sales",
        revisions.REVISED_SALES_SCHEMA,
        SERIES_DAY_KEYS,
        by_month="ds",
    )
    if not table.exists():
        table.insert_missing(revisions.with_revision_columns(panel))
    return table


def merge_revisions(sales: StoredTable, winners: DataFrame) -> DataFrame:
    """Upsert one revision per series and day, and return the changed rows.

    Only the affected month partitions are read, and only changed rows are written.
    """
    return sales.upsert(
        revisions.build_upsert_rows(sales.read(parts_of=winners), winners)
    )


def get_revision_quarantine(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table for revisions with a missing series or date."""
    return StoredTable(
        spark, f"{output_dir}/quarantine", schemas.SALES_REVISIONS, ["revision_id"]
    )


def quarantine_revisions(delivered: DataFrame, output_dir: str) -> None:
    """Insert revisions with a missing series or date into the quarantine table, skipping duplicates."""
    invalid_revisions = revisions.get_revisions_missing_keys(delivered).distinct()
    get_revision_quarantine(delivered.sparkSession, output_dir).insert_missing(
        invalid_revisions
    )


def upsert_daily_sales(
    panel: DataFrame, delivered: DataFrame, output_dir: str
) -> StoredTable:
    """Upsert revisions into the sales table. They may arrive out of order, across runs or more than once."""
    sales = get_or_create_sales_table(panel, output_dir)
    run_concurrently(
        panel.sparkSession,
        [
            partial(merge_revisions, sales, revisions.get_latest_revisions(delivered)),
            partial(quarantine_revisions, delivered, output_dir),
        ],
    )
    return sales


def read_sales_panel(
    spark: SparkSession, path: str, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Read one row per series and day from ``path``, which may hold plain files or any job's sales table."""
    table = StoredTable.find(spark, path)
    if is_published(spark, path):
        df = read_published(spark, path, selection)
    else:
        df = selection.of(table.read() if table else read_sales(spark, path))
    if "line_no" in df.columns:
        return conform_to_schema(
            revisions.merge_sales_by_precedence({path: df}), schemas.SALES, path
        )
    conformed_df = conform_to_schema(df, schemas.SALES, path)
    return conformed_df if table else deduplicate(conformed_df)


def export_sorted_sales(
    panel: DataFrame, path: str, rows_per_file: int = EXPORT_FILE_ROWS
) -> None:
    """Overwrite the CSV export. Rows are sorted by date and series when the files are read in name order."""
    publish_table(sort_panel(panel), path, schemas.SALES, "csv", rows_per_file)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add ``row_no``, the 1-based row number across its files in name order."""
    # Each file is read by a single task, so its rows get consecutive ids.
    position_columns = {
        "_file": col("_metadata.file_name"),
        "_met": monotonically_increasing_id(),
    }
    df = materialize(read_published(spark, path).withColumns(position_columns))
    # Safe to collect: one row per file is no larger than the file listing the driver already holds for the scan.
    file_stats = sorted(df.groupBy("_file").agg(F.min("_met"), count("*")).collect())
    start_rows = accumulate((row_count for _, _, row_count in file_stats), initial=1)
    offsets = [
        (file_name, start_row - min_id)
        for (file_name, min_id, _), start_row in zip(file_stats, start_rows)
    ]
    joined_df = df.join(
        create_local_dataframe(spark, offsets, make_schema(_file=STRING, _shift=LONG)),
        "_file",
    )
    return joined_df.select(
        (col("_met") + col("_shift")).alias("row_no"), *schemas.SALES.names
    )
