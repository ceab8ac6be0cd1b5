"""Test batch job outputs and that jobs are idempotent, incremental and resumable."""

import csv
import datetime
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from demandcast import cli
from demandcast.jobs import features, sales
from demandcast.operators.panel import money_as_double
from demandcast.plans import dashboard as dashboard_plans
from demandcast.plans import evaluation, sql, stock
from demandcast.plans import sales as sales_plans
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources import schemas
from demandcast.sources.catalog import load
from demandcast.sources.files import read_options, write_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    make_df,
    physical_plan,
    run_sql,
    make_sales_df,
    collect_tuples,
)

RECEIVED_AT = datetime.datetime(2024, 4, 1)


@pytest.fixture
def deliveries(spark, awkward_dir):
    """Split the sales revisions into two batches that do not follow arrival order."""
    revisions = load(spark, awkward_dir, "sales_revisions")
    return [revisions.filter(col("revision_id") % 2 == parity) for parity in (0, 1)]


def test_file_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    lines = load(spark, awkward_dir, "sales_file_lines")
    sales.ingest_sales_files(lines.filter(col("line_no") < 15), str(tmp_path))
    _, rejected = sales.ingest_sales_files(lines, str(tmp_path))
    loaded = sales_plans.ingest_sales_files(spark, awkward_dir, str(tmp_path))
    assert_same_rows(loaded, run_sql(sales_plans.INGEST_SALES_FILES_SQL, awkward_dir))
    assert ("a.csv", 19, "2023-02-29,Tea,3,2.5,7.50", "date") in collect_tuples(
        rejected.read()
    )


def test_every_order_line_is_counted_or_quarantined(spark, awkward_dir, tmp_path):
    lines = load(spark, awkward_dir, "order_lines")
    daily, rejected = sales.roll_up_order_lines(lines, str(tmp_path))
    assert (
        sum(collect_column(daily, "n_lines")) + rejected.count()
        == lines.distinct().count()
    )
    assert all(row[row.reject_reason] is None for row in rejected.collect())


def test_revision_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, deliveries, tmp_path
):
    folders = []
    for batch in [*deliveries, deliveries[0]]:
        table = sales.upsert_daily_sales(
            load_sales_panel(spark, awkward_dir), batch, str(tmp_path)
        )
        folders.append(table.folders())
    merged = money_as_double(
        table.read().select(*schemas.SALES.names, "revision_id", "outcome")
    )
    assert_same_rows(merged, run_sql(sales_plans.UPSERT_DAILY_SALES_SQL, awkward_dir))
    assert folders[0] != folders[1] == folders[2]
    assert_same_rows(
        sales.get_revision_quarantine(spark, str(tmp_path)).read(),
        run_sql(
            "SELECT DISTINCT * FROM sales_revisions WHERE ds IS NULL OR series IS NULL",
            awkward_dir,
        ),
    )


def test_merge_reads_and_rewrites_only_affected_month_partition(spark, tmp_path):
    table = replace(
        sales.get_or_create_sales_table(
            make_sales_df(spark, {"a": [1] * 90}), str(tmp_path)
        ),
        max_folders=2,
    )
    january, february, march = table.folders()
    for partition_dir in (january, march):
        for part in Path(partition_dir).glob("*.parquet"):
            part.write_text("corrupted on purpose, so that reading it fails")
    sales.merge_revisions(
        table,
        make_df(
            spark,
            schemas.SALES_REVISIONS,
            [(1, RECEIVED_AT, day(31), "a", 9, None, None)],
        ),
    )
    assert table.folders()[:2] == [january, march] and february not in table.folders()
    assert (
        collect_column(spark.read.parquet(*table.folders()[2:]), "units")
        == [9] + [1] * 27
    )


@pytest.mark.parametrize(
    ("plan", "output", "fmt"),
    [
        (sales_plans.roll_up_order_lines, "daily", "parquet"),
        (evaluation.publish_prediction_table, "predictions", "csv"),
        (dashboard_plans.publish_dashboard, "dashboard/series_scorecard", "json"),
        (stock.replenishment_orders, "orders", "parquet"),
    ],
)
def test_rerun_does_not_duplicate_rows_in_output_files(
    spark, awkward_dir, tmp_path, plan, output, fmt
):
    def run_and_read():
        plan(spark, awkward_dir, str(tmp_path))
        return spark.read.load(
            str(tmp_path / output), fmt, recursiveFileLookup=True, **read_options(fmt)
        ).toArrow()

    first_result = run_and_read()
    assert len(first_result)
    assert_same_rows(run_and_read(), first_result)


def test_feature_refresh_rewrites_only_rows_affected_by_revision(spark, tmp_path):
    empty_params = make_df(spark, schemas.SERIES_PARAMS, [])
    features.write_features(
        make_sales_df(spark, {"a": [1] * 80, "b": [1] * 80}),
        empty_params,
        str(tmp_path),
    )
    revision = make_df(
        spark,
        schemas.SALES_REVISIONS,
        [(1, RECEIVED_AT, day(10), "a", None, None, None)],
    )
    changed = features.refresh_features(revision, empty_params, str(tmp_path))
    assert_same_rows(
        changed.select("series", "ds"), [("a", day(t)) for t in range(10, 46)]
    )


def test_feature_table_rebuild_discards_earlier_revisions(spark, tmp_path):
    empty_params = make_df(spark, schemas.SERIES_PARAMS, [])
    for t in range(2):
        features.write_features(
            make_sales_df(spark, {"a": [1, 1]}), empty_params, str(tmp_path)
        )
        revision = make_df(
            spark,
            schemas.SALES_REVISIONS,
            [(t, RECEIVED_AT, day(t), "a", 9, None, None)],
        )
        features.refresh_features(revision, empty_params, str(tmp_path))
    features_df, _ = features.read_features(spark, str(tmp_path))
    assert collect_column(features_df, "units") == [1, 9]


def test_feature_job_fails_on_null_sale_date(spark, tmp_path):
    null_date_sales = make_df(spark, schemas.SALES, [(None, "a", 1, None, None)])
    with pytest.raises(Exception, match="has no date"):
        features.write_features(
            null_date_sales, make_df(spark, schemas.SERIES_PARAMS, []), str(tmp_path)
        )
    assert not features.has_features(spark, str(tmp_path))


def test_csv_export_is_globally_sorted(spark, awkward_dir, tmp_path, as_at_scale):
    panel = load_sales_panel(spark, awkward_dir)
    for _ in range(2):
        sales.export_sorted_sales(panel, str(tmp_path / "export"), rows_per_file=250)
    keys = []
    for part in sorted((tmp_path / "export").rglob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            keys += [(row["ds"], row["series"]) for row in csv.DictReader(csv_file)]
    assert keys == sorted(
        (str(ds), series) for ds, series in collect_tuples(panel.select("ds", "series"))
    )
    numbered = money_as_double(sales.read_export(spark, str(tmp_path / "export")))
    assert "Window" not in physical_plan(numbered)
    assert_same_rows(
        numbered, run_sql(sales_plans.EXPORT_SORTED_SALES_SQL, awkward_dir)
    )


def test_cli_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "filter_series",
            "--data",
            awkward_dir,
            "--series",
            "one day",
            "--save",
            str(tmp_path / "one.json"),
        ]
    )
    lines = [
        line
        for part in (tmp_path / "one.json").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert [json.loads(line)["units"] for line in lines] == [5]


@pytest.mark.parametrize(
    ("command", "summary", "expected"),
    [
        (["residual_histogram", "--bins", "40"], "count(*)", 40),
        (["top_feature_report", "--top", "15"], "max(rank)", 15),
        (["top_correlated_features", "--top", "3"], "count(*)", 3),
        (["pacf", "--series", "returns"], "collect_set(series)", ["returns"]),
        (["resumable_forest_fit", "--trees", "2", "--output", "{}"], "max(n_trees)", 2),
        (
            ["multi_horizon_forecast", "--origin", "2023-11-30", "--output", "{}"],
            "string(min(ds))",
            "2023-12-07",
        ),
    ],
)
def test_cli_forwards_options_to_plan(
    spark, awkward_dir, tmp_path, command, summary, expected
):
    cli.main(
        [
            *(arg.format(tmp_path) for arg in command),
            "--data",
            awkward_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).selectExpr(summary).first()[0]
        == expected
    )


def test_cli_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_available_plans()) <= set(capsys.readouterr().out.split())
