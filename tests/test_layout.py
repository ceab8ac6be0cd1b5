"""Tests for partitioning by month and series bucket, and for incremental rewrites of published tables."""

import datetime
import re
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from demandcast import cli
from demandcast.jobs import features
from demandcast.operators.panel import money_as_double
from demandcast.plans import exploration
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources import files, outputs, schemas
from demandcast.sources.catalog import load
from demandcast.sources.layout import Layout, PanelFilter, SeriesStartDates
from tests.awkward_shop import REGULAR_SERIES
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    physical_plan,
    make_sales_df,
    make_sales_rows,
    collect_tuples,
)

LAYOUT = Layout(buckets=4)
HISTORY = {
    name: list(range(number, number + 90)) for number, name in enumerate(REGULAR_SERIES)
}
RECEIVED_AT = datetime.datetime(2024, 4, 1)


def bucket(series: str) -> int:
    return zlib.crc32(series.encode()) % LAYOUT.buckets


def folder(ds: datetime.date, series: str) -> str:
    return f"ds_month={ds.replace(day=1)}/series_bucket={bucket(series)}"


def list_data_files(path: Path) -> set[Path]:
    return {file.relative_to(path) for file in path.rglob("part-*")}


def get_partition_filters(df) -> str:
    (filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\], PushedFilters", physical_plan(df)
    )
    return filters


@pytest.fixture
def no_params(spark):
    return make_df(spark, schemas.SERIES_PARAMS, [])


@pytest.mark.parametrize("fmt", files.FORMATS)
def test_writes_one_sorted_file_per_month_and_bucket(spark, tmp_path, fmt):
    path = tmp_path / "sales"
    published_df = outputs.publish_table(
        make_sales_df(spark, HISTORY).repartition(5), str(path), fmt=fmt, layout=LAYOUT
    )
    assert_same_rows(published_df, make_sales_rows(HISTORY))
    expected = {folder(ds, series) for ds, series, *_ in make_sales_rows(HISTORY)}
    assert sorted(str(file.parent) for file in list_data_files(path)) == sorted(
        expected
    )

    first_partition_df = outputs.PublishedTable.at(spark, str(path)).read_parts(
        [min(expected)]
    )
    expected_keys = [
        (series, ds)
        for ds, series, *_ in make_sales_rows(HISTORY)
        if folder(ds, series) == min(expected)
    ]
    assert collect_tuples(first_partition_df.select("series", "ds")) == sorted(
        expected_keys
    )


@pytest.mark.parametrize(
    ("since", "before", "series"),
    [
        (day(45), None, None),
        (None, day(31), None),
        (day(31), day(33), ["Café", ""]),
        (None, None, []),
    ],
)
@pytest.mark.parametrize("series_as_frame", [False, True])
def test_panel_filter_prunes_partitions(
    spark, tmp_path, since, before, series, series_as_frame
):
    path = tmp_path / "sales"
    outputs.publish_table(make_sales_df(spark, HISTORY), str(path), layout=LAYOUT)
    names = REGULAR_SERIES if series is None else series
    in_period = [
        row
        for row in make_sales_rows(HISTORY)
        if (since or day(0)) <= row[0] < (before or day(99))
    ]
    expected = [row for row in in_period if row[1] in names]
    for file in list_data_files(path):
        if str(file.parent) not in {folder(*row[:2]) for row in expected}:
            (path / file).write_text("corrupted on purpose, so that reading it fails")
    if series_as_frame:
        series = make_df(spark, "series string", [(name,) for name in names * 2])
    assert_same_rows(
        outputs.read_published(spark, str(path), PanelFilter(since, before, series)),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, 0], ids=["few", "many"])
def test_series_start_dates_prune_months_per_bucket(
    spark, tmp_path, monkeypatch, as_at_scale, broadcast_bytes
):
    monkeypatch.setattr(
        "demandcast.sources.layout.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    path = tmp_path / "sales"
    one_per_bucket = {bucket(name): name for name in REGULAR_SERIES}.values()
    outputs.publish_table(make_sales_df(spark, HISTORY), str(path), layout=LAYOUT)
    starts = dict(zip(one_per_bucket, [day(70), None, day(40)]))
    expected = [
        row
        for row in make_sales_rows(HISTORY)
        if row[1] in starts and row[0] >= (starts[row[1]] or day(0))
    ]
    for file in list_data_files(path):
        if str(file.parent) not in {folder(*row[:2]) for row in expected}:
            (path / file).write_text("corrupted on purpose, so that reading it fails")
    start_dates = SeriesStartDates(
        make_df(spark, "series string, since date", starts.items())
    )
    result_df = outputs.read_published(
        spark, str(path), PanelFilter(series=start_dates)
    )
    assert ("Broadcast" in physical_plan(result_df)) == bool(broadcast_bytes)
    assert_same_rows(result_df, expected)


def test_series_filter_scans_one_bucket_of_exported_sales(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "export_partitioned_sales",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--buckets",
            "4",
        ]
    )
    series_df = exploration.filter_series(
        spark, awkward_dir, series="returns", sales_path=str(tmp_path / "partitioned")
    )
    assert re.search(
        rf"series_bucket#\d+ = {bucket('returns')}\)", get_partition_filters(series_df)
    )
    assert_same_rows(
        series_df, exploration.filter_series(spark, awkward_dir, series="returns")
    )


def test_layout_adds_no_shuffle_to_feature_job(
    spark, sample_dir, tmp_path, monkeypatch, as_at_scale
):
    written_dfs, table_writer = [], files.table_writer
    monkeypatch.setattr(
        files,
        "table_writer",
        lambda df, fmt: written_dfs.append(df) or table_writer(df, fmt),
    )
    series_params = load(spark, sample_dir, "series_params")
    features.write_features(
        load_sales_panel(spark, sample_dir),
        series_params,
        str(tmp_path / "features"),
        layout=LAYOUT,
    )
    assert re.findall("Exchange|Join", physical_plan(written_dfs[0])) == [
        "Exchange",
        "Exchange",
    ]


def test_layout_scales_buckets_accepts_empty_input_and_rejects_null_dates(
    spark, tmp_path
):
    assert [
        Layout.for_rows(n_rows).buckets for n_rows in (0, 10**6, 16 * 10**9)
    ] == [8, 8, 1000]
    assert outputs.publish_table(
        make_df(spark, schemas.SALES, []), str(tmp_path / "empty"), layout=LAYOUT
    ).isEmpty()
    with pytest.raises(Exception, match="without a date"):
        files.write_table(
            make_df(spark, schemas.SALES, [(None, "a", 1, 1.0, 1)]),
            str(tmp_path / "x"),
            layout=LAYOUT,
        )


def test_refresh_reads_one_bucket_and_rewrites_only_affected_months(
    spark, tmp_path, no_params
):
    path = tmp_path / "features"
    features.write_features(
        make_sales_df(spark, HISTORY), no_params, str(path), layout=LAYOUT
    )
    before = list_data_files(path)
    for file in before:
        if file.parent.name != f"series_bucket={bucket('Café')}":
            (path / file).write_text("corrupted on purpose, so that reading it fails")
    revision_df = make_df(
        spark,
        schemas.SALES_REVISIONS,
        [(1, RECEIVED_AT, day(10), "Café", 0, None, None)],
    )
    features.refresh_features(revision_df, no_params, str(path))
    after = list_data_files(path)
    assert {str(file.parent) for file in before ^ after} == {
        folder(day(10), "Café"),
        folder(day(45), "Café"),
    }

    assert (
        features.refresh_features(revision_df, no_params, str(path)).isEmpty()
        and list_data_files(path) == after
    )


def test_refresh_appends_new_days_without_scanning_old_months(
    spark, tmp_path, no_params
):
    path = tmp_path / "features"
    rows = make_sales_rows(
        {name: [t * t % 17 for t in range(300)] for name in REGULAR_SERIES}
    )
    existing_rows = [row for row in rows if row[0] < day(299)]
    new_rows = [row for row in rows if row[0] == day(299)]
    features.write_features(
        make_df(spark, schemas.SALES, existing_rows),
        no_params,
        str(path),
        layout=LAYOUT,
    )
    for file in list_data_files(path):
        if file.parts[0] < "ds_month=2022-08":
            (path / file).write_text("corrupted on purpose, so that reading it fails")
    revisions_df = make_df(
        spark,
        schemas.SALES_REVISIONS,
        [(n, RECEIVED_AT, *row) for n, row in enumerate(new_rows)],
    )
    added_df = features.refresh_features(revisions_df, no_params, str(path))
    rebuilt_df = features.write_features(
        make_df(spark, schemas.SALES, rows), no_params, str(tmp_path / "rebuilt")
    )
    assert_same_rows(added_df, rebuilt_df.filter(col("ds") == day(299)), tolerance=0)


@pytest.mark.parametrize("layout", [LAYOUT, None], ids=["by folder", "by file"])
def test_refresh_extends_lookback_when_recent_history_is_insufficient(
    spark, tmp_path, layout
):
    days = {
        "weekly": range(0, 400, 7),
        "paused": range(100),
        "one row short": [*range(100), *range(356, 400)],
        "just enough": [*range(100), *range(355, 400)],
        "young": range(380, 400),
        "starts later": range(395, 400),
        "moved": range(400),
        "new": [],
    }
    rows = {
        (name, t): (day(t), name, t * t % 17, 1.0, t)
        for name, offsets in days.items()
        for t in offsets
    }
    revised_rows = {(name, 390): (day(390), name, 99, 2.0, 198) for name in days}

    def make_series_params(department: str):
        return make_df(
            spark,
            "series string, department string",
            [("moved", department), ("young", "A"), ("new", "B")],
        )

    path = str(tmp_path / "features")
    features.write_features(
        make_df(spark, schemas.SALES, rows.values()),
        make_series_params("A"),
        path,
        layout=layout,
    )
    revisions = [(n, RECEIVED_AT, *row) for n, row in enumerate(revised_rows.values())]
    features.refresh_features(
        make_df(spark, schemas.SALES_REVISIONS, revisions),
        make_series_params("B"),
        path,
    )
    current_df = make_df(spark, schemas.SALES, (rows | revised_rows).values())
    rebuilt_df = features.write_features(
        current_df, make_series_params("B"), str(tmp_path / "rebuilt")
    )
    assert_same_rows(features.read_features(spark, path)[0], rebuilt_df, tolerance=0)
