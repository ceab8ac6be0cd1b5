"""Check that per-task memory use, input size and data transfer stay bounded as tables grow."""

import pyarrow.parquet as pq
import pytest

from demandcast.jobs import features
from demandcast.sources import files, outputs, schemas
from demandcast.sources.layout import Layout
from demandcast.sources.workspace import materialize_as_parquet
from tests.helpers import assert_same_rows, make_df, make_sales_df, collect_tuples

HISTORY = {
    f"series {number:02}": list(range(number, number + 50)) for number in range(40)
}


@pytest.fixture
def series_params(spark):
    return make_df(
        spark,
        schemas.SERIES_PARAMS,
        [(name, f"floor {name[-2]}", 1, 1.0, 1.0, 0.0) for name in HISTORY],
    )


def read_series_dates(file) -> list[tuple]:
    return collect_tuples(
        pq.ParquetFile(file).read(["series", "ds"]).select(["series", "ds"])
    )


@pytest.fixture
def examples(spark):
    return spark.range(2000).selectExpr(
        "id", "array(double(id % 7)) AS inputs", "id % 7 AS target"
    )


def count_partitions_and_rows(_, df) -> tuple[int, int]:
    return df.rdd.getNumPartitions(), df.count()


@pytest.mark.parametrize("units", [{}, {"": [0, None, -3]}])
def test_materialize_as_parquet_preserves_rows(spark, units):
    assert_same_rows(
        materialize_as_parquet(make_sales_df(spark, units)), make_sales_df(spark, units)
    )


def test_large_bucket_is_split_across_tasks_and_stays_sorted(
    spark, tmp_path, monkeypatch, series_params
):
    sales_df = make_sales_df(spark, HISTORY)
    path = tmp_path / "shared"
    unsplit_df = features.write_features(
        sales_df, series_params, str(tmp_path / "whole"), layout=Layout(2)
    )
    monkeypatch.setattr("demandcast.sources.layout.ROWS_PER_TASK", 250)
    assert_same_rows(
        features.write_features(sales_df, series_params, str(path), layout=Layout(2)),
        unsplit_df,
        tolerance=0,
    )
    partition_dirs = list(path.glob("ds_month=*/series_bucket=*"))
    assert len(partition_dirs) == 4
    for partition_dir in partition_dirs:
        keys_by_file = [
            read_series_dates(file) for file in sorted(partition_dir.glob("part-*"))
        ]
        assert max(len({series for series, _ in keys}) for keys in keys_by_file) <= 7
        assert sum(keys_by_file, []) == sorted(sum(keys_by_file, []))


def test_csv_features_are_split_into_sorted_files_of_bounded_size(
    spark, tmp_path, monkeypatch, series_params
):
    monkeypatch.setattr(features, "CSV_FILE_ROWS", 200)
    sales_df = make_sales_df(spark, HISTORY | {"two\nlines": [1] * 50})
    path = str(tmp_path / "csv")
    features.write_features(sales_df, series_params, path, "csv")
    table = outputs.PublishedTable.at(spark, path)
    keys_by_file = [
        collect_tuples(table.read_parts([file]).select("series", "ds"))
        for file in table.files()
    ]
    assert max(map(len, keys_by_file)) <= 200 and sum(keys_by_file, []) == sorted(
        collect_tuples(sales_df.select("series", "ds"))
    )
    parquet_df = features.write_features(
        sales_df, series_params, str(tmp_path / "parquet")
    )
    assert_same_rows(features.read_features(spark, path)[0], parquet_df, tolerance=0)


def test_large_panel_range_partitions_are_sized_by_row_count(
    spark, tmp_path, monkeypatch, series_params
):
    monkeypatch.setattr("demandcast.operators.features.ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    sales_df = make_sales_df(spark, HISTORY)
    path = tmp_path / "features"
    features.write_features(sales_df, series_params, str(path))
    keys_by_file = [read_series_dates(file) for file in sorted(path.glob("part-*"))]
    assert max(map(len, keys_by_file)) <= 150 and sum(keys_by_file, []) == sorted(
        collect_tuples(sales_df.select("series", "ds"))
    )
