"""Tests for sparse one-hot encoding with a dictionary that is never collected to the driver."""

import re

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col, count, count_if

from demandcast.jobs.products import encode_products
from demandcast.operators import dictionary
from demandcast.operators.encoding import MAX_CATEGORIES
from tests.helpers import assert_same_rows, make_df, physical_plan

LINES_SCHEMA = "line_id long, sku_id long"


def test_encoding_round_trips_above_dense_category_limit(spark, as_at_scale):
    n_products = 20 * MAX_CATEGORIES
    lines_df = spark.range(2 * n_products).withColumn(
        "sku_id", (col("id") % n_products - 9) * 7_000_000_001
    )
    products_df = dictionary.build_dictionary(lines_df, "sku_id")
    encoded_df = dictionary.sparse_one_hot(lines_df, products_df, "sku_id")
    decoded_df = dictionary.decode_sparse(
        encoded_df.drop("sku_id"), products_df, "sku_id"
    ).join(lines_df, "id")
    is_correct = (col("decoded") == col("sku_id")) & (
        dictionary.vector_size("indicators") == n_products
    )
    is_in_order = dictionary.active_indices("indicators") == array(
        col("id") % n_products
    )
    assert (
        decoded_df.agg(count("*"), count_if(is_correct & is_in_order)).first()[:]
        == (2 * n_products,) * 2
    )
    assert not re.search(
        "Python|Arrow|LocalTableScan|Broadcast|SinglePartition",
        physical_plan(decoded_df),
    )
    assert not encoded_df.schema["indicators"].metadata


def test_strings_match_exactly_and_unknown_values_encode_as_zero_vectors(spark):
    names_df = dictionary.build_dictionary(
        make_df(spark, "name string", [("b",), ("B",), ("",), ("b",), (None,)]), "name"
    )
    df = make_df(
        spark, "position int, name string", enumerate(["b", "", "B", "new", None])
    )
    decoded_df = dictionary.decode_sparse(
        dictionary.sparse_one_hot(df, names_df, "name"), names_df, "name"
    )
    assert [tuple(row) for row in decoded_df.orderBy("position").collect()] == [
        (0, "b", SparseVector(3, {2: 1}), "b"),
        (1, "", SparseVector(3, {0: 1}), ""),
        (2, "B", SparseVector(3, {1: 1}), "B"),
        (3, "new", SparseVector(3, {}), None),
        (4, None, SparseVector(3, {}), None),
    ]


def test_mllib_trains_on_stored_vectors(spark, tmp_path):
    lines_df = make_df(spark, LINES_SCHEMA, [(n, 10 * (n % 3)) for n in range(30)])
    _, encoded_df = encode_products(lines_df, str(tmp_path / "products"))
    model = LinearRegression(
        featuresCol="indicators", labelCol="sku_id", fitIntercept=False
    ).fit(encoded_df)
    assert list(model.coefficients) == pytest.approx([0, 10, 20], abs=1e-6)


def test_keep_positions_preserves_existing_indices(spark, tmp_path):
    path = str(tmp_path / "products")
    new_lines_df = make_df(spark, LINES_SCHEMA, [(3, 9), (3, 9), (4, 1), (5, 7)])
    encode_products(
        make_df(spark, LINES_SCHEMA, [(1, 9), (2, 5)]), path, keep_positions=True
    )
    products_df, encoded_df = encode_products(new_lines_df, path, keep_positions=True)
    assert_same_rows(products_df, [(5, 0), (9, 1), (1, 2), (7, 3)])
    assert_same_rows(
        encoded_df.select("line_id", dictionary.active_indices("indicators")),
        [(3, [1]), (4, [2]), (5, [3])],
    )
    assert_same_rows(encode_products(new_lines_df, path)[0], [(1, 0), (7, 1), (9, 2)])


def test_all_null_skus_produce_empty_vectors(spark, tmp_path):
    products_df, encoded_df = encode_products(
        make_df(spark, LINES_SCHEMA, [(1, None)]), str(tmp_path / "products")
    )
    assert products_df.isEmpty() and encoded_df.first().indicators == SparseVector(
        0, {}
    )


def test_skew_join_splits_hot_key_across_tasks(spark, tmp_path, configure, as_at_scale):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    lines_df = spark.range(20_000).selectExpr("id", "if(id % 20 > 0, 7, id) AS sku_id")
    dictionary.build_dictionary(lines_df, "sku_id").write.parquet(
        str(tmp_path / "dictionary")
    )
    encoded_df = dictionary.sparse_one_hot(
        lines_df, spark.read.parquet(str(tmp_path / "dictionary")), "sku_id"
    )
    assert len(encoded_df.collect()) == 20_000 and "skew=true" in physical_plan(
        encoded_df
    )
