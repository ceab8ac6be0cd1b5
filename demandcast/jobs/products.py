"""Store inputs for item-level models: the product dictionary and a sparse one-hot product vector per order line."""

from pyspark.sql import DataFrame

from demandcast.operators.dictionary import (
    build_dictionary,
    extend_dictionary,
    sparse_one_hot,
)
from demandcast.operators.panel import deduplicate
from demandcast.sources import outputs
from demandcast.sources.files import write_table


def encode_products(
    order_lines: DataFrame, path: str, keep_positions: bool = False
) -> tuple[DataFrame, DataFrame]:
    """One-hot encode products, then write and return the ``dictionary`` and ``lines`` tables at ``path``.

    Both tables are replaced together so that they stay consistent. Products are indexed by ascending ``sku_id``. With
    ``keep_positions``, previously stored products keep their indices, even if no longer sold, and new ones are appended.
    """
    spark = order_lines.sparkSession
    if keep_positions and outputs.is_published(spark, path):
        dictionary = extend_dictionary(
            spark.read.parquet(f"{path}/dictionary"), order_lines, "sku_id"
        )
    else:
        dictionary = build_dictionary(order_lines, "sku_id")
    with outputs.replacing(spark, path) as staging_dir:
        write_table(dictionary, f"{staging_dir}/dictionary")
        unique_lines = deduplicate(order_lines.select("line_id", "sku_id"), ["line_id"])
        write_table(
            sparse_one_hot(
                unique_lines, spark.read.parquet(f"{staging_dir}/dictionary"), "sku_id"
            ),
            f"{staging_dir}/lines",
        )
    return spark.read.parquet(f"{path}/dictionary"), spark.read.parquet(f"{path}/lines")
