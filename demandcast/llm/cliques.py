"""Find large groups of mutually linked vectors without pairwise comparisons.

By the triangle inequality, vectors within half the threshold angle of a common centre are within the threshold angle
of each other. One cosine similarity per vector therefore replaces all pairwise comparisons within such a *clique*.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    greatest,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from demandcast.llm.frames import broadcast_if_small, with_columns_evaluated_once
from demandcast.llm.spherical_kmeans import CELL, unit_vectors
from demandcast.sources.workspace import materialize

# The sample only estimates the centre. Every vector is tested against it; those that fail are compared pairwise.
_SAMPLE_PER_CELL = 256
_BYTES_PER_CELL = 256
# Prevents rounding errors from admitting a vector just outside the threshold.
_SAFETY_MARGIN = 1e-9

_CENTRES_SCHEMA = "space string, cell long, size long, centre array<double>"


def find_cliques(
    members: DataFrame, min_cosine: float, min_cell_size: int
) -> DataFrame:
    """Return ``space``, ``node``, ``copies`` and ``clique`` for the materialized members in each cell's densest region.

    Only cells with more than ``min_cell_size`` members are searched. The clique id is the cell id. A node that
    qualifies in several cells is assigned to the largest, so a cluster that spans a cell boundary stays one clique.
    """
    cell_sizes = members.groupBy(*CELL).agg(
        count("*").alias("size"), F.max(size("embedding")).alias("length")
    )
    large_cells = materialize(cell_sizes.filter(col("size") > min_cell_size))
    n_bytes = large_cells.agg(F.sum(_BYTES_PER_CELL + 8 * col("length"))).first()[0]
    if not n_bytes:
        return members.select(
            "space", "node", "copies", col("cell").alias("clique")
        ).filter(lit(False))

    def estimate_centre(sample: pa.Table) -> pa.Table:
        centre = _densest_direction(
            unit_vectors(sample.sort_by("draw")["embedding"]), min_cosine
        )
        return (
            sample.slice(0, 1)
            .select([*CELL, "size"])
            .append_column("centre", [[centre.tolist()]])
        )

    candidates = members.join(broadcast_if_small(large_cells, n_bytes), CELL)
    samples = candidates.filter(
        pmod(xxhash64("draw"), "size") < _SAMPLE_PER_CELL
    ).groupBy(*CELL)
    centres = materialize(samples.applyInArrow(estimate_centre, _CENTRES_SCHEMA))
    with_centres = with_columns_evaluated_once(
        members.join(broadcast_if_small(centres, n_bytes), CELL),
        scale=greatest(array_max("embedding"), -array_min("embedding")).cast("double"),
        scaled=transform("embedding", lambda value: value / col("scale")),
    )
    cosine = _dot("scaled", "centre") / sqrt(_dot("scaled", "scaled"))
    clique_members = with_centres.filter(
        cosine >= math.sqrt((1 + min_cosine) / 2) + _SAFETY_MARGIN
    )
    largest_cell = F.max(struct("size", "cell"))["cell"]
    return materialize(
        clique_members.groupBy("space", "node", "copies").agg(
            largest_cell.alias("clique")
        )
    )


def _densest_direction(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the mean direction of the highest-degree vector and its neighbours with non-negative cosine similarity."""
    is_near = (vectors @ vectors.T >= max(min_cosine, 0)) | np.eye(
        len(vectors), dtype=bool
    )
    total = vectors[is_near[is_near.sum(axis=1).argmax()]].sum(axis=0)
    return total / np.linalg.norm(total)


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
