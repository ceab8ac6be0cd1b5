"""Partition vectors into cells by cosine similarity using hierarchical spherical k-means (Dhillon and Modha, 2001).

Each oversized cell gets its own centroids, fitted in a single task on a bounded sample. Centroids stay in a DataFrame
and are cogrouped with the cell's vectors, so the cell count scales with the data without collecting to the driver.
Vectors near a cell boundary are also assigned to the neighbouring cell.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from demandcast.llm.frames import materialize_lookup_table
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.workspace import materialize

CELL = ["space", "cell"]

_SAMPLE_PER_CENTROID = 32
_ITERATIONS = 10
_NUMBERS_PER_SLICE = 1 << 21
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class CellIndex:
    """Hierarchical index that partitions vectors into overlapping cells.

    Cells are split recursively, into at most ``branching`` children, until they hold about ``cell_size`` vectors. Each
    split is fitted on about 32 samples per centroid (up to 32 times ``branching``), then applied to all vectors.

    Only a fraction of the distance between two nearby vectors is perpendicular to a cell boundary; ``border_slopes``
    estimates the typical fraction. A pair is guaranteed to share a cell if its fraction is at most ``reach`` times
    that estimate. An infinite ``reach`` gives perfect recall at the cost of many more assignments per vector.
    """

    cell_size: int = 512
    branching: int = 512
    reach: float = 3.0

    def assign(self, points: DataFrame, distance: float) -> DataFrame:
        """Assign materialized points to cells, co-locating those within ``distance``. Emits a row per point and ``cell``.

        Each point needs a ``node``, a content hash ``draw``, a finite non-zero ``embedding`` and a ``space``. Cell IDs
        are scoped to a space, and all vectors in a space must have the same dimension.
        """
        max_space_size = (
            points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
        )
        members = points.withColumn("cell", lit(0).cast("long"))
        for level in range(
            math.ceil(math.log(max_space_size / self.cell_size, self.branching))
        ):
            members = materialize(self._split_crowded(members, level, distance))
        return members

    def _split_crowded(
        self, members: DataFrame, level: int, distance: float
    ) -> DataFrame:
        sizes = members.groupBy(*CELL).agg(
            count("*").alias("size"), F.sum(size("embedding")).alias("numbers")
        )
        oversized_cells = sizes.filter(col("size") > self.cell_size).select(
            *CELL,
            "size",
            least(ceil(col("size") / self.cell_size), lit(self.branching)).alias("k"),
            ceil(col("numbers") / _NUMBERS_PER_SLICE).alias("slices"),
        )
        oversized_cells = materialize_lookup_table(oversized_cells, row_bytes=256)
        to_reassign = members.join(oversized_cells, CELL)

        def fit(sample: pa.Table) -> pa.Table:
            vectors = unit_vectors(sample.sort_by("draw")["embedding"])
            centroids = _deduplicate_centroids(
                fit_centroids(vectors, sample["k"][0].as_py()), distance
            )
            margin_scales = np.minimum(
                1, self.reach * border_slopes(vectors, centroids)
            ).astype(np.float16)
            model = (
                sample.slice(0, 1)
                .select([*CELL, "slices"])
                .append_column("centroids", [[centroids.tobytes()]])
            )
            return model.append_column("across", [[margin_scales.tobytes()]])

        def assign_child_cells(rows: pa.Table, model: pa.Table) -> pa.Table:
            if not len(rows) or not len(model):
                return rows.drop_columns("slice")
            vectors = unit_vectors(rows["embedding"])
            centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
                -1, vectors.shape[1]
            )
            margin_scales = np.frombuffer(
                model["across"][0].as_py(), np.float16
            ).reshape(len(centroids), -1)
            # If two vectors are on opposite sides of a boundary, one is within half their separation of it.
            row_indices, children = nearby_centroids(
                vectors, centroids, distance / 2 * margin_scales.astype(np.float64)
            )
            cell_ids = rows["cell"][0].as_py() * self.branching + children + 1
            return (
                rows.drop_columns(["cell", "slice"])
                .take(row_indices)
                .append_column("cell", [cell_ids])
            )

        is_sampled = pmod(
            xxhash64("draw", lit(level)), "size"
        ) < _SAMPLE_PER_CENTROID * col("k")
        samples = repartition_by_keys(to_reassign.filter(is_sampled), CELL).groupBy(
            *CELL
        )
        models = samples.applyInArrow(
            fit, "space string, cell long, slices long, centroids binary, across binary"
        )
        replicated_models = models.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        salted = to_reassign.select(
            *members.columns, pmod("draw", "slices").alias("slice")
        )
        cogrouped = salted.groupBy(*CELL, "slice").cogroup(
            replicated_models.groupBy(*CELL, "slice")
        )
        unchanged = members.join(oversized_cells, CELL, "left_anti")
        return cogrouped.applyInArrow(assign_child_cells, members.schema).unionByName(
            unchanged
        )


def unit_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a float64 matrix with L2-normalised rows."""
    vectors = (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids, initialised from the first ``k`` vectors. Empty clusters are dropped."""
    centroids = vectors[:k]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(
            vectors, math.ceil(len(vectors) / _VECTORS_PER_BATCH)
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def border_slopes(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Estimate, per centroid pair, the typical fraction of a small displacement perpendicular to their boundary.

    For isotropic data this is ``1 / sqrt(dimension)``, which is used as a lower bound. Embeddings usually have a much
    lower intrinsic dimension, so the fraction is estimated from the within-cluster scatter of both cells.
    """
    batches = np.array_split(vectors, math.ceil(len(vectors) / _VECTORS_PER_BATCH))
    nearest = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    )
    projected_sse = np.zeros((len(centroids), len(centroids)))
    total_sse = np.zeros((len(centroids), 1))
    for cell in np.unique(nearest):
        residuals = vectors[nearest == cell]
        residuals -= residuals.mean(axis=0)
        proj = residuals @ centroids.T
        projected_sse[cell], total_sse[cell] = (
            np.square(proj - proj[:, [cell]]).sum(axis=0),
            np.square(residuals).sum(),
        )
    denominator = (total_sse + total_sse.T) * np.square(_pairwise_distances(centroids))
    ratios = np.divide(
        projected_sse + projected_sse.T,
        denominator,
        out=np.ones_like(denominator),
        where=denominator > 0,
    )
    return np.sqrt(np.clip(ratios, 1 / vectors.shape[1], 1))


def nearby_centroids(
    vectors: np.ndarray, centroids: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays pairing each vector with its nearest centroid and any whose boundary is within the margin."""
    thresholds = margins * _pairwise_distances(centroids)
    matches = []
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        cosines = vectors[start : start + _VECTORS_PER_BATCH] @ centroids.T
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= thresholds[cosines.argmax(axis=1)]
        )
        matches.append(np.argwhere(is_near) + (start, 0))
    vector_indices, centroid_indices = np.concatenate(matches).T
    return vector_indices, centroid_indices


def _pairwise_distances(centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))


def _deduplicate_centroids(centroids: np.ndarray, distance: float) -> np.ndarray:
    """Drop centroids that are within ``distance`` of one already selected.

    A large group of near duplicates attracts many centroids and would otherwise be assigned to all of them.
    """
    is_close = centroids @ centroids.T > 1 - distance**2 / 2
    selected_indices = []
    for i in range(len(centroids)):
        if not is_close[i, selected_indices].any():
            selected_indices.append(i)
    return centroids[selected_indices]
