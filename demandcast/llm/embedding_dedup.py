"""Semantic deduplication of embeddings by cosine similarity within k-means cells (Abbas et al., 2023).

Exact duplicates are collapsed first, so any number of copies is searched as one point. Link counts within a tight
cluster of near duplicates are derived from its size. All other pairs in a cell are compared in tiles of two blocks,
which spreads looser clusters across many tasks. Each tile emits a count per vector and just enough links to connect
its components, never the full list of pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from demandcast.llm.cliques import find_cliques
from demandcast.llm.components import connected_components
from demandcast.llm.frames import (
    broadcast_if_small,
    materialize_lookup_table,
    restore_columns,
    stash_columns,
)
from demandcast.llm.spherical_kmeans import CELL, CellIndex, unit_vectors
from demandcast.operators.partitioning import (
    TILE_KEYS,
    group_totals,
    replicate_to_tiles,
)
from demandcast.sources.workspace import materialize

MIN_COSINE = 0.98
DEFAULT_INDEX = CellIndex()

# For smaller cells, pairwise comparison is faster than a clique search. The result is the same either way.
_MIN_BLOCKS_FOR_CLIQUE = 4


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: CellIndex = DEFAULT_INDEX,
    block_size: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with a ``vec_id``, an ``embedding`` and a ``label``.

    Two rows are linked if they have the same label and dimension, share a cell of the ``index``, and have a
    double-precision cosine similarity of at least ``min_cosine``. ``n_links`` counts the other rows linked to a row,
    ``component_id`` is the smallest id in its connected component, and the rows with that id are ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Duplicate rows are preserved and linked to each other. A row with a null id is linked as usual, but is kept
    only if all ids in its component are null. Other columns pass through unless an output column has the same name.
    Empty input produces empty output.
    """
    rows = _with_dedup_keys(stash_columns(vectors, "vec_id", "embedding", "label"))
    distinct = (
        rows.filter("is_usable")
        .groupBy("key", "space", "embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
    )
    points = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    index_input = points.select(
        "node", col("key.first").alias("draw"), "space", "embedding", "copies"
    )
    members = index.assign(index_input, distance=math.sqrt(2 - 2 * min_cosine))
    matches = materialize(_compare_within_cells(members, min_cosine, block_size))

    labelled = rows.join(
        materialize_lookup_table(_label_components(points, matches), row_bytes=128),
        "key",
        "left",
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "vec_id"),
        }
    )
    flagged = labelled.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    return restore_columns(flagged, vectors, "n_links", "component_id", "kept")


def _with_dedup_keys(rows: DataFrame) -> DataFrame:
    """Add the ``is_usable`` flag, the comparison ``space`` (label and dimension) and an exact-duplicate ``key``."""
    # Spark orders NaN above infinity.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_usable = (
        col("label").isNotNull()
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
        & (size(array_compact("embedding")) == size("embedding"))
    )
    flagged = rows.withColumns(
        {
            "is_usable": coalesce(is_usable, lit(False)),
            "space": to_json(struct("label", size("embedding").alias("length"))),
        }
    )
    # Salt unusable rows with their ids so that a large number of null vectors does not create a hot key.
    hash_inputs = [
        "is_usable",
        "space",
        "embedding",
        when(~col("is_usable"), col("vec_id")),
    ]
    hashes = [
        xxhash64(lit(field), *hash_inputs).alias(field) for field in ("first", "second")
    ]
    return flagged.withColumn("key", struct(*hashes))


def _compare_within_cells(
    members: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return each linked ``node``'s matched row count (``reaches``) and local root (``leader``) per tile or clique."""
    cliques = find_cliques(
        members, min_cosine, min_cell_size=_MIN_BLOCKS_FOR_CLIQUE * block_size
    )
    sizes = group_totals(
        cliques,
        ["space", "clique"],
        F.sum("copies").alias("size"),
        F.min("node").alias("leader"),
    )
    clique_matches = cliques.join(sizes, ["space", "clique"]).withColumn(
        "reaches", col("size") - col("copies")
    )

    tiles = build_cell_tiles(members, cliques, block_size).groupBy(*CELL, *TILE_KEYS)
    tile_matches = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine),
        "node long, reaches long, leader long",
    )
    return tile_matches.union(clique_matches.select(*tile_matches.columns))


def build_cell_tiles(
    members: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Tile the materialized members so each pair in a cell is compared once, unless both are in its largest clique.

    A pair is counted elsewhere if its ``earlier`` lists share a cell or a clique. Cliques are encoded as negative ids.
    """
    node_cells = (
        members.groupBy("node")
        .agg(collect_list("cell").alias("cells"))
        .filter(size("cells") > 1)
    )
    clique_lookup = broadcast_if_small(
        cliques.select("node", "clique"), 32 * cliques.count()
    )
    entries = members.join(
        materialize_lookup_table(node_cells, row_bytes=256), "node", "left"
    ).join(clique_lookup, "node", "left")

    clique_counts = (
        members.join(clique_lookup, "node", "left").groupBy(*CELL, "clique").count()
    )
    largest = F.max(when(col("clique").isNotNull(), struct("count", "clique")))
    with_sizes = entries.join(
        group_totals(
            clique_counts, CELL, F.sum("count").alias("size"), largest.alias("largest")
        ),
        CELL,
    )

    # The largest clique's blocks are numbered last and paired only with blocks outside the clique.
    clique_size = coalesce("largest.count", lit(0))
    in_clique = col("clique") == col("largest.clique")
    n_clique_blocks = ceil(clique_size / block_size)
    n_other_blocks = ceil((col("size") - clique_size) / block_size)
    node_hash = xxhash64("node")
    group_ids = array_append(coalesce("cells", array("cell")), -1 - col("clique"))
    with_blocks = with_sizes.select(
        *CELL,
        "node",
        "embedding",
        "copies",
        F.filter(group_ids, lambda group_id: group_id < col("cell")).alias("earlier"),
        when(in_clique, n_other_blocks + pmod(node_hash, n_clique_blocks))
        .otherwise(pmod(node_hash, n_other_blocks))
        .alias("_block"),
        when(in_clique, n_other_blocks)
        .otherwise(n_other_blocks + n_clique_blocks)
        .alias("_blocks"),
    )
    return replicate_to_tiles(with_blocks.filter(col("_blocks") > 0), CELL)


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = unit_vectors(tile["embedding"])
    blocks = tile["_block"].to_numpy()
    row_block, column_block = (tile[key][0].as_py() for key in TILE_KEYS)
    rows = np.flatnonzero(blocks == row_block)
    columns = np.flatnonzero(blocks == column_block)
    is_link = vectors[rows] @ vectors[columns].T >= min_cosine
    if row_block == column_block:
        is_link = np.triu(is_link, 1)

    row_has_link = is_link.any(axis=1)
    column_has_link = is_link.any(axis=0)
    rows = rows[row_has_link]
    columns = columns[column_has_link]
    is_link = is_link[row_has_link][:, column_has_link]
    # A pair that shares several cells is counted only in the first.
    left, right = np.nonzero(
        is_link
        & ~_pairwise_overlap(tile["earlier"].take(rows), tile["earlier"].take(columns))
    )
    left, right = rows[left], columns[right]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    node_order = np.argsort(nodes)
    rank = np.argsort(node_order)
    roots = nodes[node_order][
        _local_component_roots(len(tile), rank[left], rank[right])
    ][rank]
    return pa.table({"node": nodes, "reaches": link_counts, "leader": roots}).filter(
        link_counts > 0
    )


def _pairwise_overlap(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix marking which lists in ``left`` share a value with which lists in ``right``."""
    common = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))

    def build_incidence_matrix(lists: pa.ChunkedArray) -> np.ndarray:
        parent_indices = np.asarray(pc.list_parent_indices(lists))
        values = np.asarray(pc.list_flatten(lists))
        matrix = np.zeros((len(lists), len(common)), np.float32)
        is_common = np.isin(values, common)
        matrix[
            parent_indices[is_common], np.searchsorted(common, values[is_common])
        ] = 1
        return matrix

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _label_components(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``key`` with at least one link."""
    roots = connected_components(
        matches.select(col("node").alias("a"), col("leader").alias("b"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("reaches").alias("reaches"))
    n_links = coalesce("reaches", lit(0)) + col("copies") - 1
    linked = (
        points.join(link_counts, "node", "left")
        .withColumn("n_links", n_links)
        .filter(col("n_links") > 0)
    )
    with_roots = linked.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = group_totals(
        with_roots, ["root"], F.min("least_id").alias("component_id")
    )
    return with_roots.join(components, "root").select("key", "n_links", "component_id")
