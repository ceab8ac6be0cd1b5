"""Tests for near-duplicate embedding grouping against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from demandcast.llm import plans
from demandcast.llm.cliques import find_cliques
from demandcast.llm.embedding_dedup import build_cell_tiles, embedding_groups
from demandcast.llm.spherical_kmeans import CellIndex
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
    write_parquet,
)
from tests.llm.corpus import assert_input_preserved

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]

EDGE_CASE_VECTORS = [
    *[([3.0, 4.0], label) for label in (0, 0, 1, None, None)],
    *[
        (vector, 0)
        for vector in (
            [30.0, 41.0],
            [-3.0, -4.0],
            [3.0, 4.0, 0.0],
            [3.0, 4.0, -0.0],
            [0.0, 1.0],
        )
    ],
    *[
        (vector, 0)
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [3.0, None],
            [None, 3.0, 4.0],
            [3.0, math.nan],
        )
        for _ in (1, 2)
    ],
    *[([sign * math.inf, 1.0], 0) for sign in (1, 1, -1, -1)],
]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids, previous_ids = np.arange(len(vectors)), None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, len(vectors)).min(axis=1),
            component_ids,
        )
    return [
        (n, int(adjacency[n].sum()) - 1, int(root), n == root)
        for n, root in enumerate(component_ids)
    ]


def create_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs just above and below the threshold, a long chain, and exact or near duplicates (a third of rows)."""
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(700, 64)))
    chain = np.pad(
        [[math.cos(step / 6), math.sin(step / 6)] for step in range(30)],
        [(0, 0), (0, 62)],
    )
    dense_cluster = np.vstack(
        [rotate_vectors(base[[0] * 600], 0.991, rng), base[[0] * 250]]
    )
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base, 0.9801, rng),
            rotate_vectors(base[:300], 0.9799, rng),
            chain,
            dense_cluster,
        ]
    )
    labels = (np.arange(len(vectors)) % 700 == 5).astype(int)
    order = rng.permutation(len(vectors))
    return vectors[order], labels[order]


def test_infinite_reach_matches_brute_force_in_deep_tree(spark, planted):
    index = CellIndex(cell_size=200, branching=4, reach=math.inf)
    groups_df = embedding_groups(
        create_vectors_df(spark, *planted), index=index, block_size=300
    )
    assert_same_rows(groups_df.select(*RESULT_COLUMNS), brute_force_dedup(*planted))


def test_default_reach_has_high_recall_and_no_false_positives(spark, planted):
    actual = np.array(
        sorted(
            collect_tuples(
                embedding_groups(
                    create_vectors_df(spark, *planted), index=CellIndex(32)
                ).select(*RESULT_COLUMNS)
            )
        )
    )
    expected_links = np.array(brute_force_dedup(*planted))[:, 1]
    assert (actual[:, 1] <= expected_links).all()
    assert (
        actual[expected_links < 3, 1].sum()
        >= 0.995 * expected_links[expected_links < 3].sum()
    )


@pytest.mark.parametrize(("topics", "directions"), [(1, 4), (1, 32), (6, 5)])
def test_maintains_recall_for_high_dimensional_low_rank_vectors(
    spark, topics, directions
):
    rng, vectors = np.random.default_rng(5), []
    for _ in range(topics):
        base = normalize_vectors(rng.normal(size=(900 // topics, directions)))
        axes, _ = np.linalg.qr(rng.normal(size=(384, directions)))
        vectors += [base @ axes.T, rotate_vectors(base, 0.9801, rng) @ axes.T]
    dataset = np.vstack(vectors), np.zeros(1800, int)
    actual = np.array(
        sorted(
            collect_tuples(
                embedding_groups(
                    create_vectors_df(spark, *dataset), index=CellIndex(64)
                ).select(*RESULT_COLUMNS)
            )
        )
    )
    expected_links = np.array(brute_force_dedup(*dataset))[:, 1]
    assert (actual[:, 1] <= expected_links).all() and actual[
        :, 1
    ].sum() >= 0.995 * expected_links.sum()


def test_index_prunes_comparisons_and_assigns_dense_cluster_to_one_cell(spark, planted):
    points_df = create_vectors_df(spark, *planted).selectExpr(
        "vec_id node", "xxhash64(vec_id) draw", "'' space", "embedding"
    )
    cell_sizes = np.array(
        [
            size
            for _, size in CellIndex(32)
            .assign(points_df, 0.2)
            .groupBy("cell")
            .count()
            .collect()
        ]
    )
    assert (
        (cell_sizes > 400).sum() == 1
        and cell_sizes.sum() < 2 * len(planted[0])
        and np.median(cell_sizes) < 64
    )


@pytest.mark.parametrize("scale", [1.0, 1e300])
def test_dense_clusters_with_border_points_and_duplicates_match_brute_force(
    spark, scale
):
    rng = np.random.default_rng(8)
    base = normalize_vectors(rng.normal(size=(200, 16)))
    neighbour = rotate_vectors(base[:1], 0.975, rng)
    clusters = [
        rotate_vectors(base[[0] * 120], cosine, rng)
        for cosine in (0.9999, 0.996, 0.995, 0.985)
    ]
    vectors = np.vstack(
        [
            base,
            *clusters,
            clusters[0][:40],
            rotate_vectors(neighbour[[0] * 300], 0.998, rng),
        ]
    )
    labels = np.arange(len(vectors)) % 9 // 8
    index = CellIndex(cell_size=100, branching=16, reach=math.inf)
    groups_df = embedding_groups(
        create_vectors_df(spark, vectors * scale, labels), index=index, block_size=50
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS), brute_force_dedup(vectors, labels)
    )


@pytest.mark.parametrize("n_others", [0, 30])
def test_tile_rows_grow_linearly_with_dense_cluster_size(spark, n_others):
    rng = np.random.default_rng(9)
    base = normalize_vectors(rng.normal(size=(1 + n_others, 16)))
    vectors = np.vstack([rotate_vectors(base[[0] * 2000], 0.999, rng), base[1:]])
    members_df = create_vectors_df(
        spark, vectors, np.zeros(len(vectors), int)
    ).selectExpr(
        "vec_id node",
        "xxhash64(vec_id) draw",
        "'' space",
        "0L cell",
        "embedding",
        "1L copies",
    )
    overlap_df = members_df.filter("node < 800")
    members_df = members_df.withColumn("cell", col("cell") + 1).union(overlap_df)
    cliques_df = find_cliques(members_df, 0.98, min_cell_size=100)
    assert sorted(node for (node,) in cliques_df.select("node").collect()) == list(
        range(2000)
    )
    assert build_cell_tiles(members_df, cliques_df, block_size=50).count() == (
        n_others and 2000 + n_others * (2000 // 50 + 1)
    )


def test_plan_matches_sql_reference_on_edge_case_vectors(spark, planted, tmp_path):
    rows = [*EDGE_CASE_VECTORS, *zip(planted[0][:900].tolist(), planted[1].tolist())]
    schema = DataType.fromDDL(VECTORS_SCHEMA.replace("double", "float"))
    write_parquet(
        tmp_path / "embeddings.parquet",
        schema,
        [(2**62 - n, *row) for n, row in enumerate(rows)],
    )
    expected = run_sql(plans.EMBEDDING_DUPLICATES_SQL, tmp_path)
    assert_same_rows(plans.embedding_duplicates(spark, str(tmp_path)), expected)


def test_handles_dirty_and_empty_tables(spark):
    rows = [
        (5, [1e300, 1e300], 0),
        (5, [1e300, 1e300], 0),
        (None, [1e-300, 1e-300], 0),
        (None, [1.0, 0.0], 0),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("key", "space", "node", "cell", "Kept", "n_links", "copies")
    }
    input_df = make_df(
        spark, VECTORS_SCHEMA, [*rows, (5, None, None), (None, None, None)]
    ).withColumns(conflicting_columns)
    groups_df = embedding_groups(input_df)
    assert_input_preserved(groups_df, input_df, *RESULT_COLUMNS[1:])
    expected = (
        [(5, 2, 5, True)] * 2
        + [(None, 2, 5, False), (5, 0, 5, True)]
        + [(None, 0, None, True)] * 2
    )
    assert_same_rows(groups_df.select(*RESULT_COLUMNS), expected)
    assert embedding_groups(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
