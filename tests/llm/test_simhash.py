"""Test SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from demandcast.llm import frames, pigeonhole, plans
from demandcast.llm.components import connected_components
from demandcast.llm.hamming_links import _split_oversized_buckets, hamming_links
from demandcast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import assert_same_rows, collect_column, make_df, collect_tuples
from tests.llm.corpus import (
    make_corpus_df,
    make_document,
    generate_text,
    create_dirty_corpus,
)


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(codes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in product(codes, codes)
        if ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def make_edge_case_hashes() -> list[int]:
    """Generate random walks flipping 1-4 bits per step, plus a dense cluster differing only in the lowest 16 bits."""
    rng, codes = random.Random(5), set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(8):
            code ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            codes.add(code)
    codes |= {code ^ rng.getrandbits(16) for _ in range(400)} | {0, 2**63, 2**64 - 1}
    return [code - 2**63 for code in sorted(codes)]


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, texts):
    codes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    groups = find_connected_components(codes, find_pairs_within_distance(codes, 2))
    assert_same_rows(
        plans.near_duplicates(spark, corpus_dir),
        [(n, f"{codes[n]:016x}", groups[n]) for n in codes],
    )


def test_groups_chains_dense_clusters_and_duplicates_without_broadcast(
    spark, monkeypatch, as_at_scale
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    hashes = make_edge_case_hashes() + make_edge_case_hashes()[:1] * 300
    codes = dict(zip(random.Random(1).sample(range(5000), len(hashes)), hashes))
    groups = find_connected_components(codes, find_pairs_within_distance(codes, 2))
    actual = group_fingerprints(make_df(spark, "doc_id long, code long", codes.items()))
    assert_same_rows(actual, [(n, codes[n], groups[n]) for n in codes])


@pytest.mark.parametrize(
    ("distance", "n_partitions"), [(0, None), (2, 2), (2, 3), (2, 5), (4, 3)]
)
def test_connectivity_is_preserved_across_partitions_splits_and_batches(
    spark, configure, monkeypatch, distance, n_partitions
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    codes = make_edge_case_hashes()
    edges = collect_tuples(
        hamming_links(
            make_df(spark, "code long", zip(codes)),
            distance,
            n_partitions,
            bucket_size=250,
        )
    )
    expected = find_pairs_within_distance(dict(zip(codes, codes)), distance)
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, expected
    )


def test_oversized_bucket_is_split_until_within_size_limit(spark):
    codes = spark.range(1 << 13).toDF("code")
    entries = codes.selectExpr(
        "*", "0L AS bucket", "-1L AS free_bits", "true AS is_member", "true AS is_probe"
    )
    sizes = [
        size
        for _, size in _split_oversized_buckets(entries, 2, bucket_size=128)
        .groupBy("bucket")
        .count()
        .collect()
    ]
    assert max(sizes) <= 128 and sum(sizes) == 9 << 13


def test_thresholds_are_allocated_to_partition_with_varying_bits(spark):
    rng = random.Random(2)
    varying_bits = sorted(rng.sample(range(63), 21))
    cluster = list(
        {sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(30_000)}
    )
    partitions = pigeonhole.fit_partitions(
        make_df(spark, "code long", zip(cluster)), len(cluster), 2
    )
    assert sorted(partitions[2].bits) == varying_bits
    costs = [
        partition.costs(np.array(cluster[:1], np.uint64), len(cluster))
        for partition in partitions
    ]
    assert pigeonhole.allocate_thresholds(costs).ravel().tolist() == [-1, -1, 2]


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).random((4, 50, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=4) if sum(allocation) == 3
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(list(costs)).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(4), i, allocation].sum(),
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(500, 700)] * 2
        + [(800, 800)]
    )
    edges += [(rng.randint(-300, -1), rng.randint(-300, -1)) for _ in range(200)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(make_df(spark, "a long, b long", edges))
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_deduplication_keeps_one_document_per_group(spark):
    original = generate_text(1, 5000)
    edited = generate_text(1, 5000) + " postscript"
    assert (fingerprint(original) ^ fingerprint(edited)).bit_count() <= 2
    texts = {
        4: edited,
        2: original,
        3: original.upper(),
        5: generate_text(2, 100),
        6: None,
        7: " ",
    }
    rows = [
        make_document(*pair)
        for pair in [*texts.items(), (5, texts[5]), (None, original)]
    ]
    assert collect_column(
        drop_near_duplicates(make_corpus_df(spark, rows)), "doc_id", "doc_id"
    ) == [2, 5, 6]


def test_rows_with_null_or_duplicate_ids_are_deduplicated_by_text(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    canonical_rows = [
        make_document(1, a),
        make_document(5, b),
        make_document(5, c),
        make_document(None, d),
    ]
    duplicate_rows = [
        make_document(5, a),
        make_document(5, b),
        make_document(6, c),
        make_document(None, b),
        make_document(None, d),
    ]
    assert_same_rows(
        drop_near_duplicates(make_corpus_df(spark, duplicate_rows + canonical_rows)),
        canonical_rows,
    )


def test_handles_dirty_and_empty_corpora(spark):
    groups = near_duplicate_groups(create_dirty_corpus(spark)).collect()
    assert len(groups) == create_dirty_corpus(spark).count()
    deduplicated = drop_near_duplicates(create_dirty_corpus(spark))
    assert deduplicated.columns == create_dirty_corpus(spark).columns
    component_by_code = {row.fingerprint % 2**64: row.component_id for row in groups}
    roots = find_connected_components(
        set(component_by_code),
        [
            (a, b)
            for a, b in product(component_by_code, component_by_code)
            if (a ^ b).bit_count() <= 2
        ],
    )
    actual = sorted(
        (roots[fingerprint(row.text or "")], row.doc_id)
        for row in deduplicated.collect()
    )
    assert actual == sorted(
        (root, component_by_code[root]) for root in set(roots.values())
    )
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()
