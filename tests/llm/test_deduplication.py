"""Test exact and near-duplicate detection against reference SQL and brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tablemend.llm import exact_dedup, hamming, queries, queries_sql, simhash
from tablemend.llm.components import connected_components
from tablemend.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_table, plan_of, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_in_id_order,
    generate_text,
    split_on_whitespace,
)


def _reference_simhash(text: str | None, width: int = 4) -> int:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in starts
    ]
    counts = Counter(hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in counts.items() if h >> bit & 1) > len(hashes)
    )


def _connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def _make_near_duplicate_fingerprints(n_copies: int, n_changed: int) -> np.ndarray:
    """Simulate the distinct fingerprints of copies of a 300-shingle text, each with ``n_changed`` shingles changed."""
    rng = np.random.default_rng(n_changed)
    votes = rng.choice([-1, 1], (300, 64)).sum(axis=0) + rng.normal(
        0, (2 * n_changed) ** 0.5, (n_copies, 64)
    )
    return np.unique(np.packbits(votes > 0, axis=1).view(np.int64))


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_exact_dedup_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_table(
        queries.exact_copies(spark, data_dir).toArrow(),
        run_sql(queries_sql.EXACT_DEDUP_SQL, data_dir),
    )


@pytest.mark.usefixtures("either_plan")
def test_exact_dedup_resolves_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_BYTES", 1)
    result_df = find_exact_duplicates(
        make_corpus_df(spark, [f"text {i % 600}" for i in range(900)])
    )
    assert collect_in_id_order(result_df, "keep_id") == [i % 600 for i in range(900)]


@pytest.mark.usefixtures("either_plan")
def test_exact_dedup_keeps_one_row_per_text_with_duplicate_rows_and_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (6, "a"),
        (5, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (8, ""),
        (9, "A"),
    ]
    ids, texts = zip(*rows)
    deduplicated = drop_exact_duplicates(make_corpus_df(spark, texts, ids)).collect()
    assert Counter(deduplicated) == Counter(
        [(5, "a"), (5, "b"), (None, "c"), (7, None), (9, "A")]
    )


def test_exact_dedup_filters_without_shuffle_when_duplicates_are_few(spark):
    assert ") Exchange" not in plan_of(
        drop_exact_duplicates(make_corpus_df(spark, ["a", "a", "b"]))
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_simhash(spark, width):
    actual = collect_in_id_order(
        make_corpus_df(spark, EDGE_CASE_TEXTS).withColumn(
            "bits", simhash.fingerprint(width)
        ),
        "bits",
    )
    assert [bits % 2**64 for bits in actual] == [
        _reference_simhash(text, width) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.usefixtures("either_plan")
def test_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS[:-1]
    for _ in range(5):
        words = generate_text(rng, n_words=700).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    hashes = [_reference_simhash(text) for text in texts]
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    expected = [
        (
            doc_id,
            f"{hashes[doc_id]:016x}",
            min(cluster),
            len(cluster),
            doc_id == min(cluster),
        )
        for cluster in _connected_components(range(len(texts)), near_pairs)
        for doc_id in cluster
    ]
    assert sorted(
        simhash.find_near_duplicates(make_corpus_df(spark, texts)).collect()
    ) == sorted(expected)
    assert any((hashes[row[0]] ^ hashes[row[2]]).bit_count() > 4 for row in expected)


def test_near_dedup_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    docs_df = make_corpus_df(
        spark,
        ["Some words", "some  words", "some  words", None, "", "other"],
        [2, 1, 1, None, 3, None],
    )
    assert Counter(simhash.drop_near_duplicates(docs_df).collect()) == Counter(
        [(1, "some  words"), (3, ""), (None, "other")]
    )


@pytest.mark.parametrize(
    ("tile_rows", "max_tiles", "n_blocks"),
    [(2048, 16, 5), (16, 99, 5), (16, 99, 7), (16, 9, 5)],
)
def test_skewed_buckets_preserve_connectivity_with_few_edges(
    spark, monkeypatch, tile_rows, max_tiles, n_blocks
):
    monkeypatch.setattr(simhash, "MAX_TILES", max_tiles)
    monkeypatch.setattr(hamming, "NEIGHBOURS", 3)
    monkeypatch.setattr(simhash, "MIN_TILE_ROWS", tile_rows)
    monkeypatch.setattr(simhash, "MAX_TILE_ROWS", tile_rows)
    monkeypatch.setattr(simhash, "_cheapest_block_count", lambda *_: n_blocks)
    rng = random.Random(2)
    skewed_nodes = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([1, 2, 2, 5])))
        for _ in range(400)
    }
    nodes = sorted(skewed_nodes | {rng.getrandbits(63) for _ in range(100)})
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": nodes})), 4
    ).collect()
    assert _connected_components(nodes, edges) == _connected_components(
        nodes, near_pairs
    )
    assert len(edges) < len(near_pairs) / 5


@pytest.mark.parametrize("max_distance", [0, 2, 4, 9])
@pytest.mark.parametrize("n_changed", [8, 30])
@pytest.mark.parametrize("split_cost", [1, 300])
def test_spanning_edge_components_match_brute_force(
    monkeypatch, max_distance, n_changed, split_cost
):
    monkeypatch.setattr(hamming, "PAIRS_PER_SPLIT_ROW", split_cost)
    nodes = _make_near_duplicate_fingerprints(1000, n_changed)
    adjacency = (
        np.bitwise_count((nodes[:, None] ^ nodes).view(np.uint64)) <= max_distance
    )
    edges = hamming.find_spanning_edges(np.zeros_like(nodes), nodes, max_distance)
    assert _connected_components(nodes, zip(*edges)) == _connected_components(
        nodes, nodes[np.argwhere(adjacency)].tolist()
    )


def test_large_near_duplicate_cluster_emits_few_edges_per_node(spark):
    nodes = _make_near_duplicate_fingerprints(150_000, 8)
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": nodes})), 4
    ).toArrow()
    members, roots = hamming.find_spanning_edges(np.zeros_like(nodes), nodes, 4)
    assert np.array_equal(
        np.union1d(edges["a"], edges["b"]), np.union1d(members, roots)
    )
    assert len(edges) < 12 * len(nodes)


@pytest.mark.parametrize("n_blocks", [5, 6, 9])
def test_four_bit_flips_leave_at_least_one_blocking_key_unchanged(n_blocks):
    rng = random.Random(3)
    masks = simhash.build_block_masks(n_blocks, 4)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_block_count_grows_with_corpus_size():
    assert [
        simhash._cheapest_block_count(10**power, 4) for power in (4, 7, 9, 11)
    ] == [5, 6, 7, 8]


def test_connected_components_converges_quickly_on_chain_and_star_graphs(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1000, 1500).selectExpr("id AS a", "-7L AS b")
    actual = (
        connected_components(chain_df.union(star_df))
        .groupBy("round", "name")
        .agg(F.min("node"), F.count("*"))
        .collect()
    )
    assert sorted(row[2:] for row in actual) == [(-7, 501), (0, 301)]
    assert max(row["round"] for row in actual) < 8
