"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from taskloom.llm import near_duplicates
from taskloom.llm.components import connected_components
from taskloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from taskloom.llm.shingles import TRIM_CHARS
from taskloom.llm.weighted_minhash import WeightedMinHash
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_prose,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: list[str | None], idf_power: float) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = [
            word
            for token in text.split()
            if (word := token.casefold().strip(TRIM_CHARS))
        ]
        return Counter(
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        )

    texts = [text or "" for text in texts]
    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: (1 + math.log((1 + len(counts)) / (1 + n))) ** idf_power
        for shingle, n in doc_freq.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in shingles.items())
        for text, shingles in counts.items()
    }

    def is_near_duplicate(a: str, b: str) -> bool:
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        return (
            a == b
            or intersection > 0
            and intersection
            >= 0.8 * (total_weights[a] + total_weights[b] - intersection)
        )

    pairs = combinations(range(len(texts)), 2)
    return find_connected_components(
        range(len(texts)),
        [(i, j) for i, j in pairs if is_near_duplicate(texts[i], texts[j])],
    )


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    minhash = WeightedMinHash(bands=1000, rows=4)
    elements = np.arange(600)
    left = rng.uniform(0.2, 9, 600)
    right = left * rng.choice([0.3, 1, 1, 2], 600)
    collision_rate = (
        minhash.samples(elements, left) == minhash.samples(elements[::-1], right[::-1])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 200)),
        (500, 500),
        (100, 300),
    ]
    roots_df = connected_components(
        create_small_table(spark, edges, "a BIGINT, b BIGINT")
    ).table
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("pivot_pool", [near_duplicates.PIVOT_POOL, 8])
def test_clusters_match_brute_force(spark, monkeypatch, pivot_pool):
    monkeypatch.setattr(near_duplicates, "PIVOT_POOL", pivot_pool)
    rng = random.Random(5)
    base_text = generate_prose(1, 200)
    long_text = generate_prose(2, 20_000)
    variants = [
        replace_words(
            base_text, *rng.sample(range(200), rng.randint(1, 5)), mark=f"m{n % 9}"
        )
        for n in range(45)
    ]
    edit_chain = [
        replace_words(generate_prose(3, 200), *range(10, 10 + 20 * n, 10))
        for n in range(6)
    ]
    overlapping_texts = [
        generate_prose(10 + n, 60) + generate_prose(4, 100) for n in range(5)
    ]
    short_texts = ["Two words", "two  WORDS!", "two others", "?!", "!?"]
    texts = [
        *variants,
        *[base_text] * 20,
        *edit_chain,
        *overlapping_texts,
        long_text,
        replace_words(long_text, 7),
        *short_texts,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)

    config = NearDuplicateConfig()
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), config
    ).collect()
    expected = brute_force_clusters(texts, config.idf_power)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert sorted(row.doc_id for row in actual if row.kept) == sorted(
        set(expected.values())
    )
    assert len({expected[texts.index(text)] for text in edit_chain}) == 1
    assert 1 < len({expected[texts.index(text)] for text in variants}) < 30


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (2, generate_prose(1)),
        (3, generate_prose(3)),
        (None, generate_prose(3)),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_deduplicates_identical_buckets_and_prunes_non_candidate_members(spark):
    buckets = {**dict.fromkeys(range(20), (1, 2, 3)), 20: (1, 2), 21: (1, 4), 22: (4,)}
    common_weights = {1: 100.0, 2: 95.0, 3: 85.0, 4: 89.0}
    rows = [
        (bucket, node, 100.0, common_weights[node], 1.0, [0], node)
        for bucket, nodes in buckets.items()
        for node in nodes
    ]
    profile_schema = "node BIGINT, total DOUBLE, common DOUBLE, lightest DOUBLE, parity ARRAY<BIGINT>"
    members_df = create_small_table(
        spark, rows, f"bucket BIGINT, {profile_schema}, root BIGINT"
    )
    unresolved_buckets = near_duplicates._find_unresolved_buckets(members_df)
    assert sorted(row.bucket for row in unresolved_buckets.table.collect()) == [
        0,
        20,
        21,
    ]
    candidates = (
        near_duplicates._filter_candidate_members(members_df, unresolved_buckets, 0.8)
        .select("bucket", "node")
        .collect()
    )
    assert sorted(candidates) == [(0, 1), (0, 2), (20, 1), (20, 2), (21, 1), (21, 4)]


def test_large_bucket_is_chunked_without_losing_pivot_pairs(spark):
    # Even nodes share one bitmap and odd nodes share its complement. All nodes >= 10 belong to one cluster.
    profile_exprs = (
        "id AS node",
        "100D AS total",
        "100D AS common",
        "1D AS lightest",
        "array_repeat(-(id % 2), 8) parity",
    )
    bucket_exprs = ("7L AS bucket", "2000L AS size", "10L AS largest", "10L AS others")
    members_df = spark.range(0, 2000, numPartitions=2).selectExpr(
        *profile_exprs, *bucket_exprs, "least(id, 10) AS root"
    )
    no_pivots_df = members_df.filter("node = 10").replace(7, 8, "bucket")
    chunks_df = near_duplicates._chunk_buckets(
        members_df.union(no_pivots_df), near_duplicates._select_pivots(members_df, 1)
    )
    assert chunks_df.count() == math.ceil(2000 / near_duplicates.BUCKET_CHUNK_SIZE) + 1
    prefiltered_rows = near_duplicates._prefilter_pivots(chunks_df, 0.8).collect()
    expected = [
        (7, node, node < 10, list(range(node % 2, min(node, 10), 2)))
        for node in range(2000)
    ]
    actual = sorted(
        (row.bucket, row.node, row.is_pivot, sorted(row.pivots))
        for row in prefiltered_rows
    )
    assert actual == [*expected, (8, 10, False, [])]
