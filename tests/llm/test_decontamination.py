"""Tests that leak detection matches a brute-force comparison of every window with every benchmark item."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from taskloom.llm import decontamination
from taskloom.llm.decontamination import (
    HammingIndex,
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from taskloom.llm.shingles import shingle_texts
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_prose(500 + n, words) for n, words in enumerate([14, 25, 25, 40, 60])
] + ["just two", "", None]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "item_id BIGINT, text STRING")
    )


def max_similarity(text: str, item: str, config: ContaminationConfig) -> float:
    def get_shingles(content: str) -> list[tuple[int, int]]:
        shingles = shingle_texts(pa.array([content]), config.shingle_words)
        return list(zip(shingles.hashes.tolist(), shingles.characters.tolist()))

    def get_weights(shingles: list) -> Counter:
        return Counter(
            {value: weight * n for (value, weight), n in Counter(shingles).items()}
        )

    def simhash(weights: Counter) -> int:
        votes = (
            sum(w if value >> bit & 1 else -w for value, w in weights.items())
            for bit in range(64)
        )
        return sum((vote > 0) << bit for bit, vote in enumerate(votes))

    text_shingles = get_shingles(text)
    window_size = len(get_shingles(item))
    item_weights = get_weights(get_shingles(item))
    best = 0
    for start in range(max(len(text_shingles) - window_size, 0) + 1):
        window_weights = get_weights(text_shingles[start : start + window_size])
        similarity = (window_weights & item_weights).total() / max(
            (window_weights | item_weights).total(), 1
        )
        if similarity < config.threshold:
            continue
        if (
            config.radius is None
            or (simhash(window_weights) ^ simhash(item_weights)).bit_count()
            <= config.radius
        ):
            best = max(best, similarity)
    return best


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (17, 6), (9, 5)])
def test_hamming_index_returns_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    queries = [
        value
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for value in fingerprints
    ]
    matches = HammingIndex(
        np.array(fingerprints, np.uint64), radius, blocks
    ).within_radius(np.array(queries, np.uint64))
    pairs = [
        [(query ^ value).bit_count(), i, j]
        for i, query in enumerate(queries)
        for j, value in enumerate(fingerprints)
    ]
    assert matches.tolist() == sorted(pair for pair in pairs if pair[0] <= radius)


@pytest.mark.parametrize(
    "rules",
    [ContaminationConfig(), ContaminationConfig(radius=17)],
    ids=["default", "within a radius"],
)
def test_leaks_match_brute_force_with_sharded_benchmark(spark, monkeypatch, rules):
    monkeypatch.setattr(decontamination, "PART_BYTES", 600)
    rng = random.Random(2)
    variants = [
        replace_words(item, *rng.sample(range(len(item.split())), num_edits))
        for item in BENCHMARK_ITEMS[:5]
        for num_edits in range(6)
    ]
    texts = [
        generate_prose(n, n % 7) + variant + " " + generate_prose(90 + n, n % 5)
        for n, variant in enumerate(variants)
    ]
    texts += [" ".join(BENCHMARK_ITEMS[4].split()[:48]), "Just two."]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        rules,
    ).collect()
    pairs = product(enumerate(texts), enumerate(BENCHMARK_ITEMS))
    similarities = {
        (i, j): max_similarity(text, item or "", rules)
        for (i, text), (j, item) in pairs
    }
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == {
        k: v for k, v in similarities.items() if v
    }
    assert 12 < len(leaks) < len(texts)


def test_finds_all_matches_meeting_threshold_regardless_of_hamming_distance(spark):
    rng = random.Random(3)
    items = [generate_prose(700 + n, 40) for n in range(5)]
    texts = [
        f"{generate_prose(n, n % 7)} {replace_words(items[n % 5], *rng.sample(range(40), 3))}"
        for n in range(300)
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    ).collect()
    similarities = {
        (n, n % 5): max_similarity(text, items[n % 5], ContaminationConfig(radius=64))
        for n, text in enumerate(texts)
    }
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == {
        k: v for k, v in similarities.items() if v
    }
    assert max(row.distance for row in leaks) > 17


def test_flags_and_drops_only_contaminated_rows(spark):
    reformatted_text = (
        generate_prose(1)
        + BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n")
        + BENCHMARK_ITEMS[0]
    )
    contaminated_rows = [
        (100, reformatted_text),
        (100, reformatted_text),
        (None, generate_prose(7, 30_000) + BENCHMARK_ITEMS[3]),
        (9, BENCHMARK_ITEMS[2]),
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0])]
    )
    flagged_df = (
        flag_contaminated(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id", "similarity")
    )
    assert Counter(map(tuple, flagged_df.collect())) == {
        (100, 2, 0, 1): 2,
        (None, 1, 3, 1): 1,
        (9, 1, 2, 1): 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        make_edge_case_rows()
    )


def test_empty_inputs_have_no_leaks(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
