"""Test MinHash signatures against exact Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.arrays import mix64
from shelfcast.llm.dart_minhash import compute_signatures
from shelfcast.llm.near_duplicates import (
    MatchConfig,
    cluster_near_duplicates,
    without_near_duplicates,
)
from shelfcast.llm.shingles import Bags, build_shingle_bags, compute_pairwise_jaccard
from tests.llm.corpus import random_words, read_texts, replace_words, text


def count_shingles(content: str) -> Counter:
    words = content.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap and overlap / (a.total() + b.total() - overlap)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags, clusters = {n: count_shingles(t) for n, t in texts.items()}, {
        n: n for n in texts
    }
    weights = {n: bag.total() for n, bag in bags.items()}
    for a, b in combinations(sorted(texts, key=weights.get), 2):
        if (
            weights[a] >= 0.79 * weights[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {n: low if c == high else c for n, c in clusters.items()}
    return clusters


def make_dense_bags(*weights: np.ndarray) -> Bags:
    bag_indices, elements = np.indices((len(weights), len(weights[0]))).reshape(2, -1)
    return Bags(
        mix64(elements.astype(np.uint64) + 1),
        np.concatenate(weights),
        bag_indices,
        len(weights),
    )


@pytest.mark.parametrize(
    "elements, scale", [(2, 0.01), (2, 1), (50, 3), (5000, 1), (20, 1e6)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    a, b = scale * np.random.default_rng(elements).exponential(size=(2, elements))
    signature_a, signature_b = compute_signatures(make_dense_bags(a, b), 4096)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert np.array_equal(compute_signatures(make_dense_bags(b), 4096)[0], signature_b)


def test_exact_jaccard_counts_repeated_shingles():
    texts = [
        text(1),
        text(1).upper(),
        f"{text(1)}\n {text(1)}",
        text(1, 80),
        "a b",
        "a",
        "a " * 30,
    ]
    expected = [
        [jaccard_similarity(count_shingles(a), count_shingles(b)) for b in texts]
        for a in texts
    ]
    np.testing.assert_allclose(
        compute_pairwise_jaccard(build_shingle_bags(pa.array(texts), 5)), expected
    )


@pytest.mark.parametrize("block_weight", [500_000, 6_000])
def test_clusters_match_brute_force_at_any_block_size(table, block_weight):
    rng = random.Random(1)
    variants = [
        replace_words(random_words(1, 200), rng.sample(range(200), n % 8), n)
        for n in range(80)
    ]
    variant_pairs = [
        f"{variant} {suffix}"
        for variant in variants[7::8]
        for suffix in ("tail", "other end")
    ]
    chain = [
        " ".join(random_words(2, 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    shared_passage = [f"{text(3, 60)} {text(100 + n, 2 + n // 2)}" for n in range(50)]
    at_threshold = [text(4, 104), text(4, 84), text(5, 104), text(5, 83)]
    texts = [
        *variants,
        *variant_pairs,
        *chain,
        *shared_passage,
        *at_threshold,
        *[text(6)] * 100,
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    result = cluster_near_duplicates(
        table(texts.items()), MatchConfig(block_weight=block_weight)
    )
    clusters = brute_force_clusters(texts)
    cluster_sizes = Counter(clusters.values())
    assert sorted(result.collect()) == [
        (n, c, cluster_sizes[c]) for n, c in clusters.items()
    ]


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir).collect()
    expected = brute_force_clusters(read_texts(sample_dir))
    assert {row.doc_id: row.class_id for row in result} == expected
    assert sum(row.keep for row in result) == len({row.class_id for row in result})


def test_keeps_one_row_per_cluster_with_edge_case_rows(table):
    long_doc = random_words(7, 200_000)
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi"),
        (5, "hi"),
        (6, "ho"),
        (None, text(8)),
    ]
    texts += [
        (7, text(9)),
        (7, text(9)),
        (8, replace_words(long_doc, {5})),
        (9, replace_words(long_doc, {199_990})),
    ]
    rows = [(*row, "x") for row in texts]
    deduplicated = without_near_duplicates(
        table(rows, "doc_id int, text string, class_id string")
    )
    assert deduplicated.orderBy("doc_id").collect() == [
        rows[index] for index in (6, 0, 3, 5, 7, 9)
    ]


def test_deduplication_of_repeated_id_is_independent_of_row_order(table):
    rows = [(1, "a", {}), (1, "b c", {"k": 1}), (1, "b c", {"k": 2}), (1, None, None)]
    schema = "doc_id long, text string, row map<string, int>"
    first, second = (
        without_near_duplicates(table(ordering, schema)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert first == second and [row.text for row in first] == ["b c"]


def test_heavily_duplicated_row_is_compared_once(table):
    rows = [(1, text(1))] * 30_000 + [(2, replace_words(random_words(1, 100), {50}))]
    assert sorted(cluster_near_duplicates(table(rows)).collect()) == [
        (1, 1, 30_001),
        (2, 1, 30_001),
    ]


def test_empty_table(table):
    assert without_near_duplicates(table([])).isEmpty()
