"""Test spaced-seed matching against brute-force alignment of every document and benchmark item."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    SeedConfig,
    find_benchmark_overlaps,
    flag_contamination,
    find_seed_hits,
    remove_contaminated,
)
from tests.llm.corpus import random_words, read_texts, replace_words, text

ITEMS_SCHEMA = "item_id long, text string"
MIN_MATCHES_BY_LENGTH = {
    length: length - SeedConfig().tolerance(length) for length in range(17)
}


def tokenize(content: str) -> list[str]:
    return re.findall(r"[^\W_]+", content.lower())


def brute_force_overlap(doc: list[str], item: list[str]) -> tuple[int, int, int] | None:
    windows = []
    for shift in range(-len(item), len(doc)):
        matches = [
            p
            for p, word in enumerate(item, shift)
            if 0 <= p < len(doc) and doc[p] == word
        ]
        windows += [
            [p for p in matches if start <= p < start + 16] for start in matches
        ]
    if windows := [
        w for w in windows if len(w) >= MIN_MATCHES_BY_LENGTH[min(len(item), 16)]
    ]:
        return (
            min(w[0] for w in windows),
            max(w[-1] for w in windows),
            max(map(len, windows)),
        )
    return None


def test_default_masks_tolerate_any_three_substitutions_in_sixteen_words(table):
    item = random_words(1, 16)
    substitutions = [*combinations(range(16), 3), (1, 5, 9, 13), (0, 1, 2, 3)]
    docs = table(
        enumerate(
            f"{text(2, 9)} {replace_words(item, positions)}"
            for positions in substitutions
        )
    )
    result = sorted(
        flag_contamination(docs, table([(1, " ".join(item))], ITEMS_SCHEMA)).collect()
    )
    assert [row.contaminated for row in result] == [True] * 560 + [False] * 2
    assert (
        MIN_MATCHES_BY_LENGTH[16],
        MIN_MATCHES_BY_LENGTH[7],
        MIN_MATCHES_BY_LENGTH[6],
    ) == (13, 7, 6)


@pytest.mark.parametrize(
    "seeding", [SeedConfig(), SeedConfig(crowd=0)], ids=["plain", "anchored"]
)
def test_overlaps_match_brute_force_alignment(table, seeding):
    rng = random.Random(2)
    items = [
        random_words(n, length)
        for n, length in enumerate([5, 7, 9, 12, 14, 15, 16, 20, 40, 60])
    ]
    docs = []
    for n in range(200):
        passage = items[n % 10][rng.choice([0, 0, 3]) :]
        mutated = replace_words(
            passage, {p for p in range(60) if rng.random() < n / 500}
        )
        reformatted = mutated.upper().replace(" ", ", ")
        docs.append(f"{text(100 + n, n % 7)} {reformatted}\n{text(n + 400, n % 3)}")
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_overlap(tokenize(doc), item))
    ]
    benchmark = table(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result = find_benchmark_overlaps(table(enumerate(docs)), benchmark, seeding)
    assert sorted(result.collect()) == expected
    assert 50 < len(expected) < 150


@pytest.mark.parametrize(
    "seeding", [SeedConfig(), SeedConfig(crowd=0)], ids=["plain", "anchored"]
)
def test_items_shorter_than_every_mask_require_exact_match(table, seeding):
    items = {n: [f"item{n}x{position}" for position in range(n)] for n in range(1, 7)}
    docs, expected = [], []
    for n, words in items.items():
        expected += [(len(docs), n, 0, n - 1, n), (len(docs) + 1, n, 30, 29 + n, n)]
        docs += [" ".join(words), f"{text(n, 30)} {', '.join(words).upper()}"]
        docs += [replace_words(words, {n // 2}), " ".join(words[:-1])]
    benchmark = table(
        [(n, " ".join(words)) for n, words in items.items()], ITEMS_SCHEMA
    )
    result = find_benchmark_overlaps(table(enumerate(docs)), benchmark, seeding)
    assert sorted(result.collect()) == expected


def test_common_phrase_does_not_cause_join_explosion(table):
    phrase = text(0, 10)
    benchmark = table(
        [(n, f"{phrase} {text(1000 + n, 20)}") for n in range(200)], ITEMS_SCHEMA
    )
    docs = table(
        (n, f"{text(2000 + n, 20)} {phrase} {text(3000 + n, 20)}") for n in range(200)
    )
    assert (
        find_seed_hits(docs, benchmark).select("doc_id", "item_id").distinct().count()
        < 200 * 10
    )


def test_items_sharing_a_common_phrase_match_with_any_three_substitutions(table):
    items = [
        random_words(0, 12) + [f"own{n}x{position}" for position in range(4)]
        for n in range(40)
    ]
    docs = table(
        enumerate(
            replace_words(items[7], positions)
            for positions in combinations(range(16), 3)
        )
    )
    result = find_benchmark_overlaps(
        docs, table(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    assert sorted(row[:2] for row in result.collect()) == [(n, 7) for n in range(560)]


def test_handles_edge_case_rows_and_column_name_collisions(table):
    item = text(1, 20)
    schema = "doc_id long, text string, seed string"
    benchmark = table(
        [(1, item), (1, item), (None, text(2, 20)), (3, None), (4, "")], ITEMS_SCHEMA
    )
    texts = [
        (1, None),
        (2, ""),
        (3, text(3)),
        (3, text(3)),
        (4, f"{text(4, 200_000)} {item}"),
    ]
    rows = [(*row, "x") for row in [*texts, (5, item), (5, item), (None, text(2, 20))]]
    docs = table(rows, schema)
    assert sorted(remove_contaminated(docs, benchmark).collect()) == rows[:4]
    result = flag_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [row.n_items for row in result] == [1, 0, 0, 0, 0, 1, 1, 1]
    assert remove_contaminated(docs, table([], ITEMS_SCHEMA)).count() == len(rows)
    assert remove_contaminated(table([], schema), benchmark).isEmpty()


def test_keeps_clean_row_sharing_an_id_with_contaminated_row(table):
    clean = [(1, text(2), "x"), (1, None, "x"), (None, text(3), "x")]
    contaminated = [(1, text(1, 20), "x"), (None, text(1, 20), "x")]
    docs = table(clean + contaminated, "doc_id long, text string, digest string")
    result = remove_contaminated(
        docs, table([(1, text(1, 20))], ITEMS_SCHEMA)
    ).collect()
    assert len(result) == 3 and set(result) == set(clean)


def test_flags_sample_data_without_python_udfs_or_cross_joins(
    spark, sample_dir, plan_of
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(tokenize(item)) for item in items]
    docs = {
        n: " ".join(tokenize(content)) for n, content in read_texts(sample_dir).items()
    }
    result = queries.benchmark_leaks(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(result))
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert flagged_ids and flagged_ids == {
        n for n, doc in docs.items() if any(item in doc for item in items)
    }
