"""Test URL rules, lexical features and boosted trees. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.boosting import BoostingParams, feature_array, fit_trees, probability
from shelfcast.llm.url_filter import fit_url_model, classify_urls, lexical_features

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
URL_RULE_CASES = {
    "http://a.com/": ("a.com", "/", "com/", "allow"),
    "http://COM/x#y?z": ("com", "/x", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://a.com?p=/en/": ("a.com", "", None, "allow"),
    "http://Example.com/en/?q": ("example.com", "/en/", "example.com/en/", "block"),
    "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "a.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"://net/es/{'x' * 200_000}": ("net", f"/es/{'x' * 200_000}", "net/es/", "block"),
}


def labelled_url(n: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair from seed ``n``.

    A URL is blocked if it has a generated host under ``.fake``, or a deep path with many
    query parameters.
    """
    rng = random.Random(n)
    is_generated = rng.random() < 0.5
    suffix = rng.choice(["test", "fake", "none"])
    depth = rng.randrange(6)
    num_params = rng.randrange(6)
    host = (
        str(rng.getrandbits(60)) if is_generated else rng.choice(["shop", "daily-news"])
    )
    url = f"http://{host}.{suffix}{'/page' * depth}?{'&'.join(['k=v'] * num_params)}"
    return url, is_generated and suffix == "fake" or depth > 3 and num_params > 2


def test_rules_handle_edge_case_urls_with_untrained_model(table):
    model = fit_url_model(table([("http://a.com/", None)], LABELLED))
    pages = table(
        [(None, url, 1, 2) for url in URL_RULE_CASES] * 2,
        f"{PAGES}, host int, features int",
    )
    actual = classify_urls(pages, queries.URL_RULES, model).collect()
    assert [row[1:5] for row in actual] == [*URL_RULE_CASES.values()] * 2
    assert classify_urls(table([], PAGES), [], model).isEmpty()


def test_extracts_lexical_features(table):
    url = "http://a-1.b.org/x//y2.html?p=1&q"
    schema = "url string, host string, path string, query string"
    parsed_df = table([(url, "a-1.b.org", "/x//y2.html", "p=1&q")], schema)
    features = lexical_features()
    assert parsed_df.withColumns(features).select(
        *features
    ).first().asDict() == pytest.approx(
        {
            "length": 33,
            "host_length": 9,
            "path_length": 11,
            "host_depth": 3,
            "path_depth": 2,
            "host_hyphens": 1,
            "parameters": 2,
            "suffix_length": 3,
            "extension_length": 4,
            "digit_percent": 300 / 33,
            "entropy": -sum(n / 33 * math.log2(n / 33) for n in Counter(url).values()),
        }
    )


def test_decision_stump_matches_manual_calculation(table):
    df = table(
        [(0, 1, False)] * 8 + [(0, 5, True)] * 8, "noise int, x int, label boolean"
    )
    examples = df.select(feature_array([F.col("noise"), F.col("x")]), "label")
    trees = fit_trees(examples, BoostingParams(trees=1, learning_rate=1))
    assert trees[1].splits == {1: (1, 3)}
    leaf_weight = 8 * 0.5 / (8 * 0.25 + 1)
    (max_probability,) = examples.agg(F.max(probability(trees))).first()
    assert max_probability == pytest.approx(1 / (1 + math.exp(-leaf_weight)))


def test_model_is_partition_invariant_and_accurate_on_held_out_urls(table):
    train_df = table(map(labelled_url, range(2000)), LABELLED)
    model = fit_url_model(train_df)
    assert (
        fit_url_model(train_df.repartition(3), BoostingParams(trees=2)).trees
        == model.trees[:3]
    )
    held_out = {n: labelled_url(n) for n in range(2000, 2500)}
    actual = classify_urls(
        table([(n, url) for n, (url, _) in held_out.items()], PAGES), [], model
    )
    assert (
        sum(
            (row.verdict == "block") == held_out[row.page_id][1]
            for row in actual.collect()
        )
        >= 490
    )


def test_classifies_sample_data_without_python_udfs_or_hash_shuffle(
    spark, sample_dir, plan_of
):
    actual = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|hashpartitioning", plan_of(actual))
    rows = actual.collect()
    assert len(rows) == 250 and {row.verdict for row in rows if not row.rule} == {
        "allow",
        "block",
    }
