"""Test the generic operators against brute-force implementations, with skewed keys and ties."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_median
from shelfcast.operators import clustering
from shelfcast.operators.asof import join_max_as_of
from shelfcast.operators.clustering import kmeans
from shelfcast.operators.merge import compact_changes, upsert
from shelfcast.operators.ordered import (
    OrderedGroups,
    preceding_max,
    next_row,
    previous_row,
    preceding_sum,
)
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.ranking import with_rank_and_totals
from shelfcast.operators.regression import collect_moments, fit_per_group
from shelfcast.operators.sampling import stratified_sample
from shelfcast.sources.literals import create_literal_table
from tests.compare import assert_same_rows


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_tasks")


def make_skewed_rows(values: list) -> list[tuple]:
    rng = Random(1)
    return [(rng.choice("aaaabc"), pos, rng.choice(values)) for pos in range(90)]


def test_upsert_matches_applying_changes_sequentially(spark):
    schema = "key int, value int, created int"
    target = [(0, 5, None), (1, 6, -1), (9, 7, -1)]
    rng = Random(2)
    changes = [(rng.randrange(4), rng.choice([None, 1, 2]), step) for step in range(30)]
    expected = {key: (key, value, created) for key, value, created in target}
    for key, value, step in changes:
        expected[key] = (key, value, expected[key][2] if key in expected else step)

    changes_df = create_literal_table(spark, changes[::-1], schema).withColumn(
        "step", F.col("created")
    )
    compacted_df = compact_changes(changes_df, ["key"], ["step"], ["created"])
    merged_df = upsert(
        create_literal_table(spark, target, schema), compacted_df, ["key"], ["created"]
    )
    assert sorted(map(tuple, merged_df.collect())) == sorted(expected.values())


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_scans_match_brute_force(spark, tiny_tasks, sliced):
    rows = [*make_skewed_rows([None, None, -3, 1, 8]), ("single", 0, 4)]
    df = create_literal_table(spark, rows, "key string, place int, value int")
    groups = OrderedGroups(df, ["key"], ["place"])
    scanned = (groups.sliced_evenly() if sliced else groups).scan(
        before=previous_row("value"),
        after=next_row("value"),
        total=preceding_sum("value"),
        peak=preceding_max("value"),
    )
    actual = scanned.rows().collect()
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            value for key, pos, value in rows if key == row.key and pos < row.place
        ]
        following = [
            value for key, pos, value in rows if key == row.key and pos > row.place
        ]
        non_null = [value for value in preceding if value is not None]
        assert row.before == (tuple(preceding[-1:]) or None)
        assert row.after == (tuple(following[:1]) or None)
        assert (row.total, row.peak) == (sum(non_null), max(non_null, default=None))


def test_slicing_splits_skewed_group(spark, tiny_tasks):
    skewed_df = spark.range(100).withColumn("key", F.lit(1))
    groups = OrderedGroups(skewed_df, ["key"], ["id"]).sliced_evenly()
    assert (
        max(size for _, size in groups.frame.groupBy("_slice").count().collect()) <= 10
    )


@pytest.mark.parametrize(
    "values",
    [
        [-1.0, 0.0, 2.5, 2.5, 2.5, 7.0, 7.001, 7.002],
        [float(n) for n in range(-100, 200)],
    ],
    ids=["crowded", "spread"],
)
def test_rank_and_totals_match_brute_force(spark, either_way, values):
    rows = make_skewed_rows(values)
    df = create_literal_table(spark, rows, "key string, place int, value double")
    actual = with_rank_and_totals(df, ["key"], "value").collect()
    assert sorted(row[:3] for row in actual) == sorted(rows)
    for row in actual:
        group = [value for key, _, value in rows if key == row.key]
        assert row.rank == 1 + sum(value > row.value for value in group)
        assert (row.group_rows, row.group_total) == (
            len(group),
            pytest.approx(sum(group), 1e-12),
        )


@pytest.mark.parametrize(
    "values",
    [
        [-1e300, -2.0, -0.0, 0.0, 1e-300, 3.0, 1e300, None],
        [5.0],
        [1 + n * 1e-9 for n in range(50)],
    ],
    ids=["extremes", "constant", "one bin"],
)
def test_quantiles_are_exact(spark, either_way, values):
    rows = [*make_skewed_rows(values), ("single", 0, 4.0)]
    levels = {"least": 0, "tenth": 0.1, "half": 0.5, "most": 0.99, "greatest": 1}
    df = create_literal_table(spark, rows, "key string, place int, value double")
    actual = exact_quantiles(df, ["key"], "value", levels).collect()
    assert len(actual) == 4
    for key, count, *quantiles in actual:
        group = [value for k, _, value in rows if k == key and value is not None]
        assert count == len(group)
        assert quantiles == pytest.approx(
            np.quantile(group, list(levels.values())), rel=1e-13
        )


def test_as_of_join_includes_equal_timestamps(spark):
    rng = Random(3)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=25 * step) for step in range(40)
    ]
    facts = [(ts, i + rng.randrange(9)) for i, ts in enumerate(timestamps[5::2] * 2)]
    left_df = create_literal_table(
        spark, [(ts,) for ts in [None, *timestamps * 2]], "at timestamp_ntz"
    )
    facts_df = create_literal_table(spark, facts, "known_at timestamp_ntz, value int")
    actual = join_max_as_of(
        left_df, "at", facts_df, "known_at", F.col("value"), "best"
    ).collect()
    assert len(actual) == 81
    for as_of, max_value in actual:
        assert max_value == max(
            (value for ts, value in facts if as_of and ts <= as_of), default=None
        )


def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn(
        "stratum", F.least(F.floor(F.col("id") / 7), F.lit(1))
    )
    sample_df = stratified_sample(df, ["stratum"], ["id"], size=20)
    sizes = (
        sample_df.groupBy("stratum_rows", "weight")
        .agg(F.count_distinct("id"))
        .collect()
    )
    assert sorted(sizes) == [(7, 1.0, 7), (2993, 2993 / 20, 20)]
    assert_same_rows(
        sample_df, stratified_sample(df.repartition(5), ["stratum"], ["id"], size=20)
    )


@pytest.fixture(scope="module")
def points(spark):
    a, b, noise = np.random.default_rng(4).normal(size=(3, 200))
    y = 3 + 2 * a - b + noise
    rows = np.column_stack([a + 10, np.full(200, 0.1), b, a - 2 * b, y]).tolist()
    schema = "a double, constant double, b double, mix double, y double"
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), a + 10, b]), y)[0]
    return (
        create_literal_table(spark, rows, schema).withColumn("key", F.lit("all")),
        expected,
    )


def test_least_squares_drops_constant_and_collinear_features(points):
    df, expected = points
    features = ["a", "constant", "b", "mix"]
    moments = collect_moments(
        df.withColumn("key", F.col("b") > 0), ["key"], [*features, "y"]
    )
    model = (moments[True,] + moments[False,]).fit("y", features)
    assert list(model.coefficients) == ["a", "b"]
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(expected)
    assert model.fitted_at_means() == pytest.approx(
        df.agg(F.avg(model.fitted())).first()[0]
    )


def test_fit_per_group_matches_least_squares(points):
    df, expected = points
    assert fit_per_group(df, ["key"], "y", ["a", "b"]).first()[2:] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "inputs", [["a", "b", "mix"], ["constant", "a", "b"], ["a", "constant", "b"]]
)
def test_fit_per_group_returns_null_without_unique_solution(points, inputs):
    df, _ = points
    assert fit_per_group(df, ["key"], "y", inputs).first()[1:] == (
        200,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 9])
def test_kmeans_has_no_empty_clusters(spark, distinct):
    rows = [([0.0, 0.0],)] * 50 + [([float(n), 1.0],) for n in range(1, distinct)]
    df = create_literal_table(spark, rows, "vector array<double>")
    assigned_df = df.select(kmeans(df, "vector", 4).cluster())
    cluster_ids = {cluster_id for (cluster_id,) in assigned_df.collect()}
    assert cluster_ids == set(range(min(distinct, 4)))


def test_kmeans_recovers_from_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_first_centers", lambda *_: np.array([[0.0], [1e6], [2e6]])
    )
    values = [0.0, 1.0, 10.0, 11.0, 30.0, 31.0]
    df = create_literal_table(
        spark, [([value],) for value in values], "vector array<double>"
    )
    assert sorted(kmeans(df, "vector", 3).means.ravel()) == [0.5, 10.5, 30.5]


def test_array_median_skips_nulls(spark):
    arrays = [[], [None], [4.0], [9.0, None, 1.0], [9.0, 1.0, 2.0]]
    df = create_literal_table(
        spark, [(values,) for values in arrays], "values array<double>"
    )
    medians = [
        median for (median,) in df.select(array_median(F.col("values"))).collect()
    ]
    assert medians == [None, None, 4.0, 5.0, 2.0]
