"""Test pruned top-k vector search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.top_k import METRICS, search_block, survivors, top_k
from tests.compare import assert_matches_sql
from tests.llm.corpus import write_corpus

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def score(a: np.ndarray, b: np.ndarray, metric: str) -> int:
    return int(a @ b if metric == "inner_product" else -(a - b) @ (a - b))


def make_vector_block(vectors: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})


@pytest.fixture
def scored_ids(monkeypatch):
    """Record the IDs of candidates that pass all pruning bounds and are scored exactly."""
    ids = []

    def record_survivors(query_block, candidates, thresholds):
        rows, columns = survivors(query_block, candidates, thresholds)
        ids.extend(candidates.ids[columns])
        return rows, columns

    monkeypatch.setattr("shelfcast.llm.top_k.survivors", record_survivors)
    return ids


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_with_many_blocks_and_ties(table, metric):
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 11))
    vectors[::3] = vectors[0]
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = top_k(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, 4, metric, block_components=500
    )
    expected = []
    for query_id in range(0, 300, 2):
        candidate_ids = set(range(300)) - {query_id}
        scored = sorted(
            (-score(vectors[query_id], vectors[n], metric), n) for n in candidate_ids
        )
        expected += [
            (query_id, rank, n, -value) for rank, (value, n) in enumerate(scored[:4], 1)
        ]
    assert sorted(result.collect()) == expected


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale", [30, 10**7])
def test_bounds_prune_most_candidates_without_losing_top_k(metric, scale, scored_ids):
    vectors = (scale * np.random.default_rng(2).normal(size=(5000, 64))).astype(
        np.int64
    )
    vectors[:50] = vectors[0] + vectors[50:100] // 20
    result = search_block(
        make_vector_block(vectors[:1]), make_vector_block(vectors), 5, metric
    )
    expected_ids = sorted(
        range(1, 5000), key=lambda n: -score(vectors[0], vectors[n], metric)
    )[:5]
    assert result["vec_id"].to_pylist() == expected_ids and len(scored_ids) < 50


@pytest.mark.parametrize("metric", METRICS)
def test_excess_duplicate_vectors_are_not_scored(metric, scored_ids):
    vectors = np.tile(np.arange(16), (1000, 1))
    result = search_block(
        make_vector_block(vectors[:1]), make_vector_block(vectors), 5, metric
    )
    assert result["vec_id"].to_pylist() == [1, 2, 3, 4, 5] and len(scored_ids) < 10


@pytest.mark.parametrize("edge", [-(2**7) - 1, 2**7, 2**15, 2**31])
def test_components_just_outside_narrow_integer_range_do_not_overflow(table, edge):
    vectors = table([(1, [3, 1]), (2, [edge, 0]), (3, [0, 1])], VECTORS_SCHEMA)
    result = top_k(vectors.where("vec_id = 1"), vectors, 5).select("vec_id", "score")
    assert sorted(result.collect()) == [(2, 3 * edge), (3, 1)]


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (2, [5]),
        (2, [6]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    vectors = table(
        [(*row, "x") for row in [*rows, (None, [9])]], f"{VECTORS_SCHEMA}, score string"
    )
    assert sorted(top_k(vectors.where("vec_id = 1"), vectors, 5).collect()) == [
        (1, 1, 2, 5),
        (1, 2, 3, 0),
    ]
    assert top_k(table([], VECTORS_SCHEMA), vectors, 5).isEmpty()
    assert top_k(vectors, table([], VECTORS_SCHEMA), 5).isEmpty()


def test_excludes_null_and_non_finite_embeddings(spark, tmp_path):
    embeddings = [
        [0.5, -0.001],
        [math.nan, 1],
        [math.inf, 1],
        [1, None],
        None,
        [1, 1],
        [-1, 0.3],
    ]
    embeddings = pa.array(embeddings, pa.list_(pa.float32()))
    columns = {"vec_id": range(0, 350, 50), "embedding": embeddings}
    data_dir = write_corpus(tmp_path, embeddings=columns)
    result = queries.nearest_vectors(spark, data_dir)
    assert min(result.collect()) == (0, 1, 250, 128 * 256 - 256)
    assert_matches_sql(result, "nearest_vectors", data_dir)


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), "nearest_vectors", sample_dir
    )
