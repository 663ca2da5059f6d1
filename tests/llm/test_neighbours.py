import math

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import jobs, neighbours
from flagfall.llm.kd_search import (
    SearchSpace,
    chi_square_quantile,
    top_k_candidates,
    search,
)
from flagfall.llm.neighbours import nearest_neighbours
from tests.builders import INF, NAN, values
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def check_and_compute_recall(neighbours_df, vectors, query_ids, k):
    """Validate the scores and ranking against brute force, and return recall@k."""
    by_query = neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert set(by_query.groups) == set(query_ids)
    for query_id, group in by_query:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        assert list(group["rank"]) == list(range(1, k + 1))
        assert list(zip(-group.score, group.vec_id)) == sorted(
            set(zip(-group.score, group.vec_id))
        )
        np.testing.assert_allclose(group.score, scores[group.vec_id], rtol=1e-12)
        hits += len(set(group.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(query_ids)


def test_chi_square_quantiles_match_published_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.95, 8), (0.5, 6), (0.99, 25)]
    ]
    assert quantiles == pytest.approx([3.841, 15.507, 5.348, 44.314], abs=1e-3)


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall_on_vectors_with_varying_norms(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(clusters, 32)) * 4 * (clusters > 1)
    vectors = centroids[rng.integers(clusters, size=6000)] + rng.normal(size=(6000, 32))
    vectors *= rng.uniform(0.8, 1, (6000, 1))
    df = make_embeddings_df(spark, vectors)
    assert (
        check_and_compute_recall(
            nearest_neighbours(df, df.filter("vec_id % 50 = 0")),
            vectors,
            range(0, 6000, 50),
            10,
        )
        >= 0.95
    )


def test_early_stopping_confidence_controls_recall():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 16))
    ids = np.arange(20_000)
    projection = rng.normal(size=(17, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, 1:6]
    recalls = []
    for confidence in (0.05, 0.95):
        space = SearchSpace(projection, 1.0, chi_square_quantile(confidence, 4))
        neighbour_ids, _ = search(
            space, ids, vectors, ids[:100], vectors[:100], np.full(100, -math.inf), 5
        )
        recalls.append(
            np.mean([np.isin(*pair) for pair in zip(ground_truth, neighbour_ids)])
        )
    assert 0.05 <= recalls[0] < 0.8 < 0.95 <= recalls[1]


def test_handles_many_duplicate_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 8))
    vectors[::3] = 9 * vectors[0]
    df = make_embeddings_df(spark, vectors)
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 150 = 0"), 20)
    assert (
        check_and_compute_recall(neighbours_df, vectors, range(0, 3000, 150), 20) == 1
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k():
    vectors = np.array([[1.0, 2], [1, 2], [2, 1], [1, 2], [1, 2], [1, 2]])
    ids = np.array([9, 3, 8, -1, 7, 5])
    assert sorted(ids[top_k_candidates(ids, vectors, 2)]) == [-1, 3, 5, 8]
    assert len(top_k_candidates(ids[:0], vectors[:0], 2)) == 0


def test_handles_invalid_vectors_edge_case_ids_and_empty_input(spark):
    vectors = [
        [1, 2],
        [1, 2],
        [-3],
        [2, 0, 5],
        None,
        [],
        [0, -0.0],
        [1, None],
        [NAN, 1],
        [1, -INF],
        [7, 7],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [-20, -20, *range(1, 9), None])
    )
    assert values(nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)"))) == [
        (-20, 1, 2, 2),
        (-20, 2, 1, -3),
    ]
    assert values(
        nearest_neighbours(df, df.filter("vec_id = 1"), 1, exclude_own_id=False)
    ) == [(1, 1, 1, 9)]
    assert nearest_neighbours(df, df.limit(0)).collect() == []
    assert nearest_neighbours(df.limit(0), df).collect() == []


def test_similar_embeddings_job_meets_recall_target(spark, data_dir):
    ids, vectors = zip(
        *values(jobs.read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    )
    assert list(ids) == list(range(len(ids)))
    assert (
        check_and_compute_recall(
            jobs.similar_embeddings(spark, data_dir), np.array(vectors), ids[::20], 20
        )
        >= 0.95
    )
