import math

import numpy as np
import pytest

from flightlake.llm.neighbours import NeighbourIndex
from tests.llm.made_up import make_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    left, right = (
        rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
        for rows in (queries, vectors)
    )
    return left @ right.T


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 24)).astype(np.float32)
    # A third of the rows are near-duplicates of one vector.
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    unindexed = rng.normal(size=(40, 24)).astype(np.float32)
    index = NeighbourIndex.build(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), degree=16
    )
    assert index.links.selectExpr("count(*)", "max(size(others)) <= 32").first() == (
        6_000,
        True,
    )

    queries = {query_id: vectors[query_id] for query_id in range(0, 6_000, 50)} | dict(
        enumerate(unindexed, 10_000)
    )
    queries_df = make_df(
        spark,
        [(query_id, vector.tolist()) for query_id, vector in queries.items()],
        VECTORS_SCHEMA,
    )
    results = index.search(queries_df, k=5, beam_width=48).collect()
    scores = dict(
        zip(
            queries,
            cosine_similarities(np.stack(list(queries.values())), vectors),
            strict=True,
        )
    )
    exact_top_k = {
        query_id: [i for i in np.argsort(-row)[:6] if i != query_id][:5]
        for query_id, row in scores.items()
    }
    assert len(results) == 5 * len(queries)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id][row.vec_id] for row in results], abs=1e-14
    )
    assert np.mean([row.vec_id in exact_top_k[row.query_id] for row in results]) >= 0.95


def test_recall_in_large_cluster_of_near_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=24) + 1e-5 * rng.normal(size=(1_500, 24))).astype(
        np.float32
    )
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = (
        NeighbourIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id % 50 = 0"))
        .collect()
    )
    exact_top_k = np.argsort(-cosine_similarities(vectors, vectors), axis=1)[:, 1:6]
    recall = np.mean([row.vec_id in exact_top_k[row.query_id] for row in results])
    assert len(results) == 150 and recall >= 0.95


def test_search_handles_duplicates_ties_and_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(20, 400)),
    ]
    rows += [(10, [0.0, 1.0]), (10, [0.0, 1.0]), (11, [3.0, 4.0]), (12, [4.0])]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    results_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <= 10 OR vec_id = 21"), k=3
    )
    assert sorted(results_df.collect()) == [
        (10, 1, 11, 0.8),
        (10, 2, 12, 0.0),
        (10, 3, 20, 0.0),
        (21, 1, 12, 1.0),
        (21, 2, 20, 1.0),
        (21, 3, 22, 1.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_small_index_returns_all_other_vectors(spark, size):
    vectors_df = make_df(
        spark,
        [(vec_id, [1.0, float(vec_id)]) for vec_id in range(size)],
        VECTORS_SCHEMA,
    )
    results_df = (
        NeighbourIndex.build(vectors_df).search(vectors_df).select("query_id", "vec_id")
    )
    assert sorted(results_df.collect()) == [
        (a, b) for a in range(size) for b in range(size) if a != b
    ]
