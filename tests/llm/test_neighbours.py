import numpy as np
import pytest

from gatecast.llm import neighbours
from gatecast.llm.neighbours import CurveSearchConfig, nearest_neighbours
from tests.builders import create_df, to_sorted_tuples
from tests.llm import plain

COLUMNS = "vec_id long, embedding array<float>, score string, id int"


def search(spark, rows, query_stride=50, k=10, **settings):
    vectors_df = create_df(spark, COLUMNS, rows).coalesce(3)
    queries_df = vectors_df.filter(f"vec_id % {query_stride} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return to_sorted_tuples(
        nearest_neighbours(vectors_df, queries_df, k, CurveSearchConfig(**settings))
    )


def compute_recall(spark, embeddings, **settings):
    vectors = dict(enumerate(embeddings.astype(np.float32).tolist()))
    results = search(spark, vectors.items(), **settings)
    exact = {
        (query_id, vec_id): distance
        for query_id in range(0, len(vectors), 50)
        for distance, vec_id in plain.find_nearest_neighbours(vectors, query_id, 10)
    }
    assert len(results) == len(exact)
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    hits = [
        (score, exact[q, vec_id])
        for q, _, vec_id, score in results
        if (q, vec_id) in exact
    ]
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)
    return len(hits) / len(exact)


def test_window_expands_to_reach_target_recall_on_random_vectors(spark):
    assert (
        compute_recall(
            spark, np.random.default_rng(0).normal(size=(6000, 48)), probes=60
        )
        >= 0.9
    )


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 48))[rng.integers(0, 150, 6000)]
    assert (
        compute_recall(
            spark, centroids + rng.normal(scale=0.1, size=centroids.shape), window=20
        )
        >= 0.95
    )


def test_duplicate_vectors_are_distributed_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 4)
    embeddings = np.random.default_rng(2).normal(size=(1500, 8))
    embeddings[::2] = embeddings[0]
    assert compute_recall(spark, embeddings) >= 0.9


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [
        *[
            (0, [1.0, 1.0]),
            (9, [1.0, 4.0]),
            (3, [4.0, 1.0]),
            (3, [4.0, 1.0]),
            (7, [1.0, 1.0]),
        ],
        (None, [1.0, 1.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    assert search(spark, rows) == [(0, 1, 7, 0.0), (0, 2, 3, 3.0), (0, 3, 9, 3.0)]


@pytest.mark.parametrize("rows", [[(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert search(spark, rows) == []
