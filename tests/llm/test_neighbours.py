from collections import defaultdict

import numpy as np
import pytest

from watchmill.llm import queries
from watchmill.llm.neighbours import build_index, search_index
from watchmill.llm.projection_forest import ForestSettings, build_forest
from watchmill.llm.tables import read_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, shard string, score string"


def compute_recall(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate ranks, order and scores, and return recall@k. IDs are row indices in ``vectors``."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        ids = [row.vec_id for row in neighbours]
        assert [row.score for row in neighbours] == pytest.approx(
            scores[ids], abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores.round(10), kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_recall_with_varying_norms_and_many_duplicates(frame):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index_df = build_index(
        vectors_df, ForestSettings(neighbours=10, leaf_size=16, shard_rows=1200)
    )
    rows = search_index(index_df, vectors_df.filter("vec_id % 20 = 0"), 10).collect()
    assert (
        index_df.count() == 3
        and compute_recall(rows, vectors, range(0, 3000, 20), 10) >= 0.9
    )


def test_clustered_vectors_require_few_leaf_visits():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    forest = build_forest(np.arange(5000), vectors, ForestSettings())
    assert forest.visits * forest.leaves.shape[1] < 1000


def test_ignores_invalid_vectors(frame):
    valid_rows = [
        (0, [1, 0], "x", "x"),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [2, 0]),
        (3, [-1, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    vectors_df = frame(
        VECTOR_SCHEMA, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    rows = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_empty_index_returns_no_neighbours(frame):
    index_df = build_index(frame(VECTOR_SCHEMA, []))
    assert search_index(index_df, frame(VECTOR_SCHEMA, [(0, [1.0])]), 5).collect() == []


def test_recall_on_sample_data(spark, sample):
    embedding_rows = read_table(spark, sample, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in embedding_rows])
    rows = queries.nearest_embeddings(spark, sample).collect()
    assert compute_recall(rows, vectors, range(0, len(vectors), 20), 20) >= 0.9
