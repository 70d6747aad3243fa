"""Tests for nearest neighbour search against a brute-force inner product baseline."""

from math import inf, nan

import numpy as np
import pytest

from cellmeter.llm import neighbours, queries
from cellmeter.llm.forest import LSHForest
from tests.compare import assert_rows, rows
from tests.llm.corpus import read_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_indices: np.ndarray, k: int
) -> set[tuple]:
    scores = vectors[query_indices] @ vectors.T
    scores[np.arange(len(query_indices)), query_indices] = -inf
    return {
        (ids[q], ids[v])
        for q, row in zip(query_indices, scores)
        for v in np.lexsort((ids, -row))[:k]
    }


def evaluate_search(vectors: np.ndarray, k: int) -> tuple[float, float]:
    """Return an LSH forest's recall over 100 queries and the fraction of vectors it compared."""
    ids = np.arange(len(vectors))
    forest = LSHForest(ids, vectors, trees=128, seed=0)
    query_ids, neighbour_ids, _ = forest.search(
        ids[:100], vectors[:100], k, sure=k, recall=0.95
    )
    hits = set(zip(query_ids, neighbour_ids)) & exact_neighbours(
        ids, vectors, ids[:100], k
    )
    return len(hits) / (100 * k), forest.compared / (100 * len(vectors))


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_recall_and_exact_scores(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    embeddings = dict(read_columns(data_dir, "embeddings", "vec_id", "embedding"))
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    expected = exact_neighbours(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    actual = sorted(rows(queries.nearest_embeddings(spark, data_dir)))
    assert [rank for _, rank, _, _ in actual] == list(range(1, 21)) * (
        len(expected) // 20
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(embeddings[query_id], embeddings[vec_id]), rel=1e-13
        )
    assert len({(row[0], row[2]) for row in actual} & expected) >= 0.95 * len(expected)


def test_well_separated_clusters_need_few_comparisons():
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(250, 64)), (32, 1)) + 0.3 * rng.normal(
        size=(8000, 64)
    )
    recall, compared_fraction = evaluate_search(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 10
    )
    assert recall >= 0.95 and compared_fraction < 0.02


def test_recall_holds_when_norms_vary_widely():
    rng = np.random.default_rng(0)
    recall, _ = evaluate_search(
        rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1)), 10
    )
    assert recall >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id():
    vectors = np.random.default_rng(0).normal(size=(3000, 64)).round()
    vectors[:1000] = vectors[0]
    assert evaluate_search(vectors, 10)[0] == 1


def test_edge_case_vectors(table):
    valid = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(4, [2.0, -5.0])] * 2,
    ]
    other_dimensions = [(5, [3.0]), (6, [-2.0]), (7, [1.0, 1.0, 1.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    values = [
        *valid,
        *other_dimensions,
        *enumerate(invalid, start=10),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(VECTOR_SCHEMA, values)
    actual_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 6)"), k=20
    )
    expected_for_first = [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]
    expected_for_duplicate = [(4, 1, 1, 2.0), (4, 2, 2, -2.0), (4, 3, 3, -21.0)]
    assert_rows(
        actual_df, [*expected_for_first, *expected_for_duplicate, (5, 1, 6, -6.0)]
    )


def test_empty_input(table):
    empty_df = table(VECTOR_SCHEMA, [], files=1)
    assert neighbours.find_nearest_neighbours(empty_df, empty_df, k=1).isEmpty()
