"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.helpers import frame, rows_of
from viewmill.llm.approximate_search import VectorIndex, approximate_top_k
from viewmill.llm.exact_search import exact_top_k
from viewmill.llm.kmeans_tree import KMeansTree
from viewmill.llm.queries import approximate_neighbours, read_corpus

DOUBLE_VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, score string, shard string, row string"
)
LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    def dot_product(left, right):
        total = 0
        for x, y in zip(left, right):
            total += x * y
        return total

    top_k = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-dot_product(query, v), i) for i, v in candidates if i != query_id
        )
        top_k += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], start=1)
        ]
    return top_k


def compute_recall(actual, expected):
    retrieved = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean(
        [(query_id, vec_id) in retrieved for query_id, _, vec_id, _ in expected]
    )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, 12))
    vectors = centroids[rng.integers(30, size=count)] + 0.2 * rng.normal(
        size=(count, 12)
    )
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize("schema", [LONG_VECTOR_SCHEMA, DOUBLE_VECTOR_SCHEMA])
def test_tiled_search_with_multilevel_merge_matches_brute_force(spark, schema):
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-2, 3, (150, 4))
        if schema == LONG_VECTOR_SCHEMA
        else rng.normal(size=(150, 9))
    )
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (6, vectors[6].tolist())]
    queries = rows[:150:2]
    result = exact_top_k(
        frame(spark, schema, queries), frame(spark, schema, rows), 5, 40, fan_in=2
    )
    assert rows_of(result) == brute_force_top_k(queries, rows, 5)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_handles_edge_case_vectors(spark, search):
    valid = [(1, [1.0, 2.0]), (2, [3.0]), (3, [-1.0, 0.5, 4.0])]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    zeros = [(8, [0.0, -0.0]), (9, [])]
    vectors = frame(spark, DOUBLE_VECTOR_SCHEMA, valid + invalid + zeros)
    searchable = valid + zeros if search is exact_top_k else valid
    assert rows_of(search(vectors, vectors, 10)) == brute_force_top_k(
        searchable, searchable, 10
    )
    assert search(vectors, vectors.limit(0), 10).isEmpty()


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 1]),
        (3, [2**30, 2]),
        (4, [2**40, 0]),
        (5, [-(2**40), 0]),
    ]
    result = exact_top_k(
        frame(spark, LONG_VECTOR_SCHEMA, rows[:1]),
        frame(spark, LONG_VECTOR_SCHEMA, rows),
        4,
    )
    expected_scores = [(4, 2**63 - 1), (3, 2**60 + 2), (2, 2**60 + 1), (5, -(2**63))]
    assert [row[2:] for row in rows_of(result)] == expected_scores


def test_traversal_visits_every_leaf_once():
    vectors = np.array([vector for _, vector in generate_clustered_vectors(500)])
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=10)
    assert sorted(tree.best_bins(vectors[0])) == sorted(set(tree.leaves_of(vectors)))
    assert np.bincount(tree.leaves_of(vectors)).max() <= 10


def test_calibration_meets_target_recall_with_few_leaves_and_full_scan_is_exact(spark):
    rows = generate_clustered_vectors(2_000)
    rows += [(vec_id, rows[7][1]) for vec_id in range(2_000, 3_000)]
    vectors = frame(spark, DOUBLE_VECTOR_SCHEMA, rows)
    queries = frame(spark, DOUBLE_VECTOR_SCHEMA, rows[::15])
    index = VectorIndex.build(vectors, sample_rows=1_500)
    expected = brute_force_top_k(rows[::15], rows, 10)
    calibration = index.calibrate(queries, 10, sample_queries=80)
    assert (
        index.sizes.sum() == len(rows) and calibration.visits < calibration.leaves / 3
    )
    assert (
        compute_recall(rows_of(index.search(queries, 10, calibration.visits)), expected)
        >= 0.9
    )
    assert (
        rows_of(index.search(queries, 10, calibration.leaves, tile_rows=150, fan_in=5))
        == expected
    )


def test_approximate_neighbours_have_high_recall_and_exact_scores(spark, sample):
    rows = rows_of(read_corpus(spark, sample, "embeddings"), "vec_id", "embedding")
    queries = rows[::20]
    actual = rows_of(approximate_neighbours(spark, sample))
    assert compute_recall(actual, brute_force_top_k(queries, rows, 20)) >= 0.9 and len(
        actual
    ) == 20 * len(queries)
    scores = {
        (q, i): score for q, _, i, score in brute_force_top_k(queries, rows, len(rows))
    }
    assert all(score == scores[q, i] for q, _, i, score in actual)
