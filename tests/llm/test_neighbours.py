"""Tests for approximate nearest neighbour search over balanced posting lists."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import embeddings, make_invalid_vectors, with_extra_columns
from tests.support import read_input_rows
from wavepool.llm import neighbours
from wavepool.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    assign_closure_clusters,
)
from wavepool.llm.jobs import embedding_neighbours
from wavepool.llm.neighbours import calibrate_pruning, find_nearest_neighbours
from wavepool.llm.vector_index import VectorIndexConfig, build_index


def generate_clustered_vectors(n, seed, dimension=16):
    rng = np.random.default_rng(seed)
    points = (
        rng.normal(size=(40, dimension))[rng.integers(40, size=n)]
        + rng.normal(size=(n, dimension)) / 3
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def brute_force_neighbours(vectors_by_id, query_ids, k):
    """Return the exact top-k neighbours of each query by inner product, summed in dimension order."""
    ids = list(vectors_by_id)
    matrix = np.array(list(vectors_by_id.values()), np.float64)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(
            matrix * np.array(vectors_by_id[query_id], np.float64), axis=1
        )[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected):
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    return len(
        {(q, vec_id, score) for q, _, vec_id, score in actual}
        & {(q, *hit) for q, _, *hit in expected}
    ) / len(expected)


def test_clusters_are_balanced_on_skewed_data():
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(size=(2000, 8)) / 100 + 9, rng.normal(size=(4000, 8))]
    )
    centroids = balanced_centroids(points, 60)
    sizes = np.bincount(assign_closure_clusters(points, centroids, 1, 1)[0])
    assert len(centroids) == 60 and sizes.max() < 2 * sizes.mean()


def test_replicates_only_boundary_points_and_skips_redundant_clusters():
    centroids = np.array([[0, 0], [10, 0], [10, 3], [-30, 0.0]])
    list_ids, offsets = assign_closure_clusters(
        np.array([[1, 0], [4.5, 0], [10, 1.5]]), centroids, replicas=4, ratio=2
    )
    assert [part.tolist() for part in np.split(list_ids, offsets[1:-1])] == [
        [0],
        [0, 1],
        [1, 2],
    ]


@pytest.mark.parametrize("ratio", [1, 2, math.inf])
def test_centroid_graph_search_approximates_brute_force(ratio):
    centroids, queries = np.split(
        generate_clustered_vectors(1100, seed=2).astype(float), [1000]
    )
    distances = ((queries[:, None] - centroids) ** 2).sum(axis=2)
    expected = set(
        zip(*np.nonzero(distances <= ratio * distances.min(axis=1, keepdims=True)))
    )
    selected = set(
        zip(
            *CentroidGraph.of(centroids).select(
                queries, ratio, np.ones(1000, int), fewest=1
            )
        )
    )
    assert len(selected & expected) >= 0.97 * max(len(expected), len(selected))


def test_pruned_search_has_high_recall_and_low_scan_fraction_on_clustered_vectors(
    spark,
):
    points = generate_clustered_vectors(8000, seed=3)
    df = embeddings(spark, points)
    index = build_index(df, VectorIndexConfig(list_size=50, sample_values=16 * 3000))
    queries = df.filter("vec_id % 10 = 0")
    assert index.n_own.sum() == len(points) < index.n_postings.sum()
    pruning = calibrate_pruning(index, queries)
    actual = find_nearest_neighbours(index, queries, pruning.ratio).collect()
    assert (
        recall(
            actual,
            brute_force_neighbours(dict(enumerate(points)), range(0, 8000, 10), 20),
        )
        > 0.92
    )
    assert pruning.recall >= 0.95 and pruning.share_read < 0.06


def test_ranks_unnormalized_vectors_by_inner_product(spark):
    points = generate_clustered_vectors(2000, seed=4) * np.random.default_rng(
        4
    ).lognormal(size=(2000, 1)).astype(np.float32)
    df = embeddings(spark, points)
    actual = find_nearest_neighbours(
        build_index(df, VectorIndexConfig(list_size=30)), df.filter("vec_id % 4 = 0")
    ).collect()
    assert (
        recall(
            actual,
            brute_force_neighbours(dict(enumerate(points)), range(0, 2000, 4), 20),
        )
        > 0.92
    )


def test_unpruned_search_is_exact_with_duplicates_ties_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 200)
    lattice = np.random.default_rng(5).integers(1, 4, size=(150, 4)) * [1, -1, 1, 1]
    points = [
        *lattice.tolist(),
        *generate_clustered_vectors(250, seed=5, dimension=4),
        *[np.float32([0.1, 0.2, 0.3, 9])] * 200,
    ]
    df = with_extra_columns(
        embeddings(spark, [*points, [0.0, -0.0, 0, 0], *make_invalid_vectors(4)]),
        "lists",
        "rank",
    )
    df = df.union(df.filter("vec_id % 3 = 0")).union(
        df.limit(1).withColumn("vec_id", df.vec_id + None)
    )
    index = build_index(df, VectorIndexConfig(n_neighbours=5, list_size=100))
    actual = (
        find_nearest_neighbours(index, df, math.inf)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert list(map(tuple, actual)) == brute_force_neighbours(
        dict(enumerate(points)), range(len(points)), 5
    )
    assert index.postings.filter("vec_id >= 400").count() == 6


def test_returns_k_neighbours_when_nearest_posting_list_is_too_short(spark):
    df = embeddings(spark, generate_clustered_vectors(400, seed=6))
    neighbours_df = find_nearest_neighbours(
        build_index(df, VectorIndexConfig(n_neighbours=50, list_size=8)), df, ratio=1
    )
    assert neighbours_df.count() == 400 * 50


@pytest.mark.parametrize(
    "points", [[], [[1.0, 2.0]], [[1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]]]
)
def test_returns_all_neighbours_when_input_is_smaller_than_k(spark, points):
    df = embeddings(spark, points)
    actual = (
        find_nearest_neighbours(build_index(df), df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert list(map(tuple, actual)) == brute_force_neighbours(
        dict(enumerate(points)), range(len(points)), 20
    )
    assert find_nearest_neighbours(build_index(df), df.limit(0)).count() == 0


def test_job_meets_recall_target_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_rows(sample_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert recall(embedding_neighbours(spark, sample_dir).collect(), expected) >= 0.95
