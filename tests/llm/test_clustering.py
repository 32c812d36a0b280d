from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketloom.llm.centroid_bounds import Centroids, to_python_ints, initial_bounds
from bracketloom.llm.clustering import (
    assign_vectors,
    collect_centroids,
    cluster_vectors,
)
from bracketloom.llm.definitions import EMBEDDING_CLUSTERS_SQL
from bracketloom.llm.queries import embedding_clusters
from bracketloom.session import create_small_df
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    run_corpus_sql,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.plan_checks import get_physical_plan


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def reference_kmeans(rows, k, rounds):
    """Return the centroids and each row's (id, cluster, squared distance), using exact Python integers."""

    def sampling_key(row):
        return row[0] is None, sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )

    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    centroids = [point for _, point in sorted(points, key=sampling_key)[:k]]
    for _ in range(rounds):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)[::-1]) for vec_id, point in points
    ]


def assert_matches_reference_kmeans(result, rows, k, rounds):
    centroids, assignments = reference_kmeans(rows, k, rounds)
    assert result.centroids == centroids
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in assignments
    ]
    assert_rows_equal(result.assignments.drop("rescans").collect(), expected)


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([1, 10**6, 10**9, 10**40])
)
def test_bound_pruning_matches_brute_force_including_ties(seed, k, scale):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-6, 7, (40, 2)) * float(scale)
    int_vectors = to_python_ints(vectors)
    bounds = initial_bounds(40)
    history = [int_vectors[:k]]
    for _ in range(8):
        bounds = Centroids(history).assign(vectors, bounds)
        assert (
            bounds["cluster"].tolist()
            == ((int_vectors[:, None] - history[-1]) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
            .tolist()
        )
        history.append(
            history[-1]
            + to_python_ints(rng.integers(-1, 2, (k, 2)))
            * (scale if rng.random() < 0.5 else 1)
        )


def test_oscillating_centroid_does_not_trigger_rescans():
    vectors = np.array([[0.0]])
    bounds = initial_bounds(1)
    history = []
    for round_index in range(50):
        history.append(to_python_ints(np.array([[10], [100 + 30 * (round_index % 2)]])))
        bounds = Centroids(history).assign(vectors, bounds)
    # Cumulative centroid movement is 1470, while the bounds have a slack of only 90.
    assert bounds[["rescans", "upper_round", "lower_round"]].tolist() == [(1, 0, 0)]
    bounds = Centroids([*history, to_python_ints(np.array([[10], [9]]))]).assign(
        vectors, bounds
    )
    assert bounds[["cluster", "rescans", "lower_round"]].tolist() == [(1, 2, 50)]


def test_multi_block_clustering_matches_lloyd_with_few_rescans_and_no_vector_shuffle(
    spark, written
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5, 6))[rng.integers(5, size=900)] + 0.3 * rng.normal(
        size=(900, 6)
    )
    rows = [*enumerate(vectors.tolist()), *[(7, vectors[7].tolist())] * 450]
    result = cluster_vectors(
        make_embeddings_df(spark, rows),
        k=5,
        dimensions=6,
        rounds=6,
        block_components=300,
    )
    assert_matches_reference_kmeans(result, rows, k=5, rounds=6)
    pass_plans = [
        get_physical_plan(df)
        for df in written
        if {"bounds", "rescans"} & set(df.columns)
    ]
    assert len(pass_plans) >= 4 and not any("Exchange" in plan for plan in pass_plans)
    assert result.assignments.agg({"rescans": "avg"}).first()[0] < 0.6 * len(pass_plans)


def test_resuming_from_saved_centroids_matches_uninterrupted_run(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(200, 3)).tolist()))
    initial = cluster_vectors(
        make_embeddings_df(spark, rows), k=4, dimensions=3, rounds=1
    )
    resumed = cluster_vectors(
        make_embeddings_df(spark, rows),
        4,
        3,
        rounds=2,
        start=collect_centroids(initial.clusters()),
    )
    assert resumed.centroids != initial.centroids
    assert_matches_reference_kmeans(resumed, rows, k=4, rounds=3)
    for k, dimensions in ((5, 3), (4, 2)):
        with pytest.raises(ValueError, match="centroid"):
            cluster_vectors(
                make_embeddings_df(spark, [(1, [0.0] * dimensions)]),
                k,
                dimensions,
                start=initial.centroids,
            )


def test_assigns_new_vectors_without_shuffle(spark, written):
    centroids = [[1024, 0], [-1024, 0], [2**80, 0]]
    rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [-1.0, 0.001]),
        (2, [2.0**70, 0.0]),
        (3, [0.0, 1e30]),
    ]
    result = assign_vectors(
        make_embeddings_df(spark, [*rows, (4, None), (5, [1.0]), (6, [math.nan, 0.0])]),
        centroids,
    )
    expected = [(None, 1, 1), (1, 0, 1024**2), (1, 0, 1024**2), (2, 2, 0), (3, 0, None)]
    assert (
        collect_sorted_tuples(result.assignments.drop("rescans")) == expected
        and collect_centroids(result.clusters()) == centroids
    )
    assert not any("Exchange" in get_physical_plan(df) for df in written)
    assert (
        assign_vectors(make_embeddings_df(spark, []), centroids).assignments.collect()
        == []
    )
    large_df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS vec_id", "array_repeat(double(id % 2), 8) AS embedding"
    )
    assignments_df = assign_vectors(large_df, [[0] * 8, [1024] * 8]).assignments
    assert (
        assignments_df.where("cluster = vec_id % 2 AND distance = 0").count() == 70_000
    )


def test_handles_invalid_vectors_ties_and_large_components(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [0.0, -0.0]),
        (1, [0.0, -0.0]),
        (1, [-1e-9, 5.0]),
        (None, [2.0, 0.0]),
        (2, [-2.0, 0.0]),
    ]
    rows += [
        (3, [3e38, 1.0]),
        (4, [2.9e38, -7.0]),
        (5, [-1e300, 1e300]),
        (6, [40.0, 1e7]),
        (7, [0.0, 0.0]),
    ]
    result = cluster_vectors(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        k=4,
        dimensions=2,
        rounds=3,
    )
    assert_matches_reference_kmeans(result, rows, k=4, rounds=3)
    assert set(collect_sorted_tuples(result.clusters(), "inertia")) == {(None,)}


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    result = cluster_vectors(
        make_embeddings_df(spark, [(1, [0.5]), (2, [0.5])]), k=8, dimensions=1
    )
    assert collect_sorted_tuples(result.clusters()) == [
        (0, "512", 2, 0, 0),
        (1, "512", 0, 0, 0),
    ]
    empty_result = cluster_vectors(make_embeddings_df(spark, []), k=8, dimensions=1)
    assert (
        empty_result.centroids
        == empty_result.assignments.collect()
        == empty_result.clusters().collect()
        == []
    )


def test_sample_report_matches_reference_sql(spark, sample_dir):
    report_df = embedding_clusters(spark, sample_dir).drop("rescans")
    assert_same_rows(report_df, run_corpus_sql(sample_dir, EMBEDDING_CLUSTERS_SQL))
