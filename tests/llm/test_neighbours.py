from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from bracketloom.llm.hnsw import NO_NODE, HnswGraph
from bracketloom.llm.neighbours import build_index, default_beam_width, search_index
from bracketloom.llm.queries import nearest_embeddings
from bracketloom.session import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.plan_checks import get_physical_plan, find_unscalable_steps


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(results, vectors, query_ids):
    """Validate ranks and scores, then return recall@5. IDs are row indices into ``vectors``."""
    points, hits = unit(vectors), 0
    for query_id in query_ids:
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-14
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:5]))
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize("crowded", [False, True])
def test_hnsw_graph_builds_layers_and_finds_nearest_neighbours(crowded):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3200, 48))
    if crowded:
        vectors[::3] = vectors[0] + 1e-4 * vectors[::3]
    points, queries = np.split(unit(vectors), [3000])
    graph = HnswGraph.build(points, degree=16, beam_width=64)
    assert np.bincount(graph.links.lengths // 16 - 2).tolist() == [2813, 176, 11]
    for node, links in enumerate(graph.links):
        base_neighbours = [
            neighbour for neighbour in links[:32] if neighbour != NO_NODE
        ]
        assert node not in links and 0 < len(base_neighbours) == len(
            set(base_neighbours)
        )
    exact_neighbours = np.argsort(-queries @ points.T)[:, :5]
    assert (
        graph.search(queries, 100)[:, :5, None] == exact_neighbours[:, None]
    ).sum() >= 0.95 * exact_neighbours.size


@pytest.mark.parametrize("dimensions", [64, 256, 768])
def test_recall_on_full_shard_of_random_vectors(dimensions):
    points, queries = np.split(
        unit(np.random.default_rng(0).normal(size=(10_100, dimensions))), [10_000]
    )
    results = HnswGraph.build(points, degree=16, beam_width=64).search(
        queries, default_beam_width(dimensions)
    )
    exact_neighbours = np.argsort(-queries @ points.T)[:, :5]
    assert (
        results[:, :5, None] == exact_neighbours[:, None]
    ).sum() >= 0.9 * exact_neighbours.size


def test_merges_results_across_shards_hosts_and_batches(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shard_rows=40)
    assert (
        index_df.select("shard").distinct().count() == 38 and index_df.count() == 1500
    )
    result_df = search_index(index_df, embeddings_df.where("vec_id % 50 = 0"))
    assert (
        validate_and_compute_recall(result_df.collect(), vectors, range(0, 1500, 50))
        >= 0.99
    )
    assert not find_unscalable_steps(result_df)
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("Generate")
        == 1
    ), "only the queries are copied"


def test_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [1e-310, 0.0]),
    ]
    rows += [
        (2, [0.0, 1.0]),
        (2, [-1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [0.0, 2.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    results = search_index(
        build_index(embeddings_df, shard_rows=2),
        embeddings_df.where("vec_id NOT IN (2, 3, 4, 6)"),
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 2, 0.0),
        (5, 1, 6, 0.0),
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 8))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search_index(
        build_index(embeddings_df, shard_rows=600),
        embeddings_df.where("vec_id IN (3, 900)"),
        beam_width=20,
    )
    assert [row.vec_id for row in result_df.orderBy("query_id", "rank").collect()] == [
        0,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_index(build_index(embeddings_df), queries_df).collect() == []


def test_recall_on_sample_data(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = nearest_embeddings(spark, large_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            result_df.collect(), vectors, range(0, len(vectors), 50)
        )
        >= 0.95
    )


def test_duplicate_rows_do_not_increase_shard_count(spark):
    rows = [(0, [1.0, 0.0])] * 3000 + [
        (vec_id, [1.0, float(vec_id)]) for vec_id in range(1, 40)
    ]
    nodes = build_index(make_embeddings_df(spark, rows), shard_rows=100).collect()
    assert sorted((node.shard, node.vec_ids) for node in nodes) == [
        (0, [vec_id]) for vec_id in range(40)
    ]
