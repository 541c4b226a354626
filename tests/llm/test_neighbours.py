"""Compare graph-based nearest neighbour search with brute force on random vectors."""

import math

import numpy as np
import pytest

from candleflow.llm import neighbours
from candleflow.llm.neighbours import (
    IndexConfig,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from candleflow.llm.small_world import NO_NODE, Graph
from candleflow.runtime import scratch_table
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows, element_type="DOUBLE"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    )


def make_index_table(vectors_df, **config_kwargs):
    return scratch_table(build_index(vectors_df, IndexConfig(**config_kwargs)), "index")


def brute_force_knn(rows, queries, k=10):
    return [
        (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
        for query_id, query in sorted(queries)
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id and len(vector) == len(query)
            )[:k],
            1,
        )
    ]


def listed(df):
    return sorted(map(tuple, df.collect()))


def make_clustered_vectors(count, dims, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, dims))[rng.integers(40, size=count)]
    return centres + spread * rng.normal(size=(count, dims))


@pytest.mark.parametrize("spread", [1e-6, 0.05, 10])
def test_graph_search_has_high_recall_with_few_distance_computations(
    spread, monkeypatch
):
    points, queries = np.split(make_clustered_vectors(6_100, 12, spread), [6_000])
    original_graph = Graph.build(points, links=8, beam=32)
    graph = Graph.from_flat(points, original_graph.flat(), links=8)
    assert [len(layer) for layer in graph.layers] == [11, 93, 750, 6_000]
    assert all(layer.max() < len(layer) for layer in graph.layers)

    comparison_counts = []
    original_distances = Graph._distances

    def spy_distances(self, query_batch, nodes):
        comparison_counts.append(np.count_nonzero(nodes != NO_NODE))
        return original_distances(self, query_batch, nodes)

    monkeypatch.setattr(Graph, "_distances", spy_distances)
    neighbour_ids, _ = graph.search(queries, 40)
    ground_truth = np.argsort(np.linalg.norm(queries[:, None] - points, axis=2))[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, neighbour_ids)
            ]
        )
        > 0.95
    )
    assert sum(comparison_counts) < 0.1 * len(queries) * len(points)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "scale, offset", [(1, 0), (1e-30, 0), (1e30, 0), (1e-8, 0), (1, 1e5)]
)
def test_float32_vectors_give_exact_distances_at_any_magnitude(scale, offset):
    samples = (offset + scale * make_clustered_vectors(3_100, 12, 0.5)).astype(
        np.float32
    )
    points, queries = np.split(samples, [3_000])
    graph = Graph.from_flat(
        points, Graph.build(points, links=8, beam=32).flat(), links=8
    )
    neighbour_ids, squared_distances = graph.search(queries, 40)

    exact_squared_distances = np.square(
        queries.astype(np.float64)[:, None] - points
    ).sum(2)
    np.testing.assert_allclose(
        squared_distances,
        np.take_along_axis(exact_squared_distances, neighbour_ids, 1),
        rtol=1e-12,
    )
    assert (np.diff(squared_distances) >= 0).all()
    ground_truth = np.argsort(exact_squared_distances)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, neighbour_ids)
            ]
        )
        > 0.95
    )


def test_queries_can_exceed_index_precision_and_range(spark):
    rows = list(
        enumerate(make_clustered_vectors(200, 6, 1).astype(np.float32).tolist())
    )
    queries = [(-1, [value + 1e-12 for value in rows[0][1]]), (-2, [1e100] * 6)]
    result_df = find_nearest_neighbours(
        make_index_table(vectors(spark, rows, "FLOAT")), vectors(spark, queries)
    )
    assert listed(result_df) == brute_force_knn(rows, queries)


@pytest.mark.parametrize("count", [1, 2, 5, 300, 700])
def test_every_node_is_reachable(count):
    points = make_clustered_vectors(count, 30, 0.01)
    [neighbour_ids], _ = Graph.build(points, links=2, beam=4).search(points[:1], count)
    assert sorted(neighbour_ids) == list(range(count))


def test_merges_shards_and_query_blocks_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    rows = list(enumerate(np.random.default_rng(2).normal(size=(6_000, 48)).tolist()))
    index_df = make_index_table(vectors(spark, rows), shard_rows=2_000)
    queries_df = vectors(spark, rows[::100])
    assert sorted(
        sum((row.ids for row in index_df.select("ids").collect()), [])
    ) == list(range(6_000))
    assert index_df.count() == 3

    approx_df = find_nearest_neighbours(index_df, queries_df, beam=48)
    exact_df = find_exact_neighbours(index_df, queries_df)
    assert listed(exact_df) == brute_force_knn(rows, rows[::100])
    pairs = [{(row[0], row[2]) for row in listed(df)} for df in (approx_df, exact_df)]
    assert 0.9 < compute_recall(approx_df, exact_df) == len(pairs[0] & pairs[1]) / 600
    for query_id, _, vec_id, distance in listed(approx_df):
        assert distance == pytest.approx(
            math.dist(rows[query_id][1], rows[vec_id][1]), rel=1e-12
        )


@pytest.mark.parametrize("lane_shards", [3, 256])
def test_task_merges_shard_group_without_shuffling_graphs(
    spark, monkeypatch, capsys, lane_shards
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 3)
    monkeypatch.setattr(neighbours, "LANE_SHARDS", lane_shards)
    points = np.random.default_rng(4).integers(1, 4, size=(700, 5)).astype(float)
    rows = list(enumerate(points.tolist()))
    index_df = build_index(vectors(spark, rows), IndexConfig(shard_rows=100))
    result_df = find_nearest_neighbours(index_df, vectors(spark, rows[::25]))
    assert listed(result_df) == brute_force_knn(rows, rows[::25])
    result_df.explain()
    assert "id_offsets" not in capsys.readouterr().out


def test_duplicate_vectors_do_not_skew_shards_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(3).integers(1, 5, size=(1_500, 4)).astype(float)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -20))
    index_df = make_index_table(vectors(spark, rows), shard_rows=300)
    assert max(len(row.ids) for row in index_df.collect()) < 400
    result_df = find_nearest_neighbours(index_df, vectors(spark, rows[::50]))
    assert listed(result_df) == brute_force_knn(rows, rows[::50])
    reordered_index_df = make_index_table(vectors(spark, rows[::-1]), shard_rows=300)
    assert sorted(reordered_index_df.collect()) == sorted(index_df.collect())


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e30]),
        (3, [1e-30, 0.0]),
        (4, [1.0] * 3),
        (5, [2.0] * 3),
    ]
    valid_rows += [(6, [1.0] * 50_000)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
        ],
    )
    assert listed(
        find_nearest_neighbours(make_index_table(vectors_df), vectors_df)
    ) == brute_force_knn(valid_rows, valid_rows)


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        assert (
            find_nearest_neighbours(make_index_table(vectors_df), queries_df).collect()
            == []
        )
