"""Tests that vector search over learned partitions has high recall and exact distances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartcast.llm import graph_partition, queries, vector_search
from cartcast.llm.graph_partition import partition_graph, edge_cut_fraction
from cartcast.llm.router import Router, RobustScaler, fit_router
from cartcast.llm.vector_search import (
    build_vector_index,
    recall_by_probes,
    search_vectors,
)
from cartcast.llm.vectors import Vectors, nearest
from cartcast.sources.tables import create_local_df
from tests.compare import rows
from tests.llm.corpus import read_rows

# Extra input columns whose names collide with the operator's internal columns.
CONFLICTING_COLUMNS = (
    "partition partitions score rank query_id is_query row_cell".split()
)


def embeddings(spark, pairs):
    extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    records = [(*pair, *CONFLICTING_COLUMNS) for pair in pairs]
    return create_local_df(
        spark, records, f"vec_id long, embedding array<double>, {extra_fields}"
    ).coalesce(3)


def make_clustered_vectors(count, clusters=40, dimension=16):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(clusters, dimension))
    return centres[np.arange(count) % clusters] + 0.3 * rng.normal(
        size=(count, dimension)
    )


def brute_force_knn(pairs, query_pairs, k=10, exclude_own=True):
    ranked = []
    for query_id, query in query_pairs:
        candidates = [pair for pair in pairs if pair[0] != query_id or not exclude_own]
        top_k = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        ranked += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(ranked)


def assert_exact(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_query_meets_recall_target_with_exact_distances(spark, medium_folder):
    pairs = read_rows(medium_folder, "vec_id", "embedding", table="embeddings")
    vectors = dict(pairs)
    actual = rows(queries.nearest_embeddings(spark, medium_folder))
    expected = brute_force_knn(pairs, [pair for pair in pairs if pair[0] % 100 == 0])
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_few_probes_give_high_recall_on_out_of_sample_clustered_vectors(spark):
    pairs = list(enumerate(make_clustered_vectors(6_000).tolist()))
    index = build_vector_index(embeddings(spark, pairs), max_sample=1_600)
    assert (len(index.sizes), index.sizes.sum()) == (64, 6_000)
    assert index.sizes.max() < 3 * index.sizes.mean()

    query_df = embeddings(spark, pairs[::61])
    expected = brute_force_knn(pairs, pairs[::61])
    recall_curve = recall_by_probes(index, query_df)
    actual_recall = recall(rows(search_vectors(index, query_df, probes=4)), expected)
    assert actual_recall >= 0.9 and actual_recall == pytest.approx(recall_curve[3])
    assert recall_curve[0] < actual_recall and recall_curve[-1] == 1


def test_skewed_partition_is_salted_without_losing_neighbours(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    pairs = list(zip(range(899, -1, -1), points.tolist()))
    index = build_vector_index(embeddings(spark, pairs))
    query_df = embeddings(spark, pairs[::5])
    result_df = search_vectors(index, query_df, probes=len(index.sizes), cell_rows=40)
    assert_exact(rows(result_df), brute_force_knn(pairs, pairs[::5]))

    salt_spec = "cell", vector_search._cell_count(index.sizes, 40)
    salted_df = vector_search._salt_and_replicate(
        index.rows, salt_spec, ("other", lit(1))
    )
    max_cell_rows = (
        salted_df.groupBy("partition", "cell").count().agg(F.max("count")).first()[0]
    )
    assert index.sizes.max() >= 300 and max_cell_rows < 60


def test_small_index_returns_all_valid_vectors_and_ignores_invalid_ones(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [5.0, 5.0]),
    ]
    valid += [(-4, [1e30, 1e-30]), (2**62, [1.0, -0.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = embeddings(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 1.0])])
    index = build_vector_index(df)
    query_pairs = dict(reversed(valid)).items()
    for exclude_own in (True, False):
        actual = rows(search_vectors(index, df, exclude_own=exclude_own))
        assert_exact(
            actual, brute_force_knn(valid, query_pairs, exclude_own=exclude_own)
        )


@pytest.mark.parametrize(
    ("indexed", "asked"),
    [
        ([], [(1, [1.0])]),
        ([(1, None)], []),
        ([(1, [1.0])], []),
        ([(1, [1.0])], [(1, [1.0])]),
    ],
)
def test_search_without_matches_returns_no_rows(spark, indexed, asked):
    df = search_vectors(
        build_vector_index(embeddings(spark, indexed)), embeddings(spark, asked)
    )
    assert df.collect() == []
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_probe_count_increases_until_k_candidates_are_available(spark):
    pairs = list(enumerate(make_clustered_vectors(400).tolist()))
    index = build_vector_index(embeddings(spark, pairs))
    result_df = search_vectors(index, embeddings(spark, pairs[:5]), k=100, probes=1)
    assert index.sizes.max() < 100 and result_df.count() == 500


def test_close_vectors_far_from_the_origin_are_ranked_exactly():
    points = 1e9 + np.random.default_rng(1).integers(0, 4, (300, 5))
    vectors = Vectors(np.arange(300), points)
    pairs = list(enumerate(points.tolist()))
    neighbours = nearest(vectors, vectors, 10)
    assert neighbours.candidates.tolist() == [
        row[2] for row in brute_force_knn(pairs, pairs)
    ]


def test_graph_partitions_are_balanced_and_follow_nonlinear_boundaries():
    angles = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    rings = np.concatenate([ring, 3 * ring + 0.2])
    src = np.arange(120).repeat(8)
    edges = np.stack(
        [src, src // 60 * 60 + np.random.default_rng(2).integers(0, 60, len(src))]
    )
    assert edge_cut_fraction(partition_graph(rings, edges, 1), edges) == 0

    points = make_clustered_vectors(1_003, clusters=8)
    graph = nearest(*[Vectors(np.arange(len(points)), points)] * 2, 10)
    edges = np.stack([graph.queries, graph.candidates])
    labels = partition_graph(points, edges, 3)
    assert (
        set(np.bincount(labels)) == {125, 126}
        and edge_cut_fraction(labels, edges) < 0.05
    )


def test_propagation_reduces_partition_variance_with_similar_edge_cut(monkeypatch):
    def within_variance(labels):
        return sum(
            points[labels == partition].var(axis=0).sum() for partition in range(32)
        )

    points = np.random.default_rng(1).normal(size=(1_280, 16))
    graph = nearest(*[Vectors(np.arange(len(points)), points)] * 2, 10)
    edges = np.stack([graph.queries, graph.candidates])
    refined = partition_graph(points, edges, 5)
    monkeypatch.setattr(graph_partition, "_PROPAGATION_ROUNDS", 0)
    baseline = partition_graph(points, edges, 5)
    assert within_variance(refined) < within_variance(baseline) and set(
        np.bincount(refined)
    ) == {40}
    assert edge_cut_fraction(refined, edges) == pytest.approx(
        edge_cut_fraction(baseline, edges), abs=0.02
    )


def test_router_separates_partitions_with_the_same_centroid():
    angles = np.random.default_rng(4).uniform(0, 2 * np.pi, 400)
    labels = np.arange(400) % 2
    rings = np.column_stack([np.cos(angles), np.sin(angles)]) * (
        1 + 3 * labels[:, None]
    )
    router = fit_router(rings, labels, np.arange(400)[:, None])
    assert (router.scores(rings).argmax(axis=1) == labels).all()


def test_router_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    layers = [rng.normal(size=shape) for shape in [(3, 5), 5, (5, 4), 4, (3, 4)]]
    router = Router(RobustScaler(np.zeros(3), 1.0), *layers)
    inputs = router.scaling.apply(rng.normal(size=(6, 3)))
    targets = rng.dirichlet([1] * 4, 6)

    def loss():
        scores = router.scores(inputs)
        return (
            -(
                targets * (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)))
            ).sum()
            / 6
        )

    for layer, gradient in zip(layers, router.gradients(inputs, targets)):
        for idx in np.ndindex(layer.shape):
            loss_before = loss()
            layer[idx] += 1e-7
            assert (loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )
