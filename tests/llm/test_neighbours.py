import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkiln.llm import queries
from modelkiln.llm.neighbours import (
    HammingBall,
    IndexConfig,
    MultiIndex,
    learn_projection,
    find_nearest_neighbours,
)
from tests.support import assert_rows_equal, read_input


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: F.lit(name) for name in ("id", "vector", "score", "shard")}
    )


def recall(neighbours, vectors, query_ids, k):
    """Compute recall@k against exact search, asserting that scores are exact and sorted."""
    neighbours = neighbours.toPandas().sort_values("rank")
    hits = 0
    assert set(neighbours.query_id) == set(query_ids)
    for query_id, top_k in neighbours.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            top_k["rank"].tolist() == list(range(1, k + 1))
            and top_k.score.is_monotonic_decreasing
        )
        assert top_k.score.to_numpy() == pytest.approx(scores[top_k.vec_id], rel=1e-12)
        hits += len(set(top_k.vec_id) & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_probing_finds_every_code_at_every_radius():
    rng = np.random.default_rng(0)
    codes = rng.integers(2**16, size=(3000, 3), dtype=np.uint16)
    codes[:1500] &= rng.integers(2**16, size=(1500, 3), dtype=np.uint16) & 0x0F0F
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    ball = HammingBall(MultiIndex(codes), codes[0])
    for radius in range(49):
        assert (
            ball.widen(radius).tolist() == np.flatnonzero(distances == radius).tolist()
        )


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    rotated_vertices = (
        rng.choice([-1.0, 1.0], size=(500, 8)) @ np.linalg.qr(rng.normal(size=(8, 8))).Q
    )
    rotation = learn_projection(rotated_vertices, 8, seed=1)
    assert rotation.T @ rotation == pytest.approx(np.eye(8))
    assert (
        np.abs(rotated_vertices @ rotation).mean()
        > np.abs(rotated_vertices).mean() + 0.02
    )


def test_query_has_high_recall(spark, small):
    rows = sorted(read_input(small, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours_df = queries.embedding_neighbours(spark, small)
    assert recall(neighbours_df, vectors, range(0, len(rows), 20), 20) >= 0.95


def test_high_recall_across_many_cells_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.3, (1500, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (500, 24))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    config = IndexConfig(sample_rows=200, shard_rows=400, block_queries=50)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 10, config
    )
    assert recall(neighbours_df, vectors, range(0, 1500, 10), 10) >= 0.95


def test_high_recall_when_later_shards_start_from_earlier_results(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 24)) * rng.lognormal(0, 0.3, (2000, 1))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    config = IndexConfig(sample_rows=200, shard_rows=100)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 10, config
    )
    assert recall(neighbours_df, vectors, range(0, 2000, 50), 10) >= 0.95


@pytest.mark.parametrize("k", [3, 50])
def test_ties_and_partial_top_k_propagate_to_later_shards(spark, k):
    vectors_df = make_vectors_df(spark, [(n, [1.0, 2.0]) for n in range(40)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 0"), vectors_df, k, IndexConfig(shard_rows=2)
    )
    assert_rows_equal(neighbours_df, [(0, n, n, 5.0) for n in range(1, 40)][:k])


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (4, [-2.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), vectors_df, k=20
    )
    assert_rows_equal(neighbours_df, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 4, -2.0)])


def test_empty_tables_have_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for tables in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(*tables, k=3).isEmpty()
