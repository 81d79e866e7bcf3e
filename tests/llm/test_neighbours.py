"""Compare sharded HNSW nearest-neighbour search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import neighbours, queries
from lectern.llm.hnsw import HnswGraph
from tests.support import assert_same_rows, collect_rows, read_table_rows

EMBEDDINGS = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows, query_rows, k):
    expected = []
    for query_id, query in query_rows:
        candidates = {
            (i, tuple(v)) for i, v in rows if i != query_id and len(v) == len(query)
        }
        distances = sorted(
            (float(np.linalg.norm(np.subtract(v, query))), i) for i, v in candidates
        )
        expected += [
            (query_id, rank, i, d) for rank, (d, i) in enumerate(distances[:k], 1)
        ]
    return expected


def _uniform(random):
    return random.normal(size=(3000, 48))


def _tight_clusters(random):
    centres = random.normal(size=(30, 48))
    return (
        centres[np.maximum(random.integers(-15, 30, 3000), 0)] + _uniform(random) / 100
    )


@pytest.mark.parametrize("make", [_uniform, _tight_clusters])
def test_hnsw_graph_structure_and_recall(make):
    vectors = make(np.random.default_rng(0))
    graph = HnswGraph.build(vectors, degree=12, beam=48)
    assert [layer.shape for layer in graph.layers] == [(3000, 24), (250, 12), (20, 12)]
    for layer in graph.layers:
        adjacency = [
            [neighbour for neighbour in row if neighbour >= 0] for row in layer.tolist()
        ]
        assert layer.max() < len(layer)
        assert all(
            row and len({node, *row}) == len(row) + 1
            for node, row in enumerate(adjacency)
        )
    query_vectors = vectors[-100:]
    approximate = (
        HnswGraph(vectors, 12, graph.neighbours)
        .search(query_vectors, beam=64)
        .nodes[:, :10]
    )
    exact = np.linalg.norm(vectors - query_vectors[:, None], axis=2).argsort(axis=1)[
        :, :10
    ]
    assert np.mean([len({*a} & {*b}) for a, b in zip(approximate, exact)]) > 9.3


def test_search_across_multiple_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 25)
    vectors = np.random.default_rng(1).normal(size=(2400, 24)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    embeddings = spark.createDataFrame(rows, EMBEDDINGS)
    index = neighbours.build_index(embeddings, shard_rows=700)
    query_df = embeddings.filter("vec_id < 60")
    assert index.count() == 4
    assert sorted(collect_rows(index.selectExpr("explode(ids)"))) == [
        (i,) for i in range(2400)
    ]

    exact = neighbours.search(index, query_df, exact=True)
    assert_same_rows(exact, brute_force_neighbours(rows, rows[:60], 10))
    assert (
        neighbours.compute_recall(neighbours.search(index, query_df, beam=16), exact)
        > 0.95
    )


def test_handles_invalid_rows_duplicates_and_ties(spark):
    valid_rows = [(i, [1.0, 2.0]) for i in range(100, 400)]
    valid_rows += [
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [1.0, 1.0]),
        (3, [2.0**127, 2.0**-149]),
    ]
    valid_rows += [(4, [1.0, 2.0, 3.0]), (5, [0.0, 2.0, 3.0]), (6, [7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 2.0])]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS)
    embeddings = embeddings.withColumns(
        {name: F.lit("mine") for name in ("id", "shard", "score")}
    )
    result = neighbours.search(
        neighbours.build_index(embeddings, shard_rows=200), embeddings, k=3
    )
    assert_same_rows(result, set(brute_force_neighbours(valid_rows, valid_rows, 3)))


def test_heavily_duplicated_row_does_not_skew_shards(spark, monkeypatch):
    original_build = neighbours._build_shard

    def build_with_row_limit(degree, beam, schema, rows):
        if len(rows) > 1000:
            raise MemoryError(f"a shard got {len(rows)} rows")
        return original_build(degree, beam, schema, rows)

    monkeypatch.setattr(neighbours, "_build_shard", build_with_row_limit)
    embeddings = spark.range(5000).selectExpr(
        "least(id, 99) AS vec_id", "array(1D, vec_id) AS embedding"
    )
    index = neighbours.build_index(embeddings, shard_rows=1000)
    assert sorted(collect_rows(index.selectExpr("explode(ids)"))) == [
        (i,) for i in range(100)
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS)
    index = neighbours.build_index(empty_df)
    assert neighbours.search(index, empty_df).isEmpty()
    assert neighbours.search(
        index, spark.createDataFrame([(1, [1.0])], EMBEDDINGS)
    ).isEmpty()


def test_recall_and_distances_on_sample_embeddings(spark, large_site):
    rows = [row[:2] for row in read_table_rows(large_site, "embeddings")]
    exact = {
        (q, i): d
        for q, _, i, d in brute_force_neighbours(
            rows, [r for r in rows if r[0] % 100 == 0], 10
        )
    }
    result = queries.nearest_neighbours(spark, large_site)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = {(q, i): d for q, _, i, d in collect_rows(result)}
    common_pairs = actual.keys() & exact.keys()
    assert len(actual) == len(exact) and len(common_pairs) >= 0.95 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-14) for pair in common_pairs
    )
