"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from lectern.llm.batches import arrow_schema, to_record_batch
from lectern.llm.hnsw import INSERT_BATCH_SIZE, Beams, HnswGraph
from lectern.operators.ordered import first_rows
from lectern.session import configure_worker_pythonpath
from lectern.sources.scratch import materialize, materialize_with_metrics

# Identical vectors share a node: node i maps to ids[id_offsets[i]:id_offsets[i + 1]].
INDEX_SCHEMA = (
    "dimension int, shard int, degree int, ids array<long>, id_offsets array<int>, "
    "vectors array<double>, neighbours array<int>"
)
_HITS_SCHEMA = "query_id long, id long, score double"
QUERY_BLOCK = 8192


def build_index(
    embeddings: DataFrame,
    *,
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid embeddings as a DataFrame with one HNSW graph per row (``INDEX_SCHEMA``).

    Rows are hashed by key and vector into shards of about ``shard_rows``, so frequent vectors do
    not cause skew. Each node has ``degree`` neighbours (twice as many in the bottom layer), chosen
    by a search of width ``beam``. Rows are skipped if the key is null or the vector is null,
    empty, all zeros or has a null or non-finite component. Vectors of different dimensions are
    indexed separately, and duplicate rows are dropped.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most beam")
    configure_worker_pythonpath(embeddings.sparkSession)
    num_shards = embeddings.count() // shard_rows + 1
    rows = _distinct_valid_embeddings(embeddings, key, vector_col)
    sharded = rows.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(id, vector), {num_shards}))")
    )
    build_fn = partial(_build_shard, degree, beam, arrow_schema(INDEX_SCHEMA))
    grouped = sharded.groupBy("dimension", "shard")
    return materialize(
        grouped.applyInArrow(lambda shard: build_fn(shard), INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    beam: int = 128,
    exact: bool = False,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, excluding rows with the query's own key.

    Returns ``query_id``, ``rank``, the key column and ``score``. Each block of queries is run
    against every shard, and the per-shard results are merged by ascending distance, then key.
    ``score`` is the distance between the original vectors in double precision. ``exact`` uses a
    brute-force scan instead of the graphs, providing ground truth for ``compute_recall``. Invalid
    queries (see ``build_index``) are skipped, and an empty index returns no rows.
    """
    configure_worker_pythonpath(index.sparkSession)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    valid_queries, metrics = materialize_with_metrics(
        _distinct_valid_embeddings(queries, key, vector_col), rows="count(*)"
    )
    last_block = metrics["rows"] // QUERY_BLOCK
    shard_queries = valid_queries.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(id, vector), {last_block + 1}))")
    )
    shard_queries = shard_queries.withColumn(
        "shard", F.expr(f"explode(sequence(0, {last_shard}))")
    )
    graphs = index.withColumn("block", F.expr(f"explode(sequence(0, {last_block}))"))

    method = partial(
        _exact_search if exact else HnswGraph.search, beam=max(beam, k + 1)
    )
    search_fn = partial(_search_shard, method, k, arrow_schema(_HITS_SCHEMA))
    group_keys = "dimension", "shard", "block"
    cogrouped = graphs.groupBy(*group_keys).cogroup(shard_queries.groupBy(*group_keys))
    hits = cogrouped.applyInArrow(
        lambda shard, block: search_fn(shard, block), _HITS_SCHEMA
    )
    top_k = first_rows(hits, ["query_id"], ["score", "id"], k)
    return top_k.selectExpr("query_id", "int(pos) AS rank", f"id AS `{key}`", "score")


def compute_recall(results: DataFrame, exact: DataFrame, key: str = "vec_id") -> float:
    """Return the fraction of ``exact`` neighbours in ``results``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        results.select("query_id", key, F.lit(1).alias("hit")),
        ["query_id", key],
        "left",
    )
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def _distinct_valid_embeddings(
    embeddings: DataFrame, key: str, vector_col: str
) -> DataFrame:
    """Drop invalid rows and deduplicate, since duplicates would all hash to the same shard."""
    rows = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_rows = rows.filter(
        f"id IS NOT NULL AND exists(vector, x -> x <> 0) AND {is_finite}"
    )
    return valid_rows.distinct().withColumn("dimension", F.size("vector"))


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = from_list_array(rows["vector"].combine_chunks())[0]
    return rows["id"].to_numpy(), values.astype(np.float64).reshape(len(rows), -1)


def _build_shard(degree: int, beam: int, schema: pa.Schema, rows: pa.Table) -> pa.Table:
    ids, vectors = _ids_and_vectors(rows)
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(mix64(np.arange(len(unique_vectors)) + 1))
    nodes, ids = np.unique(
        np.column_stack([np.argsort(order)[inverse.ravel()], ids]), axis=0
    ).T
    graph = HnswGraph.build(unique_vectors[order], degree, beam)
    shard = {
        "dimension": rows["dimension"][0],
        "shard": rows["shard"][0],
        "degree": degree,
        "ids": ids.copy(),
        "id_offsets": run_offsets(nodes),
        "vectors": graph.vectors.ravel(),
        "neighbours": graph.neighbours,
    }
    return pa.Table.from_pylist([shard], schema)


def _search_shard(
    method: Callable[[HnswGraph, np.ndarray], Beams],
    k: int,
    schema: pa.Schema,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    if not len(shard) or not len(block):
        return schema.empty_table()
    ids, id_offsets, vectors, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("ids", "id_offsets", "vectors", "neighbours")
    )
    graph = HnswGraph(
        vectors.reshape(len(id_offsets) - 1, -1), shard["degree"][0].as_py(), neighbours
    )
    batches = []
    for start in range(0, len(block), INSERT_BATCH_SIZE):
        query_ids, queries = _ids_and_vectors(block.slice(start, INSERT_BATCH_SIZE))
        candidates = method(graph, queries)
        row, column = np.nonzero(candidates.nodes >= 0)
        nodes = candidates.nodes[row, column]
        # A node's ids are sorted and tie on distance, so only the first k + 1 can reach the top k.
        counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        hit_ids = ids[concat_ranges(id_offsets[nodes], counts)]
        candidate_idx = segment_ids(counts_to_offsets(counts))
        row, scores = (
            row[candidate_idx],
            np.sqrt(candidates.distances[row, column])[candidate_idx],
        )
        order = np.lexsort((hit_ids, scores, row))
        order = order[hit_ids[order] != query_ids[row[order]]]
        query_offsets = run_offsets(row[order])
        top_k = order[
            np.arange(len(order)) - query_offsets[segment_ids(query_offsets)] < k
        ]
        columns = {
            "query_id": query_ids[row[top_k]],
            "id": hit_ids[top_k],
            "score": scores[top_k],
        }
        batches.append(to_record_batch(columns, schema))
    return pa.Table.from_batches(batches)


def _exact_search(graph: HnswGraph, queries: np.ndarray, beam: int) -> Beams:
    distances = np.stack(
        [np.square(graph.vectors - query).sum(axis=1) for query in queries]
    )
    nodes = np.broadcast_to(np.arange(len(graph.vectors)), distances.shape)
    return Beams(nodes, distances).nearest(beam)
