"""Chosen Path candidates for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Every set is embedded as 128 MinHash tokens. A bucket of sets is split by sampling a few token
positions and grouping the sets by their tokens at those positions. Small buckets are searched by
brute force and large ones are split again on new positions. Similar sets collide along at least
one path with a known probability, so the search is repeated enough times to meet the target
recall. All repetitions run together, one level per pass.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import from_binary_array, segment_ids, mix64, to_binary_array
from lectern.llm.batches import Columns, map_groups
from lectern.llm.components import smallest_connected
from lectern.llm.minhash import required_trials, minhash_signatures
from lectern.operators.joins import broadcast_if_small, materialize_lookup, union_all
from lectern.operators.ordered import single_task_rows
from lectern.sources.scratch import materialize_with_metrics

NUM_TOKENS = 128
# At a similarity of 0.8, a pair shares 2 * 0.8^3 = 1.02 child buckets on average, so the expected
# number of shared paths stays roughly constant.
BRANCHES, TOKENS_PER_SPLIT = 2, 3
MAX_DEPTH = 6
LEAF_SETS = 256
# Splitting stops once a bucket's mean similarity reaches this fraction of the threshold.
DENSITY_THRESHOLD = 0.9
_DENSITY_TOKENS = 48
_MEMBER_BYTES = 32


def embed(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the two-byte MinHash tokens for each segment of shingle hashes."""
    tokens = mix64(minhash_signatures(hashes, offsets, NUM_TOKENS)).astype(
        "<u2", order="C"
    )
    return to_binary_array(
        tokens.ravel().view(np.uint8), 2 * NUM_TOKENS * np.arange(len(offsets))
    )


def required_repetitions(threshold: float, recall: float) -> int:
    """Return the repetitions needed to reach ``recall`` for pairs at the threshold at max depth."""
    survival_prob = 1.0
    for _ in range(MAX_DEPTH):
        survival_prob = 1 - (
            1 - threshold**TOKENS_PER_SPLIT * survival_prob
        ) ** _branching_factor(threshold)
    return required_trials(survival_prob, recall)


def candidate_edges(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return candidate edges ``node, other`` connecting similar rows of ``sets (node, tokens)``.

    ``sets`` should be materialized. A bucket yields at most one edge per member. If splitting
    cannot shrink a bucket, all its members are connected, so no candidate is lost to a size limit.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    max_leaf_size = min(LEAF_SETS, single_task_rows(sets.sparkSession))
    roots = F.expr(f"explode(sequence(1, {required_repetitions(threshold, recall)}))")
    frontier = sets.withColumn("bucket", roots)
    leaves, unsplit, leaf_row_count = [], [], 0
    for _ in range(MAX_DEPTH):
        children = _split_buckets(frontier, _branching_factor(threshold), max_leaf_size)
        members, metrics = materialize_with_metrics(
            children, all="count(*)", crowded=f"count_if(size > {max_leaf_size})"
        )
        leaves.append(members.filter(f"size <= {max_leaf_size}"))
        leaf_row_count += metrics["all"] - metrics["crowded"]
        if not metrics["crowded"]:
            break
        oversized = members.filter(f"size > {max_leaf_size}")
        lookup = broadcast_if_small(oversized, _MEMBER_BYTES * metrics["crowded"])
        similarities = _mean_similarity(sets.join(lookup, "node"))
        is_dense = f"similarity >= {DENSITY_THRESHOLD * threshold}D"
        similarities, metrics = materialize_with_metrics(
            similarities, sparse=f"count_if(NOT {is_dense})"
        )
        unsplit.append(
            oversized.join(similarities.filter(is_dense), "bucket", "left_semi")
        )
        if not metrics["sparse"]:
            break
        sparse = oversized.join(similarities.filter(is_dense), "bucket", "left_anti")
        frontier = sparse.join(sets, "node")
    else:
        unsplit.append(frontier)

    # Allow estimates up to four standard errors below the threshold; exact verification runs later.
    cutoff = threshold - 4 * np.sqrt(threshold * (1 - threshold) / NUM_TOKENS)
    lookup = broadcast_if_small(union_all(leaves), _MEMBER_BYTES * leaf_row_count)
    leaf_edges = map_groups(
        sets.join(lookup, "node").select("bucket", "node", "tokens"),
        partial(_brute_force, cutoff),
        "node long, other long",
    )
    return union_all(
        [leaf_edges, *(df.select("node", "other") for df in unsplit)]
    ).distinct()


def _branching_factor(threshold: float) -> int:
    return max(BRANCHES, int(np.ceil(threshold**-TOKENS_PER_SPLIT)))


def _split_buckets(
    frontier: DataFrame, num_branches: int, max_leaf_size: int
) -> DataFrame:
    """Return ``bucket, node, size, other`` for child buckets with at least two sets.

    ``other`` is the bucket's smallest node. Leaf buckets with identical members are deduplicated.
    """

    def build_bucket_expr(branch: int) -> str:
        positions = (
            f"pmod(xxhash64(bucket, {branch}, {i}), {NUM_TOKENS})"
            for i in range(TOKENS_PER_SPLIT)
        )
        sampled_tokens = ", ".join(
            f"substring(tokens, 1 + 2 * int({pos}), 2)" for pos in positions
        )
        return f"xxhash64(bucket, {branch}, {sampled_tokens})"

    paths = f"explode(array({', '.join(map(build_bucket_expr, range(num_branches)))})) AS bucket"
    children = frontier.selectExpr("node", paths)
    bucket_stats = children.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr("min(node) AS other"),
        F.expr("bit_xor(node) AS roster"),
    )
    dedup_key = F.expr(f"if(size <= {max_leaf_size}, roster, bucket) AS alike")
    grouped = bucket_stats.filter("size > 1").groupBy("size", "other", dedup_key)
    buckets = grouped.agg(F.expr("min(bucket) AS bucket")).drop("alike")
    return children.join(materialize_lookup(buckets), "bucket")


def _mean_similarity(members: DataFrame) -> DataFrame:
    """Estimate mean pairwise similarity as ``bucket, similarity``, using only partial sums.

    Each token maps to a random sign. The correlation between two sets' signs equals their
    similarity, so a bucket's squared mean sign estimates the mean over all its pairs.
    """
    signs = [
        f"if(substring(tokens, {1 + 2 * i}, 1) < X'80', 1, -1)"
        for i in range(_DENSITY_TOKENS)
    ]
    squares = " + ".join(f"pow(sum({sign}) / count(*), 2)" for sign in signs)
    return members.groupBy("bucket").agg(
        F.expr(f"({squares}) / {len(signs)} AS similarity")
    )


def _brute_force(
    cutoff: float, buckets: np.ndarray, nodes: pa.Array, tokens: pa.Array
) -> Columns:
    """Cluster each bucket by pairwise token similarity and link members to their cluster root."""
    node = nodes.to_numpy()
    signatures = from_binary_array(tokens)[0].view("<u2").reshape(-1, NUM_TOKENS)
    row = np.arange(len(node))
    bucket_end = buckets[1:][segment_ids(buckets)]
    root = row
    for offset in range(1, np.diff(buckets).max()):
        row = row[row + offset < bucket_end[row]]
        unmerged = row[root[row] != root[row + offset]]
        matched = unmerged[
            (signatures[unmerged] == signatures[unmerged + offset]).sum(axis=1)
            >= cutoff * NUM_TOKENS
        ]
        root = smallest_connected(root[matched], root[matched + offset], len(node))[
            root
        ]
    is_non_root = node != node[root]
    return {"node": node[is_non_root], "other": node[root[is_non_root]]}
