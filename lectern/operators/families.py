"""Candidate generation for a top-k similarity join over families of sets.

Two families that share ``n`` members share one outside their ``n - 1`` most frequent (prefix
filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Families are therefore joined only on their
prefix members, in tiles of bounded size, and a tile emits only each family's possible top matches.
A first pass compares every family against one tile. Those scores give a lower bound on the overlap
that a better match needs, which shortens the family's prefix for the second, exhaustive pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import materialize_lookup
from lectern.operators.tiles import shared_counts
from lectern.session import configure_worker_pythonpath
from lectern.sources.scratch import materialize

BLOCK_FAMILIES = 1024


def related_families(families: DataFrame, min_overlap: int) -> DataFrame:
    """Return ``owner, other, shared`` for ordered candidate family pairs, including self-pairs.

    ``families`` has ``family``, its ``members`` as numbers with the rarest first, the ``size``
    and ``name`` of its top-ranked set, its ``largest`` set size, and the number of matches to
    find (``wants``). Sizes are 0 if the score ignores them. A pair is pruned only if it shares
    fewer than ``min_overlap`` members, or if ``wants`` other families outrank it for each of the
    owner's sets.
    """
    configure_worker_pythonpath(families.sparkSession)
    families = materialize(families)
    prefix_index = _explode_prefixes(families, str(min_overlap))
    block_counts = prefix_index.groupBy("member").agg(
        F.expr(f"ceil(count(*) / {BLOCK_FAMILIES}) AS blocks")
    )
    block_counts = materialize_lookup(block_counts)
    hash_block_sql = "pmod(xxhash64(family), blocks)"
    all_blocks_sql = "explode(sequence(0L, blocks - 1))"
    id_type = families.schema["family"].dataType.simpleString()

    def join_in_tiles(probes: DataFrame, target_blocks_sql: str) -> DataFrame:
        probe_exprs = (
            "true AS asks",
            f"{hash_block_sql} AS row_block",
            f"{target_blocks_sql} AS column_block",
        )
        candidate_exprs = (
            "false AS asks",
            f"{target_blocks_sql} AS row_block",
            f"{hash_block_sql} AS column_block",
        )
        tiled_probes, tiled_candidates = (
            df.join(block_counts, "member").selectExpr(
                *prefix_index.columns, *tile_exprs
            )
            for df, tile_exprs in (
                (probes, probe_exprs),
                (prefix_index, candidate_exprs),
            )
        )
        tiles = tiled_probes.union(tiled_candidates).groupBy(
            "member", "row_block", "column_block"
        )
        schema = f"owner {id_type}, other {id_type}, shared long, needed long"
        return tiles.applyInArrow(
            lambda tile: _top_matches_in_tile(tile, min_overlap), schema
        )

    initial_matches = join_in_tiles(
        _explode_prefixes(families, "size(members)"), hash_block_sql
    )
    overlap_bounds = initial_matches.groupBy(F.expr("owner AS family")).agg(
        F.expr("int(max(needed)) AS needed")
    )
    matches = join_in_tiles(
        _explode_prefixes(families.join(overlap_bounds, "family"), "needed"),
        all_blocks_sql,
    )
    return matches.drop("needed").distinct()


def _explode_prefixes(families: DataFrame, needed: str) -> DataFrame:
    prefix_sql = f"slice(members, 1, size(members) - {needed} + 1)"
    return families.selectExpr("*", f"explode({prefix_sql}) AS member")


def _top_matches_in_tile(tile: pa.Table, min_overlap: int) -> pa.Table:
    """Compare a tile's probe families with its candidates, and keep each probe's top matches.

    Candidates rank by ``overlap / (probe size + candidate size)``, which gives the same order as
    Jaccard similarity.
    """
    tile = tile.sort_by([("size", "ascending"), ("name", "ascending")])
    is_probe, size, largest, top_k = (
        tile[c].to_numpy() for c in ("asks", "size", "largest", "wants")
    )
    probe_idx = np.flatnonzero(is_probe)
    candidate_idx = np.flatnonzero(~is_probe)
    members = tile["members"].combine_chunks()
    overlap = shared_counts(
        members.flatten().to_numpy(),
        members.value_lengths().to_numpy(),
        probe_idx,
        candidate_idx,
    )
    overlap[overlap < min_overlap] = 0

    min_size = np.maximum(size[probe_idx], 1)
    max_size = np.maximum(largest[probe_idx], 1)
    lower_bounds = np.sort(
        np.pad(overlap / (max_size[:, None] + size[candidate_idx]), ((0, 0), (1, 0))),
        axis=1,
    )
    cutoff = lower_bounds[
        np.arange(len(probe_idx)),
        np.maximum(len(candidate_idx) + 1 - top_k[probe_idx], 0),
    ]
    row, column = np.nonzero(
        (overlap > 0)
        & (overlap / (min_size[:, None] + size[candidate_idx]) >= cutoff[:, None])
    )

    # Among candidates with equal overlap, the tile's sort order is already the rank order.
    group_key = row * (overlap.max(initial=0) + 1) + overlap[row, column]
    order = np.argsort(group_key, kind="stable")
    rank = np.arange(len(order)) - np.searchsorted(group_key[order], group_key[order])
    top_idx = order[rank < top_k[probe_idx[row[order]]]]
    row, column = row[top_idx], column[top_idx]
    required_overlap = np.ceil(
        cutoff * min_size / np.where(size[probe_idx] > 0, 1 - cutoff, 1) - 1e-6
    )
    return pa.table(
        {
            "owner": tile["family"].take(probe_idx[row]),
            "other": tile["family"].take(candidate_idx[column]),
            "shared": overlap[row, column].astype(np.int64),
            "needed": np.maximum(required_overlap, min_overlap).astype(np.int64)[row],
        }
    )
