"""Exact Jaccard similarity within groups of candidate sets, without materializing all pairs.

A small group is compared in a single tile. A larger group is first compared with its consensus,
the shingles that most members have. Jaccard distance satisfies the triangle inequality, so members
close to the consensus (the core) are linked without pairwise comparison. The others are compared
with the group block by block, in bounded-size tiles distributed across the cluster. Only each
member's symmetric difference from the consensus is shuffled to the tiles, and a tile emits at most
one row per member.

Members that differ only in shingles unique to them, such as documents generated from a template,
are equally similar to every other member. Each such equivalence class (a family) sends a single
representative to the tiles, regardless of its size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    segment_sums,
    to_list_array,
)
from lectern.llm.batches import Columns, map_groups
from lectern.llm.components import smallest_connected
from lectern.llm.texts import repeats
from lectern.operators.joins import join_aggregate, materialize_lookup, union_all
from lectern.operators.ordered import single_task_rows
from lectern.operators.tiles import shared_counts
from lectern.sources.scratch import materialize, materialize_with_metrics

# Blocks stay small until a group has enough tiles for all tasks, then grow up to a maximum size.
SMALL_BLOCK_SETS, BLOCK_SETS = 100, 1024
SHINGLES_PER_BLOCK = 500_000
# Results are exact for any consensus, so a sample of about this many members is enough.
CONSENSUS_SAMPLE_SIZE = 31
_EPSILON = 1e-9


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the distinct hashes in each segment."""
    distinct = ~repeats(hashes, offsets)[1]
    return to_list_array(
        hashes[distinct].view(np.int64),
        counts_to_offsets(segment_sums(distinct, offsets)),
    )


def link_similar_members(
    members: DataFrame, sets: DataFrame, threshold: float, count_links: bool
) -> DataFrame:
    """Link the ``members (group, node, copies)`` whose ``sets (node, shingles)`` are similar.

    ``sets`` may contain duplicate rows. Returns ``node, other, links`` rows with the same connected
    components as the full similarity graph. With ``count_links``, a node's ``links`` sum to the
    total ``copies`` of its neighbours; without it, more members can skip comparison.
    """
    sets_per_block = min(BLOCK_SETS, single_task_rows(members.sparkSession))
    load_expr = (
        f"greatest(1 / {sets_per_block}, size(shingles) / {SHINGLES_PER_BLOCK}) AS load"
    )
    sized_sets = sets.dropDuplicates(["node"]).selectExpr(
        "*", "size(shingles) AS size", load_expr
    )
    sized_sets = materialize(sized_sets)
    rows = sized_sets.join(materialize_lookup(members), "node")
    sample_interval = F.expr(f"ceil(count(*) / {CONSENSUS_SAMPLE_SIZE}) AS per_voter")
    group_stats = rows.groupBy("group").agg(
        _block_count(rows, "true").alias("blocks"), sample_interval
    )
    large_groups, metrics = materialize_with_metrics(
        group_stats.filter("blocks > 1").drop("blocks"), groups="count(*)"
    )
    # Flag members of large groups before joining the sets, so each step fetches only those it needs.
    flagged = sized_sets.join(
        materialize_lookup(members.join(large_groups, "group", "left")), "node"
    )
    small_group_rows = flagged.filter("per_voter IS NULL")
    small_group_tiles = small_group_rows.selectExpr(
        "*", "group AS tile", "0 AS side", "0L AS family"
    )
    links = [
        _compute_tile_links(small_group_tiles, threshold, balance=False).drop("family")
    ]
    if metrics["groups"]:
        classified = _place(
            flagged.filter("per_voter IS NOT NULL"), threshold, count_links
        )
        core_link_exprs = "node", "core_node AS other", "core_copies - copies AS links"
        links.append(classified.filter("is_core").selectExpr(*core_link_exprs))
        if not (unresolved := classified.filter("has_rim")).isEmpty():
            links.append(_non_core_links(_assign_families(unresolved), threshold))
    return union_all(links)


def _block_count(rows: DataFrame, predicate: str) -> Column:
    """Return an aggregate for the number of blocks needed by members matching ``predicate``."""
    blocks_per_side = (
        math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    )
    min_blocks_expr = (
        f"least(count_if({predicate}) / {SMALL_BLOCK_SETS}, {2 * blocks_per_side})"
    )
    return F.expr(f"ceil(greatest(sum(if({predicate}, load, 0)), {min_blocks_expr}))")


def _place(rows: DataFrame, threshold: float, count_links: bool) -> DataFrame:
    """Flag core members and replace ``shingles`` with the symmetric difference from the consensus.

    Two members are linked if their distances from the consensus sum to at most
    ``1 - threshold``. To count links, this must hold for every pair of core members. For
    connectivity, it need only hold between each of them and the member closest to the consensus.
    """
    diff_expr = "array_except(shingles, consensus) || array_except(consensus, shingles)"
    diffs = rows.join(_consensus_shingles(rows), "group", "left")
    diffs = diffs.withColumn("shingles", F.expr(f"coalesce({diff_expr}, shingles)"))
    distance_expr = (
        "coalesce(2 * size(shingles) / (size + size(consensus) + size(shingles)), 1)"
    )
    with_distance = materialize(
        diffs.withColumn("distance", F.expr(distance_expr)).drop("consensus")
    )

    max_distance = f"{1 - threshold - _EPSILON}D"
    if count_links:
        with_distance = with_distance.withColumn(
            "is_core", F.expr(f"2 * distance <= {max_distance}")
        )
    else:
        min_distances = materialize_lookup(
            with_distance.groupBy("group").agg(F.expr("min(distance) AS least"))
        )
        is_core = F.expr(f"distance + least <= {max_distance}")
        with_distance = with_distance.join(min_distances, "group").withColumn(
            "is_core", is_core
        )
    summary = with_distance.groupBy("group").agg(
        F.expr("min(node) FILTER (WHERE is_core) AS core_node"),
        F.expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
        F.expr("NOT bool_and(is_core) AS has_rim"),
    )
    return with_distance.join(materialize_lookup(summary), "group")


def _consensus_shingles(rows: DataFrame) -> DataFrame:
    """Return ``group, consensus``: the shingles in more than half of a group's sampled members."""
    sample = rows.filter("pmod(xxhash64(node), per_voter) = 0")
    sample_sizes = sample.groupBy("group").agg(F.expr("count(*) AS voters"))
    exploded = sample.selectExpr("group", "explode(shingles) AS shingle")
    shingle_counts = exploded.groupBy("group", "shingle").agg(
        F.expr("count(*) AS votes")
    )
    majority_shingles = join_aggregate(shingle_counts, sample_sizes, "group").filter(
        "2 * votes > voters"
    )
    consensus = majority_shingles.groupBy("group").agg(
        F.expr("collect_list(shingle) AS consensus")
    )
    return materialize_lookup(consensus, "8 * size(consensus)")


def _assign_families(classified: DataFrame) -> DataFrame:
    """Add ``family``, its representative ``head``, ``family_copies`` and ``own`` to each member.

    ``own`` counts the differences from the consensus that no other member of the group has. Members
    of a family have the same set size, the same ``own`` count, and identical remaining differences.
    """
    exploded = classified.selectExpr("group", "node", "explode(shingles) AS shingle")
    shingle_counts = exploded.groupBy("group", "shingle").agg(
        F.expr("min(node) AS node"), F.expr("count(*) AS holders")
    )
    unique_by_member = shingle_counts.filter("holders = 1").groupBy("group", "node")
    unique_stats = unique_by_member.agg(
        F.expr("count(*) AS own"), F.expr("bit_xor(xxhash64(shingle)) AS mine")
    )
    members = classified.join(
        materialize_lookup(unique_stats), ["group", "node"], "left"
    ).fillna(0, ["own", "mine"])
    shared_hash_expr = (
        "aggregate(shingles, mine, (so_far, shingle) -> so_far ^ xxhash64(shingle))"
    )
    family_key = F.expr(f"xxhash64(group, size, own, {shared_hash_expr})")
    members = materialize(members.withColumn("family", family_key).drop("mine"))
    families = members.groupBy("family").agg(
        F.expr("min(node) AS head"), F.expr("sum(copies) AS family_copies")
    )
    return members.join(materialize_lookup(families), "family")


def _non_core_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return links with a non-core endpoint. Each family inherits its representative's links."""
    tiles = _deal_to_tiles(members.filter("node = head"))
    head_links = materialize(_compute_tile_links(tiles, threshold, balance=True))
    external_counts = head_links.groupBy("family").agg(F.expr("sum(links) AS outside"))
    inherited_expr = "if(node = head, 0, coalesce(outside, 0))"
    linked_expr = f"NOT is_core AND (size - own) / (size + own) >= {threshold}D"
    family_links = members.join(
        materialize_lookup(external_counts), "family", "left"
    ).selectExpr(
        "node",
        "head AS other",
        f"{inherited_expr} + if({linked_expr}, family_copies - copies, 0) links",
    )
    return union_all([head_links.drop("family"), family_links.filter("links > 0")])


def _deal_to_tiles(heads: DataFrame) -> DataFrame:
    """Replicate each representative to one tile per block it must be compared with.

    Non-core blocks are numbered first.
    """
    block_counts = heads.groupBy("group").agg(
        _block_count(heads, "is_core").alias("core_blocks"),
        _block_count(heads, "NOT is_core").alias("rim_blocks"),
    )
    with_counts = heads.withColumn("copies", F.col("family_copies")).join(
        materialize_lookup(block_counts), "group"
    )
    block_expr = (
        "if(is_core, rim_blocks + pmod(node, core_blocks), pmod(node, rim_blocks))"
    )
    partner_expr = "explode(sequence(0L, rim_blocks + if(is_core, 0, core_blocks) - 1))"
    tile_expr = "xxhash64(group, least(block, partner), greatest(block, partner))"
    replicated = with_counts.selectExpr(
        "*", f"{block_expr} AS block", f"{partner_expr} AS partner"
    )
    return replicated.selectExpr(
        "*", f"{tile_expr} AS tile", "CAST(sign(block - partner) AS int) AS side"
    )


def _compute_tile_links(tiles: DataFrame, threshold: float, balance: bool) -> DataFrame:
    return map_groups(
        tiles.select("tile", "node", "family", "copies", "side", "size", "shingles"),
        partial(_compare_tiles_kernel, threshold),
        "node long, other long, links long, family long",
        balance,
    )


def _compare_tiles_kernel(
    threshold: float,
    tiles: np.ndarray,
    nodes: pa.Array,
    families: pa.Array,
    copies: pa.Array,
    sides: pa.Array,
    sizes: pa.Array,
    sets: pa.Array,
) -> Columns:
    """Compare side -1 of each tile with side 1. Rows with side 0 belong to both sides.

    The symmetric difference of two sets equals that of their differences from a third set, so
    ``sets`` may hold either full sets or differences. ``sizes`` are always the full set sizes.
    """
    node, weight, side, size = (
        column.to_numpy() for column in (nodes, copies, sides, sizes)
    )
    shingles, offsets = from_list_array(sets)
    other = node.copy()
    links = np.zeros(len(node), np.int64)
    for start, end in zip(tiles, tiles[1:]):
        bounds = offsets[start : end + 1]
        left = np.flatnonzero(side[start:end] <= 0)
        right = np.flatnonzero(side[start:end] >= 0)
        lengths = np.diff(bounds)
        intersection_sizes = shared_counts(
            shingles[bounds[0] : bounds[-1]], lengths, left, right
        )
        diff_sizes = lengths[left, None] + lengths[right] - 2 * intersection_sizes
        size_sums = size[start + left, None] + size[start + right]
        linked = (size_sums - diff_sizes) / (size_sums + diff_sizes) >= threshold
        if not side[start]:
            linked = np.triu(linked, 1)
        links[start + left] += linked @ weight[start + right]
        links[start + right] += weight[start + left] @ linked
        row, column = np.nonzero(linked)
        other[start:end] = node[
            start + smallest_connected(left[row], right[column], end - start)
        ]
    columns = {
        "node": node,
        "other": other,
        "links": links,
        "family": families.to_numpy(),
    }
    return {name: column[links > 0] for name, column in columns.items()}
