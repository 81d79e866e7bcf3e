"""Exact overlaps between sets represented as distinct ``(owner, member)`` rows.

Pairing all owners of a member is quadratic in that member's frequency, so it is done only for
*light* members, which appear in at most ``LIGHT_MEMBER_OWNERS`` sets. For *heavy* members:

* Pairs found through light members get their heavy overlap by lookups.
* Sets with the same heavy members form a *family*, and only families are compared. Sets that
  share only heavy members differ only in size and name, so just the first few of a family
  can appear in any set's top-k.
* Each family is paired only with the families that can appear in its top-k results
  (``lectern.operators.families``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.families import related_families
from lectern.operators.joins import join_aggregate
from lectern.operators.ordered import first_rows, with_row_number
from lectern.sources.scratch import materialize, materialize_with_metrics

LIGHT_MEMBER_OWNERS = 256

_PAIR = ["owner", "other"]


def common_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per ``(owner, other)`` pair and ``member`` of their intersection.

    Only the smaller set of each pair is expanded and looked up in the larger, so a huge set
    adds no cost per pair.
    """
    sizes = materialize(sets.groupBy("owner").agg(F.expr("count(*) AS size")))
    oriented_pairs = _join_pair_attributes(pairs, sizes).selectExpr(
        *_PAIR,
        "if(owner_size <= other_size, owner, other) AS smaller",
        "if(owner_size <= other_size, other, owner) AS larger",
    )
    expanded = oriented_pairs.join(
        sets.selectExpr("owner AS smaller", "member"), "smaller"
    )
    matched = expanded.join(
        sets.selectExpr("owner AS larger", "member"), ["larger", "member"]
    )
    return matched.select(*_PAIR, "member")


def top_overlaps(
    sets: DataFrame,
    min_shared: int,
    limit: int,
    jaccard: bool = False,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each set's top ``limit`` matches as ``owner, other, shared, score, pos``.

    Matches share at least ``min_shared`` members and are not listed as ``(owner, other)`` in
    ``excluded``. The score is ``shared``, or the Jaccard similarity if ``jaccard`` is set.
    Ties are broken by ascending name. ``sets`` is scanned several times.
    """
    if min_shared < 1 or limit < 1:
        raise ValueError("min_shared and limit must be at least 1")
    owners = _index_owners(sets, limit, jaccard, excluded)
    indexed_sets = (
        sets.withColumnRenamed("owner", "name")
        .join(owners, "name")
        .select("owner", "member")
    )
    pairs = _join_pair_attributes(
        _generate_candidates(indexed_sets, owners, min_shared), owners.drop("wants")
    )
    score = "shared / (owner_size + other_size - shared)" if jaccard else "shared"
    scored = pairs.selectExpr(
        "owner_name AS owner", "other_name AS other", "shared", f"{score} AS score"
    )
    if excluded is not None:
        scored = scored.join(excluded, _PAIR, "left_anti")
    return first_rows(scored, ["owner"], [F.desc("score"), "other"], limit)


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes`` to both sides of each pair, as ``owner_<col>`` and ``other_<col>``."""
    for side in _PAIR:
        prefixed_cols = [
            side if name == "owner" else f"{side}_{name}" for name in attributes.columns
        ]
        pairs = pairs.join(attributes.toDF(*prefixed_cols), side, how)
    return pairs


def _index_owners(
    sets: DataFrame, limit: int, jaccard: bool, excluded: DataFrame | None
) -> DataFrame:
    """Return ``owner, name, size, wants``, with a numeric ``owner`` ID to keep pairs compact.

    ``size`` is 0 when the score ignores it. ``wants`` is the number of candidates an owner needs
    to fill its top-k after the self-match and exclusions are removed.
    """
    flagged = sets.selectExpr("owner AS name", "true AS held")
    if excluded is not None:
        flagged = flagged.unionByName(
            excluded.selectExpr("owner AS name", "false AS held")
        )
    owner_stats = flagged.groupBy("name").agg(
        F.expr(f"count_if(held AND {jaccard}) AS size"),
        F.expr(f"{limit} + 1 + count_if(NOT held) AS wants"),
    )
    return materialize(owner_stats.withColumn("owner", F.monotonically_increasing_id()))


def _generate_candidates(
    sets: DataFrame, owners: DataFrame, min_shared: int
) -> DataFrame:
    """Return ``owner, other, shared`` for ordered pairs covering every set's top matches."""
    member_counts = sets.groupBy("member").agg(F.expr("count(*) AS holders"))
    heavy_members = member_counts.filter(f"holders > {LIGHT_MEMBER_OWNERS}")
    heavy_members = heavy_members.withColumn("number", F.monotonically_increasing_id())
    heavy_members, metrics = materialize_with_metrics(heavy_members, members="count(*)")
    if not metrics["members"]:
        return _symmetrize_pairs(_pairs_from_light_members(sets, min_shared))
    heavy_sets = materialize(sets.join(heavy_members, "member"))
    families, metrics = materialize_with_metrics(
        _assign_families(heavy_sets), widest="max(width)"
    )
    light_sets = sets.join(heavy_members, "member", "left_anti")
    light_pairs = _pairs_from_light_members(
        materialize(light_sets), min_shared - metrics["widest"]
    )
    pairs = _symmetrize_pairs(
        _add_heavy_counts(light_pairs, heavy_sets, families, min_shared)
    )
    if metrics["widest"] < min_shared:
        return pairs
    eligible_owners = materialize(
        families.filter(f"width >= {min_shared}").join(owners, "owner")
    )
    pairs = pairs.unionByName(
        _pairs_from_families(heavy_sets, eligible_owners, min_shared)
    )
    return pairs.groupBy(*_PAIR).agg(F.expr("max(shared) AS shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "stack(2, owner, other, other, owner) AS (owner, other)"
    return pairs.selectExpr(both_directions, "shared")


def _pairs_from_light_members(light_sets: DataFrame, min_shared: int) -> DataFrame:
    """Return each unordered pair sharing at least ``min_shared`` light members, with its count.

    Most pairs share a single member. To avoid shuffling those pairs, each set's partners are
    shuffled as one short list per member and then counted within each partition.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, partners = batch.columns
            pairs = pa.table(
                [owners.take(pc.list_parent_indices(partners)), partners.flatten()],
                _PAIR,
            )
            pair_counts = pairs.group_by(_PAIR, use_threads=False).aggregate(
                [([], "count_all")]
            )
            # The first and last owners may span batches, so keep all of their partial counts.
            is_boundary_owner = pc.field("owner").isin(
                [owners[0].as_py(), owners[-1].as_py()]
            )
            filtered = pair_counts.filter(
                is_boundary_owner | (pc.field("count_all") >= min_shared)
            )
            yield from filtered.select([*_PAIR, "count_all"]).to_batches()

    inverted_index = light_sets.groupBy("member").agg(
        F.expr("sort_array(collect_list(owner)) AS owners")
    )
    partners = inverted_index.selectExpr(
        "posexplode(owners) AS (earlier, owner)", "*"
    ).selectExpr("owner", "hash(member) AS tie", "slice(owners, 1, earlier) AS others")
    partitioned = (
        partners.filter("size(others) > 0")
        .repartitionByRange("owner", "tie")
        .drop("tie")
    )
    partial_counts = partitioned.sortWithinPartitions("owner").mapInArrow(
        count_pairs, "owner bigint, other bigint, count_all bigint"
    )
    totals = partial_counts.groupBy(*_PAIR).agg(F.expr("sum(count_all) AS shared"))
    return totals.filter(f"shared >= {min_shared}")


def _assign_families(heavy_sets: DataFrame) -> DataFrame:
    """Return ``owner, family, width``, where ``width`` is the number of heavy members.

    The family ID is a 128-bit digest of its members, which avoids collecting a set into one row.
    """
    digest = (
        "struct(bit_xor(xxhash64(1, member)) AS a, bit_xor(xxhash64(2, member)) AS b)"
    )
    grouped = heavy_sets.groupBy("owner")
    return grouped.agg(F.expr(f"{digest} AS family"), F.expr("count(*) AS width"))


def _add_heavy_counts(
    light_pairs: DataFrame, heavy_sets: DataFrame, families: DataFrame, min_shared: int
) -> DataFrame:
    """Add the heavy-member overlap to ``shared`` and keep the pairs that reach ``min_shared``."""
    upper_bound = "shared + least(coalesce(owner_width, 0), coalesce(other_width, 0))"
    with_widths = _join_pair_attributes(light_pairs, families.drop("family"), "left")
    candidates = materialize(
        with_widths.filter(f"{upper_bound} >= {min_shared}").select(*_PAIR, "shared")
    )
    heavy_matches = common_members(candidates, heavy_sets).selectExpr(
        *_PAIR, "1L AS shared"
    )
    totals = (
        candidates.unionByName(heavy_matches)
        .groupBy(*_PAIR)
        .agg(F.expr("sum(shared) AS shared"))
    )
    return totals.filter(f"shared >= {min_shared}")


def _pairs_from_families(
    heavy_sets: DataFrame, owners: DataFrame, min_shared: int
) -> DataFrame:
    """Return each set's top candidates by heavy members alone; ``shared`` counts only those.

    For a given family and overlap count, smaller candidates score higher for every set in the
    family. Candidates are therefore ranked once per group, and each set takes the top ``wants``.
    """
    rank_order = ["size", "name"]
    family_stats = materialize(
        owners.groupBy("family").agg(
            F.expr("min(struct(size, name, owner)) AS best"),
            F.expr("max(size) AS largest"),
            F.expr("max(wants) AS wants"),
            F.expr("count(*) AS sets"),
        )
    )
    representatives = family_stats.select("family", "best.*", "largest", "wants")
    members_by_frequency = F.expr(
        "sort_array(collect_list(struct(holders, number))).number AS members"
    )
    families = (
        representatives.join(heavy_sets, "owner")
        .groupBy(*representatives.columns)
        .agg(members_by_frequency)
    )
    family_pairs = related_families(families.drop("owner"), min_shared)
    family_positions = _join_pair_attributes(
        family_pairs, family_stats.selectExpr("family AS owner", "wants", "sets")
    ).selectExpr(
        "owner AS asking",
        "other AS family",
        "shared",
        "explode(sequence(1L, least(owner_wants, other_sets))) AS pos",
    )
    candidates = family_positions.join(
        with_row_number(owners, ["family"], rank_order), ["family", "pos"]
    ).selectExpr("asking AS family", "shared", "owner AS other", *rank_order)
    ranked = materialize(with_row_number(candidates, ["family", "shared"], rank_order))
    candidate_counts = ranked.groupBy("family", "shared").agg(
        F.expr("count(*) AS length")
    )
    owner_positions = join_aggregate(owners, candidate_counts, "family").selectExpr(
        "owner",
        "family",
        "shared",
        "explode(sequence(1L, least(wants, length))) AS pos",
    )
    pairs = owner_positions.join(ranked, ["family", "shared", "pos"])
    return pairs.filter("owner <> other").select(*_PAIR, "shared")
