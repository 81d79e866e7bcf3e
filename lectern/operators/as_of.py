"""Point-in-time joins: match each probe with the versions that were valid at its log position.

A *probe* has a ``seq``. A *version* is valid for ``from_seq <= seq < to_seq``. For most keys an
equi-join with that condition is enough. But where a key has many probes and many versions (a hot
event, or a ranking of all accepted talks), comparing every pair would be quadratic, even though
each probe may need only ten rows.

The probes of such a *skewed* key are therefore split recursively into a tree, with a few dozen
batches of similar probes per node. Versions are propagated down the tree one level at a time, and
a batch receives only those that could match one of its probes. If its largest limit is k, and k
versions match all of its probes, then every version ranked after those k is pruned too. A version
is compared only with the children of batches it has reached, and the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import (
    hide_partitioning,
    join_aggregate,
    repeat_rows,
    union_all,
)
from lectern.operators.ordered import (
    MAP_SIDE_LIMIT,
    first_rows,
    with_row_number,
    single_task_rows,
)
from lectern.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_count,
)

# Maximum number of probes in a leaf batch, and roughly the number of children per batch.
FAN_OUT = 32

# Sentinel ``to_seq`` for a version that is still current.
END_OF_LOG = 2**63 - 1

_IS_SMALL_LIMIT = f"(_depth BETWEEN 1 AND {MAP_SIDE_LIMIT})"


@dataclass(frozen=True)
class _JoinSpec:
    """Parameters of an as-of join. ``depth`` is the largest row limit usable for top-N pruning."""

    keys: list[str]
    probe_count: int
    within: str | None = None
    order: Sequence[str] = ()
    depth: int = 0

    def condition(self, upper_prefix: str = "", lower_prefix: str = "") -> str:
        """Build the join predicate on probe columns, or on a batch's bounds with these prefixes."""
        validity_sql = f"from_seq <= {upper_prefix}seq AND {lower_prefix}seq < to_seq"
        if self.within is None:
            return validity_sql
        return f"{validity_sql} AND {self.within} BETWEEN {lower_prefix}range_start AND {upper_prefix}range_end"

    @property
    def axes(self) -> list[str]:
        return ["seq"] if self.within is None else ["seq", "range_start", "range_end"]

    @property
    def rank(self) -> str:
        return f"struct({', '.join(self.order)})"


def as_of_join(
    probes: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to every version of its key that was valid at its ``seq``."""
    probes, probe_count = materialize_and_count(probes.withColumn("_depth", F.lit(0)))
    return _find_matches(probes, versions, _JoinSpec(list(keys), probe_count)).drop(
        "_depth"
    )


def as_of_top(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    within: str | None = None,
    copies: str | None = None,
    per: Sequence[str] = ("seq",),
    across_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top ``row_limit`` matches for each ``seq``, with their rank in ``pos``.

    ``order`` lists SQL expressions over version columns, all ascending with nulls first.
    ``row_limit`` is a probe column; 0 or less keeps all matches. ``within`` names a version
    column that must lie between the probe's ``range_start`` and ``range_end``. ``copies`` is a
    SQL expression for the multiplicity of a match.

    One ``seq`` may probe several keys, once each. Their matches are ranked together, unless
    ``per`` includes the keys too. ``across_keys`` replaces ``order`` for that ranking and may use
    probe columns, provided that it preserves the order within each key.
    """
    probes, probe_stats = materialize_with_metrics(
        probes.withColumn("_depth", F.expr("greatest(row_limit, 0)")),
        probes="count(*)",
        depth="coalesce(max(_depth), 0)",
        short_depth=f"coalesce(max(if({_IS_SMALL_LIMIT}, _depth, 1)), 1)",
        long_lists=f"count_if(NOT {_IS_SMALL_LIMIT})",
    )
    match = _JoinSpec(
        list(keys), probe_stats["probes"], within, order, probe_stats["depth"]
    )
    matches = _find_matches(probes, versions, match)
    if copies is not None:
        matches = repeat_rows(
            matches, f"if(row_limit > 0, least({copies}, row_limit), {copies})"
        )
    result_order = across_keys or order
    ranked = _top_n_per_group(
        matches.filter(_IS_SMALL_LIMIT), per, result_order, probe_stats["short_depth"]
    )
    if probe_stats["long_lists"]:
        large_limit_matches = matches.filter(f"NOT {_IS_SMALL_LIMIT}")
        ranked = ranked.unionByName(
            with_row_number(large_limit_matches, per, list(map(F.expr, result_order)))
        )
    return ranked.filter("_depth = 0 OR pos <= _depth").drop("_depth")


class JoinInputs(NamedTuple):
    """Probes and versions to join on ``keys``, with ``copies`` as each match's multiplicity."""

    probes: DataFrame
    versions: DataFrame
    keys: tuple[str, ...] = ("_at_home", "_place_name")
    copies: str = "_sent * _fetched"


def resolve_links(
    probes: DataFrame,
    links: DataFrame,
    versions: DataFrame,
    source_key: str,
    target_key: str,
) -> JoinInputs:
    """Prepare a join from probes on ``source_key`` to versions on ``target_key`` via ``links``.

    ``links`` is a versioned bridge table with both keys and a ``copies`` count. For each link the
    smaller side is replicated: either the probes are re-keyed to the target, or the versions are
    re-keyed once to the source and clipped to the link's validity interval. This avoids row
    explosion both for a source with many links and probes, and for a target with many versions
    and incoming links.
    """
    probes = materialize(probes)
    probe_counts = probes.groupBy(source_key).agg(F.expr("count(*) AS _asked"))
    probed_links = materialize(join_aggregate(links, probe_counts, source_key))
    versions = hide_partitioning(
        join_aggregate(
            versions, probed_links.select(target_key).distinct(), target_key
        ),
        target_key,
    )
    version_counts = versions.groupBy(target_key).agg(F.expr("count(*) AS _offered"))
    matched_links = join_aggregate(probed_links, version_counts, target_key)
    join_on_source_sql = "_asked > _offered * copies AS _at_home"
    matched_links = materialize(
        matched_links.selectExpr(
            source_key, target_key, "from_seq", "to_seq", "copies", join_on_source_sql
        )
    )

    replicated_probes = as_of_join(
        probes, matched_links.filter("NOT _at_home"), [source_key]
    )
    link_intervals = matched_links.filter("_at_home").withColumnsRenamed(
        {"from_seq": "_from", "to_seq": "_to"}
    )
    clipped_bounds = {
        "from_seq": F.greatest("from_seq", "_from"),
        "to_seq": F.least("to_seq", "_to"),
    }
    replicated_versions = (
        link_intervals.join(versions, target_key)
        .withColumns(clipped_bounds)
        .filter("from_seq < to_seq")
    )
    source_key_exprs = "true AS _at_home", f"{source_key} AS _place_name"
    target_key_exprs = "false AS _at_home", f"{target_key} AS _place_name"
    return JoinInputs(
        probes.selectExpr("*", *source_key_exprs, "1L AS _sent").union(
            replicated_probes.selectExpr(*probes.columns, *target_key_exprs, "copies")
        ),
        versions.selectExpr("*", *target_key_exprs, "1L AS _fetched").union(
            replicated_versions.selectExpr(
                *versions.columns, *source_key_exprs, "copies"
            )
        ),
    )


def _find_matches(
    probes: DataFrame, versions: DataFrame, match: _JoinSpec
) -> DataFrame:
    """Return all matches, except some that are known to rank beyond their probe's ``_depth``."""
    skewed_keys, largest = None, None
    if match.probe_count > FAN_OUT:
        skewed_keys, largest = _find_skewed_keys(probes, versions, match.keys)
    if largest is None:
        return probes.join(versions, match.keys).filter(match.condition())
    unskewed_pairs = probes.join(skewed_keys, match.keys, "left_anti").join(
        versions, match.keys
    )
    skewed_pairs = _join_by_batch_tree(
        probes.join(skewed_keys, match.keys, "left_semi"),
        versions.join(skewed_keys, match.keys, "left_semi"),
        largest,
        match,
    )
    return unskewed_pairs.unionByName(skewed_pairs).filter(match.condition())


def _find_skewed_keys(
    probes: DataFrame, versions: DataFrame, keys: list[str]
) -> tuple[DataFrame, int | None]:
    """Return the keys with too many pairs for a plain join, and their maximum probe count."""
    tagged_keys = union_all(
        [
            probes.selectExpr(*keys, "true AS probe"),
            versions.selectExpr(*keys, "false AS probe"),
        ]
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(probe) AS probes"), F.expr("count_if(NOT probe) AS versions")
    )
    max_pairs = single_task_rows(probes.sparkSession)
    is_skewed = f"least(probes, versions) > {FAN_OUT} AND double(probes) * versions > {max_pairs}"
    skewed_keys, skew_stats = materialize_with_metrics(
        key_counts.filter(is_skewed), largest="max(probes)"
    )
    return skewed_keys.select(*keys), skew_stats["largest"]


def _join_by_batch_tree(
    probes: DataFrame, versions: DataFrame, largest: int, match: _JoinSpec
) -> DataFrame:
    """Join each probe to the candidate versions propagated to its leaf batch.

    Every level splits the batches along each axis in turn, to keep their bounds tight on all axes.
    """
    splits_per_axis = math.ceil(FAN_OUT ** (1 / len(match.axes)))
    batch_sizes = [FAN_OUT]
    while batch_sizes[-1] * splits_per_axis < largest:
        batch_sizes.append(batch_sizes[-1] * splits_per_axis)
    batch_keys = [*match.keys, "_batch"]
    # Build a separate tree per order of magnitude of the limit, so that one large limit does not
    # prevent pruning for many small ones.
    magnitude_sql = f"if(_depth > 0, floor(log({FAN_OUT}, _depth)) + 1, 0L)"
    probes = probes.withColumn("_batch", F.expr(magnitude_sql))
    candidates = versions
    while batch_sizes:
        probes = probes.withColumn("_parent", F.col("_batch"))
        for axis in match.axes[: len(batch_sizes)]:
            child_id = F.expr(
                f"_batch * {splits_per_axis} + (_place - 1) DIV {batch_sizes[-1]}"
            )
            numbered = with_row_number(
                probes, batch_keys, [axis, "seq"], "_place", at_most=largest
            )
            probes = numbered.withColumn("_batch", child_id).drop("_place")
            largest = batch_sizes.pop()
        probes = materialize(probes)
        propagated = _propagate_versions(
            candidates.withColumnRenamed("_batch", "_parent"), probes, match
        )
        candidates = materialize(propagated.select(*versions.columns, "_batch"))
    return probes.join(candidates, batch_keys).drop("_batch", "_parent")


def _propagate_versions(
    versions: DataFrame, probes: DataFrame, match: _JoinSpec
) -> DataFrame:
    """Select each ``_batch``'s candidate versions from its ``_parent`` (at the root, its key)."""
    batch_keys = [*match.keys, "_batch"]
    parent_keys = (
        [*match.keys, "_parent"] if "_parent" in versions.columns else match.keys
    )
    bounds = [
        f"{agg_func}({axis}) AS _{agg_func}_{axis}"
        for axis in match.axes
        for agg_func in ("min", "max")
    ]
    aggregates = map(F.expr, [*bounds, "max(_depth) AS _depth"])
    batches = materialize(probes.groupBy(*batch_keys, "_parent").agg(*aggregates))
    overlaps_batch = match.condition("_max_", "_min_")
    if not match.depth:
        return versions.join(batches, parent_keys).filter(overlaps_batch)
    limited_batches = batches.filter("_depth > 0")
    covering_versions = versions.join(limited_batches, parent_keys).filter(
        match.condition("_min_", "_max_")
    )
    cutoffs = _compute_rank_cutoffs(covering_versions, batch_keys, match)
    candidates = versions.join(
        materialize(batches.join(cutoffs, batch_keys, "left")), parent_keys
    )
    return candidates.filter(
        f"{overlaps_batch} AND (_bar IS NULL OR {match.rank} <= _bar)"
    )


def _compute_rank_cutoffs(
    covering_versions: DataFrame, batch_keys: list[str], match: _JoinSpec
) -> DataFrame:
    """Return a rank cutoff ``_bar`` per batch, met by ``_depth`` versions matching all its probes.

    Spark applies a map-side limit only for small limits. For a larger one, the versions are salted
    into buckets with a total capacity of twice the limit, and the cutoff is taken from the top
    rows of all buckets.
    """
    if match.depth <= MAP_SIDE_LIMIT:
        top_versions = _top_n_per_group(
            covering_versions, batch_keys, match.order, match.depth
        )
    else:
        num_buckets_sql = (
            f"if({_IS_SMALL_LIMIT}, 1, ceil(2D * _depth / {MAP_SIDE_LIMIT}))"
        )
        salted = covering_versions.withColumn(
            "_lot", F.expr(f"pmod(xxhash64({match.rank}), {num_buckets_sql})")
        )
        top_per_bucket = _top_n_per_group(
            salted, [*batch_keys, "_lot"], match.order, MAP_SIDE_LIMIT
        )
        top_versions = with_row_number(
            top_per_bucket.filter("pos <= _depth"),
            batch_keys,
            list(map(F.expr, match.order)),
        )
    return top_versions.filter("pos = _depth").selectExpr(
        *batch_keys, f"{match.rank} AS _bar"
    )


def _top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``pos``.

    The group keys are packed into a struct. Otherwise Spark would reuse the existing partitioning
    and leave all groups of a hot key in one task.
    """
    packed = rows.withColumn(
        "_group", F.struct(*group_keys) if len(group_keys) > 1 else F.col(group_keys[0])
    )
    return first_rows(packed, ["_group"], list(map(F.expr, order)), limit).drop(
        "_group"
    )
