"""Schema constraint checks over whole tables, used for audits and load validation.

``tables`` maps table names to DataFrames. Nulls pass the allowed-value and foreign key checks
and are only rejected in required columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import broadcast_if_small, join_nullable_key, union_all
from lectern.schema import COLUMNS, GRADE_IN_RANGE, ROLES, STATUSES
from lectern.sources.scratch import materialize, materialize_with_metrics


class ForeignKey(NamedTuple):
    """A foreign key: ``table.column`` references the primary key of ``parent``."""

    table: str
    column: str
    parent: str


class OrphanKeys(NamedTuple):
    """Foreign key values (``key``) missing from the parent, and their measured size in bytes."""

    rows: DataFrame
    size: int


PRIMARY_KEYS = {"users": "login", "conf_events": "event_id", "talks": "talk_id"}

REQUIRED_COLUMNS = {
    "users": ("login", "pssw"),
    "conf_events": ("event_id", "begin_ts", "end_ts"),
    "talks": ("talk_id", "title", "start_ts", "speaker", "register_ts"),
    "friend_requests": ("seq", "sender", "receiver"),
    "pending_requests": ("sender", "receiver"),
    "friendships": ("user1", "user2"),
}

ALLOWED_VALUES = {
    "users": {"role": f"role IN {ROLES}"},
    "talks": {"status": f"status IN {STATUSES}"},
    "ratings": {"grade": GRADE_IN_RANGE},
}

FOREIGN_KEYS = (
    ForeignKey("talks", "speaker", "users"),
    ForeignKey("talks", "event_id", "conf_events"),
    ForeignKey("ratings", "user_id", "users"),
    ForeignKey("ratings", "talk_id", "talks"),
    ForeignKey("registrations", "user_id", "users"),
    ForeignKey("registrations", "event_id", "conf_events"),
    ForeignKey("attendance", "user_id", "users"),
    ForeignKey("attendance", "talk_id", "talks"),
    ForeignKey("friend_requests", "sender", "users"),
    ForeignKey("friend_requests", "receiver", "users"),
    ForeignKey("pending_requests", "sender", "users"),
    ForeignKey("pending_requests", "receiver", "users"),
    ForeignKey("friendships", "user1", "users"),
    ForeignKey("friendships", "user2", "users"),
)

_OUTSIDE_EVENT = "start_ts < begin_ts OR start_ts > end_ts"


def domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column constraint violation, with the associated login and talk.

    A null in a required column is reported with a null ``bad_value``.
    """
    violations = []
    for table_name, df in tables.items():
        violation_conditions = {
            column: f"{column} IS NULL"
            for column in REQUIRED_COLUMNS.get(table_name, ())
        }
        violation_conditions |= {
            column: f"NOT ({rule})"
            for column, rule in ALLOWED_VALUES.get(table_name, {}).items()
        }
        if not violation_conditions:
            continue
        stack_args = ", ".join(
            f"'{column}', {condition}, string({column})"
            for column, condition in violation_conditions.items()
        )
        login_expr = next(
            (
                column
                for column in ("login", "user_id")
                if column in COLUMNS[table_name]
            ),
            "NULL",
        )
        talk_expr = "talk_id" if "talk_id" in COLUMNS[table_name] else "NULL"
        check_results = df.filter(
            " OR ".join(violation_conditions.values())
        ).selectExpr(
            f"'{table_name}' AS table_name",
            f"string({login_expr}) AS login",
            f"string({talk_expr}) AS talk_id",
            f"stack({len(violation_conditions)}, {stack_args}) AS (column_name, is_broken, bad_value)",
        )
        violations.append(check_results.filter("is_broken"))
    return union_all(violations).select(
        "table_name", "column_name", "login", "talk_id", "bad_value"
    )


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphan keys and their row counts for each foreign key between the given tables."""
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.table in tables and fk.parent in tables
    ]
    references = union_all(
        tables[fk.table].selectExpr(
            f"'{fk.table}' AS table_name",
            f"'{fk.column}' AS column_name",
            f"'{fk.parent}' AS parent",
            f"{fk.column} AS missing_key",
        )
        for fk in foreign_keys
    )
    reference_counts = (
        references.filter("missing_key IS NOT NULL")
        .groupBy(*references.columns)
        .agg(F.expr("count(*) AS row_count"))
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"'{parent}' AS parent", f"{PRIMARY_KEYS[parent]} AS missing_key"
        )
        for parent in dict.fromkeys(fk.parent for fk in foreign_keys)
    )
    orphans = reference_counts.join(parent_keys, ["parent", "missing_key"], "left_anti")
    return orphans.select("table_name", "column_name", "missing_key", "row_count")


def talks_outside_event(talks: DataFrame, conf_events: DataFrame) -> DataFrame:
    """Return the talks that start before their event begins or after it ends."""
    out_of_range_talks = talks.join(conf_events, "event_id").filter(_OUTSIDE_EVENT)
    return out_of_range_talks.select(
        "talk_id", "event_id", "start_ts", "begin_ts", "end_ts"
    )


def with_load_outcome(
    table_name: str,
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    orphan_keys: Mapping[ForeignKey, OrphanKeys] | None = None,
) -> DataFrame:
    """Add an ``outcome`` column with the first rule each row violates, or ``loaded`` if valid.

    The rules are ``bad_value``, ``missing_parent`` and ``outside_event``. ``parents`` holds the
    loaded rows of the referenced tables, so rejections cascade. ``orphan_keys`` holds precomputed
    ``find_orphan_keys`` results. Small orphan key sets are broadcast to avoid shuffling ``df``.
    """
    orphan_keys = dict(orphan_keys or {})
    bad_value_conditions = [
        f"{column} IS NULL" for column in REQUIRED_COLUMNS.get(table_name, ())
    ]
    bad_value_conditions += [
        f"NOT ({rule})" for rule in ALLOWED_VALUES.get(table_name, {}).values()
    ]
    missing_parent_flags = []
    joined_df = df
    salt_expr = f"xxhash64({', '.join(df.columns)})"
    for fk in FOREIGN_KEYS:
        if fk.table == table_name:
            if fk not in orphan_keys:
                orphan_keys |= find_orphan_keys(
                    fk.parent, parents[fk.parent], {table_name: df}
                )
            flag_col = f"_lacks_{fk.column}"
            orphan_flags = orphan_keys[fk].rows.selectExpr(
                f"key AS {fk.column}", f"true AS {flag_col}"
            )
            orphan_flags = broadcast_if_small(orphan_flags, orphan_keys[fk].size)
            joined_df = join_nullable_key(joined_df, orphan_flags, fk.column, salt_expr)
            missing_parent_flags.append(flag_col)
    if table_name == "talks":
        event_ranges = parents["conf_events"].select("event_id", "begin_ts", "end_ts")
        joined_df = join_nullable_key(joined_df, event_ranges, "event_id", salt_expr)
    rules = {
        "bad_value": bad_value_conditions,
        "missing_parent": missing_parent_flags,
        "outside_event": [_OUTSIDE_EVENT] if table_name == "talks" else [],
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{outcome}'"
        for outcome, conditions in rules.items()
        if conditions
    )
    return joined_df.selectExpr(
        *df.columns, f"CASE {when_clauses} ELSE 'loaded' END AS outcome"
    )


def find_orphan_keys(
    parent_name: str, parent_df: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[ForeignKey, OrphanKeys]:
    """For each foreign key from ``tables`` to ``parent_name``, find values not in ``parent_df``.

    A single aggregation checks all these foreign keys, using a bitmask with one bit for each. It
    shuffles the parent's keys once and only the distinct keys of the child tables.
    """
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.parent == parent_name and fk.table in tables
    ]
    if not foreign_keys:
        return {}
    child_key_dfs = [tables[fk.table].select(fk.column) for fk in foreign_keys]
    tagged_keys = union_all(
        key_df.toDF("key").dropna().withColumn("seen_in", F.lit(1 << bit))
        for bit, key_df in enumerate(
            [*child_key_dfs, parent_df.select(PRIMARY_KEYS[parent_name])]
        )
    )
    key_bitmasks = tagged_keys.groupBy("key").agg(F.expr("bit_or(seen_in) AS seen_in"))
    *child_conditions, in_parent = (
        f"bit_get(seen_in, {bit}) = 1" for bit in range(len(foreign_keys) + 1)
    )
    size_exprs = {
        f"bytes_{bit}": f"coalesce(sum(if({condition}, 32L + octet_length(key), 0)), 0)"
        for bit, condition in enumerate(child_conditions)
    }
    orphans, sizes = materialize_with_metrics(
        key_bitmasks.filter(f"NOT ({in_parent})"), **size_exprs
    )
    return {
        fk: OrphanKeys(orphans.filter(condition).select("key"), sizes[metric_name])
        for fk, condition, metric_name in zip(
            foreign_keys, child_conditions, size_exprs
        )
    }


def flag_duplicate_keys(table_name: str, validated_df: DataFrame) -> DataFrame:
    """For each primary key, flag all valid rows after the first (by ``place``) as
    ``duplicate_key``. ``validated_df`` is a materialized result of ``with_load_outcome``.
    """
    primary_key = PRIMARY_KEYS[table_name]
    key_stats = validated_df.filter("outcome = 'loaded'").groupBy(primary_key)
    key_stats = key_stats.agg(
        F.expr("min(place) AS first_place"), F.expr("count(*) AS claims")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("claims > 1"), keys="count(*)"
    )
    if not metrics["keys"]:
        return validated_df
    outcome_expr = (
        "if(outcome = 'loaded' AND place > first_place, 'duplicate_key', outcome)"
    )
    flagged_df = validated_df.join(duplicate_keys, primary_key, "left").withColumn(
        "outcome", F.expr(outcome_expr)
    )
    return materialize(flagged_df.select(*validated_df.columns))
