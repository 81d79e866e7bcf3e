"""Bulk-rename logins, events and talk ids, cascading the changes to all referencing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.answers.counters import COUNTERS
from lectern.operators.joins import (
    join_nullable_key,
    join_aggregate,
    materialize_lookup,
    union_all,
)
from lectern.reports.quality import PRIMARY_KEYS, FOREIGN_KEYS, ForeignKey
from lectern.sources.scratch import materialize, scratch_scope
from lectern.sources.store import Store

_REJECTION_REASON = """CASE WHEN new_key IS NULL THEN 'null_key'
                   WHEN has_old_key IS NULL THEN 'unknown_key'
                   WHEN uses_of_old_key > 1 THEN 'renamed_twice'
                   WHEN has_new_key OR uses_of_new_key > 1 THEN 'duplicate_key' END"""


def rename_keys(store_folder: str, renames: DataFrame) -> Store:
    """Apply ``renames (table_name, old_key, new_key)`` to a store as a single new version.

    A rename is rejected if its new key is null, already exists or is the target of another rename,
    or if its old key is unknown or maps to multiple new keys. Rejected renames are written to
    ``refused_renames`` with their ``reason``. Null and orphaned foreign keys and the audit trail
    are left unchanged. Counters are dropped and recomputed by the next batch that needs them.
    """
    store = Store(renames.sparkSession, store_folder)
    tables = store.tables().by_name()
    if store.has("friend_requests"):
        tables["friend_requests"] = store.read("friend_requests")
    with scratch_scope(store.spark):
        validated = _with_rejection_reasons(renames, tables)
        for parent, key in PRIMARY_KEYS.items():
            accepted = validated.filter(f"table_name = '{parent}' AND reason IS NULL")
            lookup = materialize_lookup(
                accepted.select("old_key", "new_key"), "length(old_key || new_key)"
            )
            for table, column, target in (
                ForeignKey(parent, key, parent),
                *FOREIGN_KEYS,
            ):
                if target == parent and table in tables:
                    tables[table] = _apply_key_mapping(tables[table], column, lookup)
        report = {"refused_renames": validated.filter("reason IS NOT NULL")}
        return store.without(COUNTERS).commit(tables | report)


def _with_rejection_reasons(
    renames: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    columns = "table_name", "old_key", "new_key"
    enriched = requested = materialize(
        renames.select(*columns).filter("NOT old_key <=> new_key").distinct()
    )
    existing_keys = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{key} AS key", "true AS found"
        )
        for name, key in PRIMARY_KEYS.items()
    )
    for key_col in ("old_key", "new_key"):
        join_keys = ["table_name", key_col]
        counts = requested.groupBy(*join_keys).agg(
            F.expr(f"count(*) AS uses_of_{key_col}")
        )
        key_stats = counts.join(
            existing_keys.toDF(*join_keys, f"has_{key_col}"), join_keys, "left"
        )
        enriched = join_aggregate(enriched, key_stats, join_keys, "left")
    return materialize(enriched.selectExpr(*columns, f"{_REJECTION_REASON} AS reason"))


def _apply_key_mapping(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    salt_expr = f"xxhash64({', '.join(df.columns)})"
    joined = join_nullable_key(
        df, lookup.withColumnRenamed("old_key", column), column, salt_expr
    )
    return joined.withColumn(column, F.coalesce("new_key", column)).drop("new_key")
