"""Load exported tables into a store, either unchanged or validated against schema constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.concurrency import concurrently
from lectern.functions.json_text import json_object
from lectern.graph.friendships import build_graph_tables
from lectern.operators.joins import broadcast_bytes, union_all
from lectern.reports.quality import (
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    ForeignKey,
    OrphanKeys,
    find_orphan_keys,
    flag_duplicate_keys,
    with_load_outcome,
)
from lectern.schema import Tables
from lectern.sources.exports import Export
from lectern.sources.scratch import is_materialized, materialize, scratch_scope
from lectern.sources.store import Store


def save_snapshot(tables: Tables, store_folder: str) -> Store:
    """Commit the eight tables unchanged. Read them with ``Store(spark, store_folder).tables()``."""
    return _require_unused_store(tables.users.sparkSession, store_folder).commit(
        tables.by_name()
    )


def load_export(spark: SparkSession, export_folder: str, store_folder: str) -> Store:
    """Run ``validate_and_load`` on an export, with its rows in file order."""
    return validate_and_load(Export(spark, export_folder).in_file_order(), store_folder)


def validate_and_load(tables: Mapping[str, DataFrame], store_folder: str) -> Store:
    """Commit the rows of ``tables`` that pass schema validation and whose parent rows also pass.

    Valid rows are deduplicated by primary key, keeping the first by the ``place`` column, if
    present, and then by read order. Friendships and pending requests are derived from the loaded
    requests, so further commands can be applied to the store. Also writes ``refused_rows`` (each
    rejected row as JSON with its reason, excluding passwords) and ``load_summary`` (row counts by
    table and outcome).
    """
    spark = tables["users"].sparkSession
    store = _require_unused_store(spark, store_folder)
    validated: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    orphan_keys: dict[ForeignKey, OrphanKeys] = {}

    def validate_table(name: str) -> DataFrame:
        df = tables[name]
        if name not in PRIMARY_KEYS:
            validated_df = with_load_outcome(
                name, df.drop("place"), loaded, orphan_keys
            )
            sizes = (keys.size for fk, keys in orphan_keys.items() if fk.table == name)
            cheap_to_recompute = is_materialized(df) and all(
                size <= broadcast_bytes(spark) for size in sizes
            )
            # Revalidating materialized rows without a shuffle is cheaper than writing a full copy.
            return validated_df if cheap_to_recompute else materialize(validated_df)
        order_cols = ["place"] if "place" in df.columns else []
        df = df.withColumn(
            "place", F.struct(*order_cols, F.monotonically_increasing_id())
        )
        validated_df = materialize(with_load_outcome(name, df, loaded, orphan_keys))
        return flag_duplicate_keys(name, validated_df).drop("place")

    with scratch_scope(spark):
        for tier in _dependency_tiers(list(tables)):
            validated |= concurrently(
                spark, {name: partial(validate_table, name) for name in tier}
            )
            for name in tier:
                loaded[name] = (
                    validated[name].filter("outcome = 'loaded'").drop("outcome")
                )
                orphan_keys |= find_orphan_keys(name, loaded[name], tables)
        outcomes = union_all(_to_json_rows(name, df) for name, df in validated.items())
        summary = outcomes.groupBy("table_name", "outcome").agg(
            F.expr("count(*) AS row_count")
        )
        audit = {
            "refused_rows": outcomes.filter("outcome <> 'loaded'"),
            "load_summary": summary,
        }
        graph = (
            build_graph_tables(loaded["friend_requests"])
            if "friend_requests" in loaded
            else {}
        )
        return store.commit(loaded | graph | audit)


def _require_unused_store(spark: SparkSession, folder: str) -> Store:
    """Return an empty store for a full load.

    Raises if the store has already applied commands, because it would resume from their seq.
    """
    store = Store(spark, folder)
    if store.marks:
        raise ValueError(
            f"{folder} is in use as a live store; load into another folder"
        )
    return store.emptied()


def _dependency_tiers(names: list[str]) -> list[list[str]]:
    """Group tables into tiers whose foreign keys reference only earlier tiers."""
    child_tables = {fk.table for fk in FOREIGN_KEYS if fk.parent in names}
    ready = [name for name in names if name not in child_tables]
    remaining = [name for name in names if name in child_tables]
    return [ready, *_dependency_tiers(remaining)] if names else []


def _to_json_rows(name: str, validated_df: DataFrame) -> DataFrame:
    payload_cols = [
        column for column in validated_df.columns if column not in ("pssw", "outcome")
    ]
    return validated_df.select(
        F.lit(name).alias("table_name"),
        "outcome",
        json_object(payload_cols).alias("row"),
    )
