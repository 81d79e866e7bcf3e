"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, so a store uses this layout::

    tables/<table>/<part>/    plain Parquet, immutable once written
    versions/<number>.json    manifest with each table's schema and parts, plus progress markers

A commit writes its parts first and its manifest last. A job that fails midway therefore leaves
the previous version readable and is safe to retry. A store supports one writer at a time; a
commit based on a stale version fails.

Updates and deletes are merge-on-read: changes go to ``<table>.amendments``, which readers merge
with the base table until there are enough of them to justify compaction.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.concurrency import concurrently
from lectern.operators.joins import join_aggregate
from lectern.schema import COLUMNS, TABLE_NAMES, Tables, schema_of
from lectern.sources.files import Folder

# This many appended parts of one generation are compacted into one part of the next generation,
# so both the part count and write amplification grow only logarithmically.
PARTS_PER_GENERATION = 16
# Amendments are compacted once they exceed this fraction of the base table's row count, which
# amortizes the cost of a rewrite over the changes that triggered it.
AMENDED_SHARE = 0.25


class Amendment(NamedTuple):
    """An upsert of ``rows`` replacing all rows with matching ``keys``; a delete if ``removes``."""

    rows: DataFrame
    keys: Sequence[str]
    removes: bool = False


def _amendments_of(table: str) -> str:
    return f"{table}.amendments"


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def _find_latest_version(versions: Folder) -> int:
    """Binary search for the latest version to avoid a listing. Versions are contiguous from 1."""
    low, high = 0, 1
    while versions.has(_version_file(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if versions.has(_version_file(mid)):
            low = mid
        else:
            high = mid
    return low


class Store:
    """A snapshot of a store at one version, by default the latest. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._versions = Folder(spark, f"{self.folder}/versions")
        self.version = (
            _find_latest_version(self._versions) if version is None else version
        )
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(self._versions.read_text(_version_file(self.version)))
        self._tables: dict[str, dict] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read a table using the schema recorded at write time."""
        if not self.has(table):
            raise KeyError(
                f"version {self.version} of {self.folder} has no table {table!r}"
            )
        return self._current(table)

    def read_keys(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on all its columns. ``keys_df`` must be distinct."""
        key = F.struct(*keys_df.columns).alias("_key")
        return (
            self.read(table)
            .select("*", key)
            .join(keys_df.select(key), "_key")
            .drop("_key")
        )

    def tables(self) -> Tables:
        """Read the site's eight tables with their declared schemas. Missing tables are empty."""

        def read_or_empty(table: str) -> DataFrame:
            if self.has(table):
                return self._current(table, schema_of(table))
            columns = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in COLUMNS[table].items()
            ]
            return self.spark.range(0).limit(0).selectExpr(*columns)

        return Tables(**{name: read_or_empty(name) for name in TABLE_NAMES})

    def without(self, tables: Collection[str]) -> Store:
        """Return a copy of this snapshot without ``tables``, so a commit from it drops them."""
        dropped = {*tables, *map(_amendments_of, tables)}
        snapshot = copy(self)
        snapshot._tables = {
            name: meta for name, meta in self._tables.items() if name not in dropped
        }
        return snapshot

    def emptied(self) -> Store:
        return self.without(self._tables)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        amend: Mapping[str, Amendment] | None = None,
        sort_by: Sequence[str] = (),
        **marks: Any,
    ) -> Store:
        """Commit and return the next version. Other tables and progress markers carry over.

        Amending a table that does not exist creates it. A key that has been amended must not be
        appended again. Appended parts are sorted by ``sort_by`` when they are compacted, so that
        filters on those columns still benefit from data skipping.
        """
        amend = dict(amend or {})
        new_tables = {
            name: amend.pop(name).rows for name in list(amend) if not self.has(name)
        }
        replace = {**(replace or {}), **new_tables}
        writes = {
            name: partial(self._write, name, rows) for name, rows in replace.items()
        }
        for name, rows in (append or {}).items():
            writes[name] = partial(self._append, name, rows, sort_by)
        for name, amendment in amend.items():
            writes[_amendments_of(name)] = partial(self._amend, name, amendment)
        staged = self.without(replace)
        staged._tables |= concurrently(self.spark, writes)

        compaction_results = concurrently(
            self.spark, {name: partial(staged._fold_if_due, name) for name in amend}
        )
        compacted = {name: meta for name, meta in compaction_results.items() if meta}
        manifest = {
            "tables": staged.without(compacted)._tables | compacted,
            "marks": self.marks | marks,
        }
        self._versions.publish_text(
            _version_file(self.version + 1), json.dumps(manifest)
        )
        return Store(self.spark, self.folder, self.version + 1)

    def unused_parts(self) -> list[str]:
        """List the part folders not referenced by this version, for a retention job to delete."""
        referenced = {
            part["path"] for meta in self._tables.values() for part in meta["parts"]
        }
        all_paths = (
            f"tables/{table}/{part}"
            for table in Folder(self.spark, f"{self.folder}/tables").names()
            for part in Folder(self.spark, f"{self.folder}/tables/{table}").names()
        )
        return [f"{self.folder}/{path}" for path in all_paths if path not in referenced]

    def _current(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table and apply the latest amendment for each key."""
        base_df = self._as_written(table, schema)
        amendments_table = _amendments_of(table)
        if not self.has(amendments_table):
            return base_df
        key = F.struct(*self._tables[amendments_table]["keys"]).alias("_key")
        amendments = self._as_written(amendments_table).select("*", key)
        latest = amendments.groupBy("_key").agg(F.expr("max(_version) AS _version"))
        unchanged = join_aggregate(
            base_df.select("*", key), latest, "_key", "left_anti"
        )
        upserts = amendments.filter("NOT _removes").join(latest, latest.columns)
        return unchanged.select(*base_df.columns).union(
            upserts.select(*base_df.columns)
        )

    def _amend(self, table: str, amendment: Amendment) -> dict:
        change_cols = (
            f"{self.version + 1}L AS _version",
            f"{amendment.removes} AS _removes",
        )
        meta = self._append(
            _amendments_of(table), amendment.rows.selectExpr("*", *change_cols)
        )
        return meta | {"keys": list(amendment.keys)}

    def _fold_if_due(self, table: str) -> dict | None:
        amendment_count = self._as_written(_amendments_of(table)).count()
        if amendment_count <= AMENDED_SHARE * self._as_written(table).count():
            return None
        return self._write(table, self.read(table))

    def _as_written(self, table: str, schema: str | None = None) -> DataFrame:
        return self._read_parts(table, self._tables[table]["parts"], schema)

    def _read_parts(
        self, table: str, parts: list[dict], schema: str | None = None
    ) -> DataFrame:
        stored_schema = StructType.fromJson(self._tables[table]["schema"])
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        return self.spark.read.schema(schema or stored_schema).parquet(*paths)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        retained_parts: tuple = (),
        generation: int = 0,
    ) -> dict:
        path = f"tables/{table}/{uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{path}", compression="zstd")
        parts = [*retained_parts, {"path": path, "generation": generation}]
        return {"schema": rows.schema.jsonValue(), "parts": parts}

    def _append(self, table: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> dict:
        retained_parts = self._tables[table]["parts"] if self.has(table) else []
        generation = 0
        while True:
            generation_parts = [
                part for part in retained_parts if part["generation"] == generation
            ]
            if len(generation_parts) + 1 < PARTS_PER_GENERATION:
                break
            rows = self._read_parts(table, generation_parts).unionByName(rows)
            retained_parts = [
                part for part in retained_parts if part not in generation_parts
            ]
            generation += 1
        if generation:
            rows = rows.orderBy(*sort_by) if sort_by else rows.hint("rebalance")
        return self._write(table, rows, tuple(retained_parts), generation)
