"""Reader for site exports: one ``<table>.parquet`` file or directory per table in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lectern.graph.friendships import friend_pairs, build_graph_tables
from lectern.schema import TABLE_NAMES, Tables, schema_of

STATE_TABLES = (
    "users",
    "conf_events",
    "talks",
    "ratings",
    "registrations",
    "attendance",
    "friend_requests",
)


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda export: export.read(name))


class Export:
    """Lazily loads the tables of an export with their declared schemas.

    An export contains the full history of friend requests rather than the friendships and pending
    requests derived from it.
    """

    users = _lazy_table("users")
    conf_events = _lazy_table("conf_events")
    talks = _lazy_table("talks")
    ratings = _lazy_table("ratings")
    registrations = _lazy_table("registrations")
    attendance = _lazy_table("attendance")
    friend_requests = _lazy_table("friend_requests")
    command_log = _lazy_table("command_log")
    new_commands = _lazy_table("new_commands")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schema_of(table)).parquet(self.path(table))

    def exported_tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables, or all state tables by default."""
        return {name: self.read(name) for name in names or STATE_TABLES}

    def in_file_order(self) -> dict[str, DataFrame]:
        """Read all state tables, adding a ``place`` struct of source file path and row index."""
        position_expr = "struct(_metadata.file_path, _metadata.row_index) AS place"
        return {
            name: self.read(name).selectExpr("*", position_expr)
            for name in STATE_TABLES
        }

    @cached_property
    def friendships(self) -> DataFrame:
        """Distinct friend pairs. Skips computing who accepted, which reports do not need."""
        return friend_pairs(self.friend_requests)

    def state(self, table: str) -> DataFrame:
        """Return one of the site's eight tables as is, without validation or cleaning."""
        if table in STATE_TABLES:
            return self.read(table)
        return build_graph_tables(self.friend_requests)[table]

    def tables(self) -> Tables:
        return Tables(**{name: self.state(name) for name in TABLE_NAMES})


# Input type for site-wide reports: a store's tables or an export.
Site = Tables | Export
