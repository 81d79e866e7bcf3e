"""The data model: table schemas, allowed values and a container for a site's eight tables."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame

_COMMAND_LINES = {"seq": "bigint", "ingest_ts": "timestamp_ntz", "line": "string"}

COLUMNS: dict[str, dict[str, str]] = {
    "users": {"login": "string", "pssw": "string", "role": "string"},
    "conf_events": {
        "event_id": "string",
        "begin_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
    },
    "talks": {
        "talk_id": "string",
        "title": "string",
        "start_ts": "timestamp_ntz",
        "room": "int",
        "speaker": "string",
        "event_id": "string",
        "register_ts": "timestamp_ntz",
        "status": "string",
        # Sequence number of the command that created the talk; null if loaded from an export.
        "created_seq": "bigint",
    },
    "ratings": {"user_id": "string", "talk_id": "string", "grade": "int"},
    "registrations": {"user_id": "string", "event_id": "string"},
    "attendance": {"user_id": "string", "talk_id": "string"},
    "pending_requests": {"sender": "string", "receiver": "string"},
    "friendships": {"user1": "string", "user2": "string"},
    "friend_requests": {"seq": "bigint", "sender": "string", "receiver": "string"},
    "command_log": _COMMAND_LINES,
    "new_commands": _COMMAND_LINES,
}

ROLES = ("usr", "org")
STATUSES = ("accepted", "proposed", "rejected")
LOWEST_GRADE, HIGHEST_GRADE = 0, 10
GRADE_IN_RANGE = f"(grade BETWEEN {LOWEST_GRADE} AND {HIGHEST_GRADE})"

# Sentinel sequence number for rows that existed before the first command.
BEFORE_LOG = -(2**63)


def schema_of(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


@dataclass(frozen=True)
class Tables:
    """The state of one site. Only users, events and talks have keys; the rest allow duplicates."""

    users: DataFrame
    conf_events: DataFrame
    talks: DataFrame
    ratings: DataFrame
    registrations: DataFrame
    attendance: DataFrame
    pending_requests: DataFrame
    friendships: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, each projected to its declared columns."""
        return {
            name: getattr(self, name).select(*COLUMNS[name]) for name in TABLE_NAMES
        }

    def stacked(self) -> DataFrame:
        """Union all tables, adding ``table_name`` and dropping passwords and ``created_seq``."""
        tagged_dfs = [
            table.selectExpr(f"'{name}' AS table_name", "*").drop("pssw", "created_seq")
            for name, table in self.by_name().items()
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )


TABLE_NAMES = tuple(field.name for field in fields(Tables))
