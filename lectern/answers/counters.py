"""Counters used by the rankings, computed as signed deltas by log position.

A user's contribution to a counter depends only on their own rows. A store can therefore persist
the totals, and an incremental batch only reprocesses the stored rows of users active in it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import join_aggregate, union_all


class FactTables(NamedTuple):
    """Ratings, check-ins and registrations with their ``from_seq``, plus all users and talks."""

    ratings: DataFrame
    attendance: DataFrame
    registrations: DataFrame
    users: DataFrame
    talks: DataFrame


class CounterSpec(NamedTuple):
    """A counter definition. ``changes`` returns ``keys``, ``seq`` and deltas for ``measures``."""

    keys: list[str]
    measures: list[str]
    changes: Callable[[FactTables], DataFrame]


def _first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct key of a history table with the ``seq`` at which it first appeared."""
    return df.groupBy(*keys).agg(F.expr("min(from_seq) AS seq"))


def _grade_deltas(facts: FactTables) -> DataFrame:
    """Compute grade deltas. A participant's grade counts as an attendee's only after check-in."""
    first_check_ins = _first_occurrences(facts.attendance, "talk_id", "user_id")
    roles = facts.users.selectExpr("login AS user_id", "role")
    ratings = join_aggregate(
        facts.ratings, first_check_ins, ["talk_id", "user_id"], "left"
    )
    attendee_seq = "if(role = 'org' OR seq < from_seq, from_seq, seq)"
    grades = ratings.join(roles, "user_id", "left").selectExpr(
        "talk_id",
        f"stack(2, true, from_seq, false, {attendee_seq}) AS (all_grades, seq)",
        "1 AS ratings",
        "int(grade IS NOT NULL) AS grades",
        "grade AS points",
    )
    return grades.filter("seq IS NOT NULL")


def _audience_deltas(facts: FactTables) -> DataFrame:
    return _first_occurrences(facts.attendance, "talk_id", "user_id").selectExpr(
        "talk_id", "seq", "1 AS check_ins", "int(user_id IS NOT NULL) AS attendees"
    )


def _turnout_deltas(facts: FactTables) -> DataFrame:
    """Compute deltas for ``registered`` users per event and registered users ``present`` per talk.

    Event-level rows have a null ``talk_id``.
    """
    registrations = _first_occurrences(
        facts.registrations.dropna(), "event_id", "user_id"
    )
    first_check_ins = _first_occurrences(facts.attendance, "talk_id", "user_id").join(
        facts.talks.select("talk_id", "event_id"), "talk_id"
    )
    present = join_aggregate(
        first_check_ins,
        registrations.withColumnRenamed("seq", "signed_up"),
        ["event_id", "user_id"],
    ).selectExpr(
        "event_id", "talk_id", "greatest(seq, signed_up) AS seq", "1 AS present"
    )
    return union_all(
        [present, registrations.selectExpr("event_id", "seq", "1 AS registered")]
    )


COUNTERS = {
    "grade_totals": CounterSpec(
        ["talk_id", "all_grades"], ["ratings", "grades", "points"], _grade_deltas
    ),
    "audience_totals": CounterSpec(
        ["talk_id"], ["check_ins", "attendees"], _audience_deltas
    ),
    "turnout_totals": CounterSpec(
        ["event_id", "talk_id"], ["registered", "present"], _turnout_deltas
    ),
}
