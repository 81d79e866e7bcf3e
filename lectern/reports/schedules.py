"""Schedule reports: per-user schedules, daily schedules and scheduling conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.operators.joins import (
    join_bounded_output,
    join_many_to_many,
    join_aggregate,
    union_all,
)
from lectern.operators.ordered import first_rows, with_row_number
from lectern.reports.cards import CARD
from lectern.reports.measures import accepted, filter_if_given

BY_START = ["start_ts", "talk_id"]

# Accepted talks conflict if they match on start time and these keys. Room numbers are per event.
CLASH_KEYS = {"room": ["event_id", "room"], "speaker": ["speaker"]}


def earliest_per_login(
    followers: DataFrame, talks: DataFrame, key: str, limit: int
) -> DataFrame:
    """Join ``followers`` to ``talks`` on ``key`` and return the earliest talks per ``login``.

    With a positive limit, only the first ``limit`` talks per key can qualify, so the rest are
    dropped before the join. ``followers`` is read twice, so it should be materialized.
    """
    if limit > 0:
        earliest = first_rows(talks, [key], BY_START, limit).drop("pos")
        joined = join_bounded_output(followers, earliest, [key], matches=limit)
    else:
        joined = join_many_to_many(talks, followers, [key])
    return first_rows(joined, ["login"], BY_START, limit)


def user_plan(
    registrations: DataFrame,
    talks: DataFrame,
    as_of: TimestampLike,
    limit: int = 0,
    login: str | None = None,
) -> DataFrame:
    """Return the accepted talks starting at or after ``as_of`` in each user's registered events.

    Duplicate registrations produce duplicate talks. A ``limit`` of 0 or less means no limit.
    """
    registrants = registrations.filter("user_id IS NOT NULL").selectExpr(
        "user_id AS login", "event_id"
    )
    upcoming = accepted(talks).filter(F.col("start_ts") >= timestamp_literal(as_of))
    event_talks = upcoming.filter("event_id IS NOT NULL").select(
        "event_id", *BY_START, "title", "room"
    )
    schedule = earliest_per_login(
        filter_if_given(registrants, "login", login), event_talks, "event_id", limit
    )
    return schedule.selectExpr("login", "pos", *CARD)


def day_plan(talks: DataFrame, day: TimestampLike | None = None) -> DataFrame:
    """Number the accepted talks of each day, or of one day, by room (nulls last) and start time."""
    schedule = accepted(talks).selectExpr(
        "CAST(start_ts AS date) AS day", *BY_START, "title", "room"
    )
    if day is not None:
        schedule = schedule.filter(F.col("day") == timestamp_literal(day).cast("date"))
    numbered = with_row_number(schedule, ["day"], [F.asc_nulls_last("room"), *BY_START])
    return numbered.selectExpr("day", "pos", *CARD)


def attended_talks(
    attendance: DataFrame, talks: DataFrame, login: str | None = None
) -> DataFrame:
    """Return one row per check-in at an accepted talk, optionally filtered by ``login``."""
    check_ins = filter_if_given(
        attendance.filter("user_id IS NOT NULL"), "user_id", login
    )
    return check_ins.join(accepted(talks), "talk_id").selectExpr(
        "user_id AS login", *CARD
    )


def schedule_clashes(talks: DataFrame) -> DataFrame:
    """Return the accepted talks whose room or speaker is double-booked at the same start time.

    Each row identifies its conflict group by size and minimum talk id, instead of listing pairs.
    """
    accepted_talks = accepted(talks)
    conflicts = []
    for conflict_type, conflict_keys in CLASH_KEYS.items():
        group_keys = ["start_ts", *conflict_keys]
        groups = accepted_talks.groupBy(*group_keys).agg(
            F.expr("count(*) AS group_size"), F.expr("min(talk_id) AS first_talk")
        )
        conflicting = join_aggregate(
            accepted_talks, groups.filter("group_size > 1"), group_keys
        )
        conflicts.append(
            conflicting.selectExpr(
                f"'{conflict_type}' AS kind",
                "talk_id",
                "start_ts",
                "group_size",
                "first_talk",
            )
        )
    return union_all(conflicts)
