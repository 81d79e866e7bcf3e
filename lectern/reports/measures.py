"""Per-talk and per-event metrics shared by several reports.

Check-ins, registrations and ratings may contain duplicates and nulls. User counts are distinct
and exclude nulls, while grades are not deduplicated. Rows are aggregated by user before they are
aggregated by talk or event, which distributes a hot key across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import (
    join_bounded_output,
    join_aggregate,
    materialize_lookup,
    union_all,
)
from lectern.operators.partitions import task_rows, task_count_for


def accepted(talks: DataFrame) -> DataFrame:
    return talks.filter("status = 'accepted'")


def filter_if_given(rows: DataFrame, column: str, value: str | None) -> DataFrame:
    """Return rows where ``column`` equals ``value``, or all rows if ``value`` is ``None``."""
    return rows if value is None else rows.filter(F.col(column) == value)


def visits(attendance: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``user_id, talk_id`` pairs in ``attendance``."""
    valid_attendance = attendance.filter("user_id IS NOT NULL AND talk_id IS NOT NULL")
    return valid_attendance.select("user_id", "talk_id").distinct()


def distinct_registrations(registrations: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``user_id, event_id`` pairs in ``registrations``."""
    valid_registrations = registrations.filter(
        "user_id IS NOT NULL AND event_id IS NOT NULL"
    )
    return valid_registrations.select("user_id", "event_id").distinct()


def audience_sizes(attendance: DataFrame) -> DataFrame:
    """Count distinct ``attendees`` per ``talk_id``, for talks with at least one check-in."""
    return attendance.groupBy("talk_id").agg(
        F.expr("count(DISTINCT user_id) AS attendees")
    )


def count_registrants(registrations: DataFrame) -> DataFrame:
    """Count distinct ``registered`` users per ``event_id``, for events with a registration."""
    return (
        distinct_registrations(registrations)
        .groupBy("event_id")
        .agg(F.expr("count(*) AS registered"))
    )


def experiences(attendance: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate check-ins and ratings per user and talk.

    Returns ``came`` and ``rated`` flags, the grade count (``grades``) and their sum (``points``).
    """
    interactions = union_all(
        [
            attendance.selectExpr("user_id", "talk_id", "true AS came"),
            ratings.selectExpr("user_id", "talk_id", "false AS came", "grade"),
        ]
    )
    valid_interactions = interactions.filter(
        "user_id IS NOT NULL AND talk_id IS NOT NULL"
    )
    return valid_interactions.groupBy("user_id", "talk_id").agg(
        F.expr("max(came) AS came"),
        F.expr("NOT min(came) AS rated"),
        F.expr("count(grade) AS grades"),
        F.expr("sum(grade) AS points"),
    )


def filter_by_talks(rows: DataFrame, talks: DataFrame) -> DataFrame:
    """Filter check-ins or ratings to the given talks to reduce the input to an aggregation.

    Rows for a hot talk are distributed across many tasks, so no single task aggregates them all.
    """
    return join_bounded_output(rows, talks.select("talk_id").distinct(), ["talk_id"])


def count_interactions(ratings: DataFrame, attendance: DataFrame) -> int:
    """Return the combined number of ratings and check-ins."""
    return ratings.select().union(attendance.select()).count()


def trusted_experiences(
    ratings: DataFrame,
    attendance: DataFrame,
    users: DataFrame,
    at_most: int | None = None,
) -> DataFrame:
    """Return the ``experiences`` rows of trusted raters: the talk's attendees and any organizer.

    The grouping key is nearly unique, so the partition count scales with the row count. The
    organizer lookup is joined without reshuffling those partitions, avoiding skew from organizers
    with many ratings. Pass an upper bound on ``count_interactions`` as ``at_most`` to skip the
    count.
    """
    spark = users.sparkSession
    row_count = count_interactions(ratings, attendance) if at_most is None else at_most
    organizers = users.filter("role = 'org'").selectExpr(
        "login AS user_id", "true AS organizes"
    )
    if row_count > task_rows(spark):
        partitioning = task_count_for(spark, row_count), "user_id", "talk_id"
        attendance = attendance.repartition(*partitioning)
        ratings = ratings.repartition(*partitioning)
        organizers = materialize_lookup(organizers, "octet_length(user_id)")
    interactions = experiences(attendance, ratings).join(organizers, "user_id", "left")
    return interactions.filter("came OR organizes").drop("organizes")


def with_absentees(
    talks: DataFrame, registrations: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Add ``absent``, the number of event registrants who did not attend each talk.

    Subtracting registered attendees from the event's registrant count avoids joining talks to
    individual registrants and keeps the cost linear in the input size.
    """
    check_ins = attendance.join(talks.select("talk_id", "event_id"), "talk_id")
    registered_check_ins = join_aggregate(
        check_ins, distinct_registrations(registrations), ["user_id", "event_id"]
    )
    attendee_counts = registered_check_ins.groupBy("talk_id").agg(
        F.expr("count(DISTINCT user_id) AS came")
    )
    registrant_counts = join_aggregate(
        talks, count_registrants(registrations), "event_id", "left"
    )
    absent_expr = "coalesce(registered, 0) - coalesce(came, 0) AS absent"
    return registrant_counts.join(attendee_counts, "talk_id", "left").selectExpr(
        *talks.columns, absent_expr
    )
