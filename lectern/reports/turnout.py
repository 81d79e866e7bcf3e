"""Turnout reports: registration counts, absentee counts and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import join_aggregate
from lectern.reports import measures
from lectern.reports.measures import filter_if_given


def registered_count(
    conf_events: DataFrame, registrations: DataFrame, event: str | None = None
) -> DataFrame:
    """Count distinct registered users per event, optionally filtered by ``event``."""
    events = filter_if_given(conf_events, "event_id", event)
    counts = events.join(measures.count_registrants(registrations), "event_id", "left")
    return counts.selectExpr(
        "event_id AS event", "coalesce(registered, 0) AS registered"
    )


def absentee_count(
    talks: DataFrame,
    registrations: DataFrame,
    attendance: DataFrame,
    talk: str | None = None,
) -> DataFrame:
    """Count absent event registrants per talk of any status, optionally filtered by ``talk``."""
    counts = measures.with_absentees(
        filter_if_given(talks, "talk_id", talk), registrations, attendance
    )
    return counts.selectExpr("talk_id AS talk", "event_id AS event", "absent")


def attendee_retention(talks: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute monthly retention per ``cohort``, the month of a user's first attendance.

    A user is active in a month if they attended an accepted talk that started in it. Months are
    represented by their first day. A cohort has no row for months without active users.
    """
    talk_months = measures.accepted(talks).selectExpr(
        "talk_id", "trunc(date(start_ts), 'month') AS month"
    )
    check_ins = attendance.filter("user_id IS NOT NULL").join(talk_months, "talk_id")
    # collect_set deduplicates months, so the array stays small even for users with many check-ins.
    user_months = check_ins.groupBy("user_id").agg(
        F.expr("collect_set(month) AS months")
    )
    activity = user_months.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    )
    active_counts = activity.groupBy("cohort", "month").agg(
        F.expr("count(*) AS active")
    )
    cohort_sizes = active_counts.groupBy("cohort").agg(
        F.expr("max(active) AS cohort_size")
    )
    return join_aggregate(active_counts, cohort_sizes, "cohort").selectExpr(
        "cohort",
        "month",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since",
        "cohort_size",
        "active",
        "active / cohort_size AS retention",
    )
