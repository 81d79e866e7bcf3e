"""Scorecards with one row of summary metrics per event, speaker or user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.graph.friendships import friends_of
from lectern.operators.joins import join_aggregate, union_all
from lectern.reports import measures
from lectern.reports.measures import accepted
from lectern.schema import STATUSES


def _aggregate_by_key(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    return df.groupBy(key).agg(*map(F.expr, aggregates))


def _join_summaries(base_df: DataFrame, key: str, *summaries: DataFrame) -> DataFrame:
    """Left join summaries that have one row per ``key``, and fill null counts with 0."""
    joined = reduce(
        lambda left, right: left.join(right, key, "left"), summaries, base_df
    )
    return joined.fillna(
        0, [name for name, dtype in joined.dtypes if dtype == "bigint"]
    )


def event_scorecard(
    conf_events: DataFrame,
    talks: DataFrame,
    registrations: DataFrame,
    attendance: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Summarize accepted talks, registrants, turnout, no-shows, walk-ins and mean grade by event."""
    accepted_talks = accepted(talks).select("talk_id", "event_id")
    interactions = union_all(
        [
            registrations.selectExpr(
                "event_id", "user_id", "true AS signed_up", "false AS came"
            ),
            attendance.join(accepted_talks, "talk_id").selectExpr(
                "event_id", "user_id", "false AS signed_up", "true AS came"
            ),
        ]
    )
    participants = (
        interactions.filter("user_id IS NOT NULL")
        .groupBy("event_id", "user_id")
        .agg(F.expr("max(signed_up) AS signed_up"), F.expr("max(came) AS came"))
    )
    turnout = _aggregate_by_key(
        participants,
        "event_id",
        "count_if(signed_up) AS registered",
        "count_if(came) AS attendees",
        "count_if(NOT came) AS no_shows",
        "count_if(NOT signed_up) AS walk_ins",
    )
    grade_totals = _aggregate_by_key(
        ratings, "talk_id", "sum(grade) AS points", "count(grade) AS grades"
    )
    talk_stats = _aggregate_by_key(
        accepted_talks.join(grade_totals, "talk_id", "left"),
        "event_id",
        "count(*) AS talks",
        "try_divide(sum(points), sum(grades)) AS avg_grade",
    )
    scorecard = _join_summaries(
        conf_events.select("event_id"), "event_id", talk_stats, turnout
    )
    return scorecard.select("event_id", "talks", *turnout.columns[1:], "avg_grade")


def speaker_scorecard(
    talks: DataFrame, attendance: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each speaker's talk counts by status, and audience and grade for accepted talks.

    ``repeat_audience`` counts users who attended at least two of the speaker's accepted talks.
    ``avg_grade`` is the mean of the grades from attendees and organizers.
    """
    accepted_talks = accepted(talks).select("talk_id", "speaker")
    status_aggs = (f"count_if(status = '{status}') AS {status}" for status in STATUSES)
    trusted = measures.trusted_experiences(ratings, attendance, users).join(
        accepted_talks, "talk_id"
    )
    speaker_user_stats = trusted.groupBy("speaker", "user_id").agg(
        F.expr("count_if(came) AS visits"),
        F.expr("sum(grades) AS grades"),
        F.expr("sum(points) AS points"),
    )
    audience_stats = _aggregate_by_key(
        speaker_user_stats,
        "speaker",
        "count_if(visits > 0) AS audience",
        "count_if(visits > 1) AS repeat_audience",
        "try_divide(sum(points), sum(grades)) AS avg_grade",
    )
    return _join_summaries(
        _aggregate_by_key(talks, "speaker", *status_aggs), "speaker", audience_stats
    )


def participant_activity(
    users: DataFrame,
    talks: DataFrame,
    registrations: DataFrame,
    attendance: DataFrame,
    ratings: DataFrame,
    friendships: DataFrame,
    as_of: TimestampLike,
) -> DataFrame:
    """Count each user's registered events, attended and missed talks, grades and friends.

    A talk is missed if it is accepted, started before ``as_of``, and the user registered for its
    event but did not check in. The count is computed as expected talks minus those attended, which
    avoids joining every registration to every talk of its event.
    """
    accepted_talks = accepted(talks).select(
        "talk_id",
        "event_id",
        (F.col("start_ts") < timestamp_literal(as_of)).alias("held"),
    )
    registrants = measures.distinct_registrations(registrations)
    past_talk_counts = _aggregate_by_key(
        accepted_talks, "event_id", "count_if(held) AS held"
    )
    registration_stats = _aggregate_by_key(
        join_aggregate(registrants, past_talk_counts, "event_id", "left"),
        "user_id",
        "count(*) AS events_registered",
        "sum(held) AS due",
    )
    attended = (
        measures.visits(attendance)
        .join(accepted_talks, "talk_id")
        .join(
            registrants.selectExpr("*", "true AS signed_up"),
            ["user_id", "event_id"],
            "left",
        )
    )
    scorecard = _join_summaries(
        users.selectExpr("login AS user_id", "role"),
        "user_id",
        registration_stats,
        _aggregate_by_key(
            attended,
            "user_id",
            "count(*) AS talks_attended",
            "count_if(held AND signed_up) AS kept",
        ),
        _aggregate_by_key(ratings, "user_id", "count(grade) AS grades_given"),
        _aggregate_by_key(
            friends_of(friendships).selectExpr("login AS user_id"),
            "user_id",
            "count(*) AS friends",
        ),
    )
    return scorecard.selectExpr(
        "user_id AS login",
        "role",
        "events_registered",
        "talks_attended",
        "due - kept AS talks_missed",
        "grades_given",
        "friends",
    )
