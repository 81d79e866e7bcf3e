"""Talk rankings by grade, attendee count and absentee count.

Period bounds are inclusive, and a date without a time means midnight. Ties are broken by
ascending talk id. A ``limit`` of 0 or less keeps all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, starts_between
from lectern.operators.ordered import first_rows
from lectern.reports import measures
from lectern.reports.cards import CARD
from lectern.reports.measures import accepted, filter_by_talks

_MEAN_GRADE = "try_divide(sum(points), sum(grades)) AS avg_grade"


def rank_by_score(scored_talks: DataFrame, score_col: str, limit: int) -> DataFrame:
    """Rank talks by descending score. A talk with only null grades has no mean and ranks first."""
    cards = scored_talks.selectExpr(*CARD, score_col)
    ranked_talks = first_rows(cards, [], [F.desc_nulls_first(score_col), "talk"], limit)
    return ranked_talks.select("pos", *cards.columns)


def _accepted_talks_in_period(
    talks: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    return accepted(talks).filter(starts_between(start, end))


def best_talks_all(
    talks: DataFrame,
    ratings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    limit: int = 0,
) -> DataFrame:
    """Rank the rated, accepted talks in a period by the mean of all their grades."""
    avg_grades = ratings.groupBy("talk_id").agg(F.expr("avg(grade) AS avg_grade"))
    return rank_by_score(
        _accepted_talks_in_period(talks, start, end).join(avg_grades, "talk_id"),
        "avg_grade",
        limit,
    )


def best_talks_attendees(
    talks: DataFrame,
    ratings: DataFrame,
    attendance: DataFrame,
    users: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    limit: int = 0,
) -> DataFrame:
    """Rank talks like ``best_talks_all``, using only grades from their attendees and organizers."""
    accepted_talks = _accepted_talks_in_period(talks, start, end)
    max_interactions = measures.count_interactions(ratings, attendance)
    trusted_interactions = measures.trusted_experiences(
        filter_by_talks(ratings, accepted_talks),
        filter_by_talks(attendance, accepted_talks),
        users,
        max_interactions,
    )
    avg_grades = (
        trusted_interactions.filter("rated").groupBy("talk_id").agg(F.expr(_MEAN_GRADE))
    )
    return rank_by_score(accepted_talks.join(avg_grades, "talk_id"), "avg_grade", limit)


def most_popular_talks(
    talks: DataFrame,
    attendance: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    limit: int = 0,
) -> DataFrame:
    """Rank the attended, accepted talks in a period by distinct attendee count."""
    accepted_talks = _accepted_talks_in_period(talks, start, end)
    attendee_counts = measures.audience_sizes(
        filter_by_talks(attendance, accepted_talks)
    )
    return rank_by_score(
        accepted_talks.join(attendee_counts, "talk_id"), "attendees", limit
    )


def skipped_talks(
    talks: DataFrame, registrations: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return each accepted talk with the ``number`` of event registrants who did not attend."""
    talks_with_absentees = measures.with_absentees(
        accepted(talks), registrations, attendance
    )
    return talks_with_absentees.withColumnRenamed("absent", "number")


def abandoned_talks(
    talks: DataFrame, registrations: DataFrame, attendance: DataFrame, limit: int = 0
) -> DataFrame:
    """Rank ``skipped_talks`` by descending absentee count, including talks with no absentees."""
    return rank_by_score(
        skipped_talks(talks, registrations, attendance), "number", limit
    )


def best_talks_per_event(
    talks: DataFrame,
    ratings: DataFrame,
    attendance: DataFrame,
    users: DataFrame,
    limit: int = 3,
) -> DataFrame:
    """Return each event's top talks by mean attendee and organizer grade, with attendee counts."""
    accepted_talks = accepted(talks).filter("event_id IS NOT NULL")
    interactions_by_talk = measures.trusted_experiences(
        ratings, attendance, users
    ).groupBy("talk_id")
    talk_metrics = interactions_by_talk.agg(
        F.expr(_MEAN_GRADE),
        F.expr("sum(grades) AS grades"),
        F.expr("count_if(came) AS attendees"),
    )
    rated_talks = accepted_talks.join(talk_metrics.filter("grades > 0"), "talk_id")
    top_talks = first_rows(
        rated_talks, ["event_id"], [F.desc("avg_grade"), "talk_id"], limit
    )
    return top_talks.select(
        "event_id", "pos", "talk_id", "title", "speaker", *talk_metrics.columns[1:]
    )
