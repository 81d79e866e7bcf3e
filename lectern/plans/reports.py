"""Batch reports over an export's stored tables, covering all users, days and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.plans.settings import (
    RANKING_LIMIT,
    PERSONAL_LIST_LIMIT,
    SAMPLE_SETTINGS,
    Settings,
)
from lectern.reports import (
    estimates,
    rankings,
    review,
    schedules,
    scorecards,
    social,
    turnout,
)
from lectern.sources.exports import Export
from lectern.sources.scratch import freeing_scratch, new_folder, write_table


def user_plan(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List each participant's next ten talks in the events they registered for."""
    export = Export(spark, data_dir)
    return schedules.user_plan(
        export.registrations, export.talks, settings.as_of, PERSONAL_LIST_LIMIT
    )


def day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's schedule by room and start time."""
    return schedules.day_plan(Export(spark, data_dir).talks)


def attended_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user's check-ins at accepted talks."""
    export = Export(spark, data_dir)
    return schedules.attended_talks(export.attendance, export.talks)


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find talks whose room or speaker is double-booked."""
    return schedules.schedule_clashes(Export(spark, data_dir).talks)


def best_talks_all(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rank talks in the reporting period by the mean of all their grades."""
    export = Export(spark, data_dir)
    return rankings.best_talks_all(export.talks, export.ratings, *settings.period)


def best_talks_attendees(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rank talks in the reporting period by mean grade from their attendees and from organizers."""
    export = Export(spark, data_dir)
    return rankings.best_talks_attendees(
        export.talks, export.ratings, export.attendance, export.users, *settings.period
    )


def best_talks_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's three highest-rated talks with their attendee counts."""
    export = Export(spark, data_dir)
    return rankings.best_talks_per_event(
        export.talks, export.ratings, export.attendance, export.users
    )


def most_popular_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return the top 100 talks in the reporting period by attendee count."""
    export = Export(spark, data_dir)
    return rankings.most_popular_talks(
        export.talks, export.attendance, *settings.period, RANKING_LIMIT
    )


def abandoned_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 talks by number of event registrants who did not attend."""
    export = Export(spark, data_dir)
    return rankings.abandoned_talks(
        export.talks, export.registrations, export.attendance, RANKING_LIMIT
    )


def recently_added_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently added talks and proposals."""
    return review.recently_added_talks(Export(spark, data_dir).talks, RANKING_LIMIT)


def rejected_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected talks by viewer: organizers see all of them, participants only their own."""
    export = Export(spark, data_dir)
    return review.rejected_talks(export.talks, export.users)


def proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the proposals awaiting a decision."""
    return review.proposals(Export(spark, data_dir).talks)


def registered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users registered for each event."""
    export = Export(spark, data_dir)
    return turnout.registered_count(export.conf_events, export.registrations)


def absentee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event registrants absent from each talk."""
    export = Export(spark, data_dir)
    return turnout.absentee_count(export.talks, export.registrations, export.attendance)


def attendee_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly attendee retention, with cohorts defined by month of first attendance."""
    export = Export(spark, data_dir)
    return turnout.attendee_retention(export.talks, export.attendance)


def event_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize talk count, attendance and mean grade per event."""
    export = Export(spark, data_dir)
    return scorecards.event_scorecard(
        export.conf_events,
        export.talks,
        export.registrations,
        export.attendance,
        export.ratings,
    )


def speaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize talks, audience reach and mean grade per speaker."""
    export = Export(spark, data_dir)
    return scorecards.speaker_scorecard(
        export.talks, export.attendance, export.ratings, export.users
    )


def participant_activity(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Summarize registrations, attendance, absences and ratings per account."""
    export = Export(spark, data_dir)
    return scorecards.participant_activity(
        export.users,
        export.talks,
        export.registrations,
        export.attendance,
        export.ratings,
        export.friendships,
        settings.as_of,
    )


@freeing_scratch
def similar_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each talk, find the five talks with the most similar audience."""
    export = Export(spark, data_dir)
    return social.similar_talks(export.talks, export.attendance)


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attendees per event, per month and overall from stored sketches."""
    export = Export(spark, data_dir)
    sketches = estimates.audience_sketches(export.attendance, export.talks)
    return estimates.audience_reach(
        write_table(sketches, new_folder(spark, "audience_sketches"))
    )


def approx_most_popular_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 100 talks by approximate attendee count."""
    export = Export(spark, data_dir)
    return estimates.most_popular_talks(export.attendance, export.talks, RANKING_LIMIT)


def approx_audience_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Compute approximate audience size quantiles and the maximum audience per month."""
    export = Export(spark, data_dir)
    return estimates.audience_quantiles(export.talks, export.attendance, settings.as_of)
