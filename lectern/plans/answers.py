"""Plans that answer the read commands in an export's log, as of the time of each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.answers import listings, rankings
from lectern.answers.history import History
from lectern.answers.replies import AnswerBuilder
from lectern.jobs.replies import reply_to_log
from lectern.plans.log import LogReplayJob
from lectern.plans.settings import SAMPLE_SETTINGS, Settings
from lectern.sources.exports import Export
from lectern.sources.scratch import new_folder


def _write_answers(
    spark: SparkSession, data_dir: str, settings: Settings, answer: AnswerBuilder
) -> DataFrame:
    job = LogReplayJob(spark, data_dir, settings)
    return job.write(answer.__name__, lambda replay: answer(History(replay)))


def answer_user_plan(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for a participant's upcoming talks."""
    return _write_answers(spark, data_dir, settings, listings.answer_user_plan)


def answer_day_plan(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for a day's schedule."""
    return _write_answers(spark, data_dir, settings, listings.answer_day_plan)


def answer_best_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the highest-rated talks."""
    return _write_answers(spark, data_dir, settings, rankings.answer_best_talks)


def answer_most_popular_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the most attended talks."""
    return _write_answers(spark, data_dir, settings, rankings.answer_most_popular_talks)


def answer_attended_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the talks the caller attended."""
    return _write_answers(spark, data_dir, settings, listings.answer_attended_talks)


def answer_abandoned_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the most skipped talks."""
    return _write_answers(spark, data_dir, settings, rankings.answer_abandoned_talks)


def answer_recently_added_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the most recently added talks."""
    return _write_answers(
        spark, data_dir, settings, listings.answer_recently_added_talks
    )


def answer_review_lists(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for open proposals and rejected talks."""
    return _write_answers(spark, data_dir, settings, listings.answer_review_lists)


def answer_friends_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for talks given by the caller's friends."""
    return _write_answers(spark, data_dir, settings, listings.answer_friends_talks)


def answer_friends_events(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Answer requests for the caller's friends at an event."""
    return _write_answers(spark, data_dir, settings, listings.answer_friends_events)


def command_replies(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Replay the whole log as one session and write one JSON reply per line."""
    log_dir = Export(spark, data_dir).path("command_log")
    return reply_to_log(spark, log_dir, new_folder(spark, "replies"), settings.secret)
