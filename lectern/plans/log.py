"""Plans that decode and audit an export's command log and build individual tables from it."""

from __future__ import annotations

from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from lectern.commands import audit, decode
from lectern.commands.replay import TableBuilder, Replay
from lectern.operators.partitions import ensure_parallelism
from lectern.plans.settings import SAMPLE_SETTINGS, Settings
from lectern.reports import estimates
from lectern.sources.exports import Export
from lectern.sources.scratch import new_folder, scratch_scope, write_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Export(spark, data_dir).command_log)


class LogReplayJob:
    """Replays an export's command log from an empty state and writes one derived table."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self._spark = spark
        self._replay = Replay(_log(spark, data_dir), settings.secret)

    def write(self, table: str, build_table: TableBuilder) -> DataFrame:
        """Build and write the table, then delete intermediate tables, which contain passwords."""
        with scratch_scope(self._spark):
            return write_table(
                build_table(self._replay), new_folder(self._spark, table)
            )


def decode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into a command name and its arguments."""
    return decode.decode_commands(_log(spark, data_dir))


def typed_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the arguments of each recognized command."""
    return decode.parse_typed_arguments(_log(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent logins, talks and events in the command log."""
    return estimates.hot_keys(_log(spark, data_dir))


def authorized_commands(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Check whether each command's caller had the required role when it was issued."""
    return LogReplayJob(spark, data_dir, settings).write(
        "authorizations", audit.authorized_commands
    )


def ingest_organizers(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List organizer accounts with the number of participants each one enrolled."""
    return LogReplayJob(spark, data_dir, settings).write("organizers", audit.organizers)


def ingest_users(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the users table. Passwords are written but dropped from the returned DataFrame."""
    return (
        LogReplayJob(spark, data_dir, settings)
        .write("users", attrgetter("new_users"))
        .drop("pssw")
    )


def ingest_events(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the events table."""
    return LogReplayJob(spark, data_dir, settings).write(
        "conf_events", attrgetter("new_events")
    )


def talk_command_cases(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Classify each talk, proposal and reject command by its effect on the referenced talk."""
    return LogReplayJob(spark, data_dir, settings).write(
        "talk_cases", audit.talk_command_cases
    )


def ingest_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the talks table with each talk's final status."""
    return LogReplayJob(spark, data_dir, settings).write("talks", attrgetter("talks"))


def ingest_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List participants' talk proposals as originally submitted."""
    return LogReplayJob(spark, data_dir, settings).write(
        "proposals", attrgetter("new_proposals")
    )


def accept_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List the commands that accepted an existing talk."""
    build_acceptances = partial(audit.talk_decisions, status="accepted")
    return LogReplayJob(spark, data_dir, settings).write(
        "acceptances", build_acceptances
    )


def reject_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List the commands that rejected an existing talk."""
    build_rejections = partial(audit.talk_decisions, status="rejected")
    return LogReplayJob(spark, data_dir, settings).write("rejections", build_rejections)


def talk_status_history(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build each talk's status history, with a validity interval per status."""
    return LogReplayJob(spark, data_dir, settings).write(
        "talk_status_history", audit.talk_status_history
    )


def initial_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Extract the grades that organizers submitted with their talk commands."""
    return LogReplayJob(spark, data_dir, settings).write(
        "initial_ratings", attrgetter("initial_ratings")
    )


def ingest_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the ratings table."""
    return LogReplayJob(spark, data_dir, settings).write(
        "ratings", attrgetter("ratings")
    )


def ingest_registrations(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the registrations table."""
    return LogReplayJob(spark, data_dir, settings).write(
        "registrations", attrgetter("registrations")
    )


def ingest_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the attendance table."""
    return LogReplayJob(spark, data_dir, settings).write(
        "attendance", attrgetter("attendance")
    )


def ingest_friend_requests(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the table of valid friend requests."""
    return LogReplayJob(spark, data_dir, settings).write(
        "friend_requests", attrgetter("friend_requests")
    )


def command_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Build the audit table with the status of every log line."""
    return LogReplayJob(spark, data_dir, settings).write("outcomes", Replay.judge_lines)


def duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Find commands whose login, event name or talk id was already taken by an earlier command."""
    return LogReplayJob(spark, data_dir, settings).write(
        "duplicate_keys", audit.duplicate_keys
    )


def dangling_commands(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Find commands that referenced an entity before it existed."""
    return LogReplayJob(spark, data_dir, settings).write(
        "dangling_commands", audit.dangling_commands
    )


def proposal_decision_times(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report each proposal's time to first decision and who made that decision."""
    return LogReplayJob(spark, data_dir, settings).write(
        "decision_times", audit.proposal_decision_times
    )


def failed_login_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Detect bursts of at least five denied commands for the same login."""
    return LogReplayJob(spark, data_dir, settings).write(
        "failed_login_bursts", audit.failed_login_bursts
    )
